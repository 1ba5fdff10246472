"""A readable decision tree over all values of all features, grown from its best leaf.

How good a leaf's best split is does not depend on the other leaves. So every level is
searched in one pass over the rows, and the order in which leaves are split is
settled afterwards from at most one split per node.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions import col
from riskframe.operators.relational import running_totals

TREE_SCHEMA = "node int, feature string, threshold double, nulls_left boolean, gain double, n long, defaults long"


@dataclass(frozen=True)
class TreeLimits:
    """Bounds and penalties under their usual names: ``reg_alpha`` shrinks a leaf's gradient sum,
    ``reg_lambda`` adds to its hessian, a split must gain more than ``min_split_gain``, and both
    of its sides need a hessian of ``min_child_weight``."""
    num_leaves: int = 35
    max_depth: int = 6
    reg_alpha: float = 0.1
    reg_lambda: float = 0.1
    min_split_gain: float = 0.01
    min_child_weight: float = 1.0


@dataclass(frozen=True)
class Split:
    feature: str
    threshold: float
    nulls_left: bool
    gain: float
    left: tuple[int, int]
    right: tuple[int, int]


def _node_of(splits: dict[int, Split], node: int = 1) -> Column:
    """The node that a row reaches, as one expression."""
    if node not in splits:
        return F.lit(node)
    s = splits[node]
    goes_left = F.coalesce(col(s.feature) <= F.lit(s.threshold), F.lit(s.nulls_left))
    return F.when(goes_left, _node_of(splits, 2 * node)).otherwise(_node_of(splits, 2 * node + 1))


def best_splits(rows: DataFrame, node: Column, features: Sequence[str], rate: float, limits: TreeLimits) -> dict[int, Split]:
    """The best split of every node that has one. ``rows`` has ``label`` (0 or 1) and the features;
    ``node`` is null for rows that need no split.

    Rows are counted per node, feature and value, so what follows is as large as the number of
    distinct values. Running totals over these are taken in value ranges, whatever the size
    of a node."""
    k = len(features)
    entries = rows.select(node.alias("node"), "label", F.posexplode(F.array(*[col(f) for f in features])).alias("place", "value"))
    counts = entries.where("node is not null").groupBy((F.col("node").cast("long") * k + F.col("place")).alias("slot"), "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("d"))
    counts = running_totals(counts, "slot", "value", ["n", "d"])
    # Nulls sort first, so every running total holds them.
    of_slot = counts.groupBy("slot").agg(F.sum("n").alias("all_n"), F.sum("d").alias("all_d"),
                                         F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_n"),
                                         F.sum(F.when(F.col("value").isNull(), F.col("d")).otherwise(0)).alias("null_d"))
    # One row per node and feature, so the counts stay where they are.
    found = counts.where("value is not null").join(F.broadcast(of_slot), "slot")
    sides = F.explode(F.array(F.lit(True), F.lit(False))).alias("nulls_left")
    cut = found.select("slot", "value", "all_n", "all_d", "null_n", "null_d", (F.col("n_before") + F.col("n")).alias("n"),
                       (F.col("d_before") + F.col("d")).alias("d"), sides)
    apart = ~F.col("nulls_left")
    cut = cut.withColumn("n", F.when(apart, F.col("n") - F.col("null_n")).otherwise(F.col("n"))).withColumn(
        "d", F.when(apart, F.col("d") - F.col("null_d")).otherwise(F.col("d")))

    def hessian(n: Column) -> Column:
        return n * F.lit(rate * (1 - rate))

    def strength(n: Column, d: Column) -> Column:
        over = F.greatest(F.abs(n * F.lit(rate) - d) - F.lit(limits.reg_alpha), F.lit(0.0))
        return over * over / (hessian(n) + F.lit(limits.reg_lambda))

    n, d, all_n, all_d = (F.col(c) for c in ("n", "d", "all_n", "all_d"))
    gain = strength(n, d) + strength(all_n - n, all_d - d) - strength(all_n, all_d)
    good = cut.withColumn("gain", gain).where((F.col("gain") > limits.min_split_gain)
                                              & (F.least(hessian(n), hessian(all_n - n)) >= limits.min_child_weight))
    # Of equal gains: the first feature, the lowest threshold, nulls on the left.
    rank = F.struct(-F.col("gain"), F.pmod("slot", F.lit(k)), "value", apart)
    best = good.groupBy(F.floor(F.col("slot") / k).alias("node")).agg(
        F.min_by(F.struct("gain", F.pmod("slot", F.lit(k)).alias("place"), "value", "nulls_left", "n", "d", "all_n", "all_d"), rank)
        .alias("s"))
    return {int(r["node"]): Split(features[r["s"]["place"]], r["s"]["value"], r["s"]["nulls_left"], r["s"]["gain"],
                                  (r["s"]["n"], r["s"]["d"]), (r["s"]["all_n"] - r["s"]["n"], r["s"]["all_d"] - r["s"]["d"]))
            for r in best.collect()}


def grow_tree(df: DataFrame, label: str, features: Sequence[str], limits: TreeLimits = TreeLimits()) -> DataFrame:
    """Split the rows of ``df`` into at most ``num_leaves`` groups of different default risk.

    The leaf whose best split gains most is split next (of equal ones the lowest node). A split
    sends values up to its threshold left, others right and all nulls to the better side. One
    row per node, the root being 1 and a node's children 2k and 2k + 1. Without rows there is no
    node; if all labels are equal, the root stays whole.
    """
    names = sorted(features)
    rows = df.select(col(label).cast("long").alias("label"), *[col(f).cast("double").alias(f) for f in names])
    n, d = rows.agg(F.count("label"), F.sum("label")).collect()[0]
    size = {1: (n, d or 0)}
    splits: dict[int, Split] = {}
    for depth in range(limits.max_depth if names and 0 < (d or 0) < n else 0):
        level = [k for k in size if k >> depth == 1]
        if not level:
            break
        reached = _node_of(splits)
        found = best_splits(rows, F.when(reached.isin(level), reached), names, d / n, limits)
        splits |= found
        size |= {2 * k + side: part for k, s in found.items() for side, part in enumerate((s.left, s.right))}
    kept: dict[int, Split] = {}
    queue = [(-splits[1].gain, 1)] if 1 in splits else []
    while queue and len(kept) + 1 < limits.num_leaves:
        node = heapq.heappop(queue)[1]
        kept[node] = splits[node]
        for child in (2 * node, 2 * node + 1):
            if child in splits:
                heapq.heappush(queue, (-splits[child].gain, child))
    nodes = sorted({1} | {2 * k + side for k in kept for side in (0, 1)}) if n else []
    facts = [(k, *((s.feature, s.threshold, s.nulls_left, s.gain) if (s := kept.get(k)) else (None,) * 4), *size[k]) for k in nodes]
    return df.sparkSession.createDataFrame(facts, TREE_SCHEMA)
