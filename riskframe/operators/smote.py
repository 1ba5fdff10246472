"""SMOTE oversampling with exact nearest neighbours, as Spark joins.

Neighbours (exact, Euclidean, ``k`` per minority row) are found without
comparing all pairs:

1. Equal rows become one point with a count; their copies are each other's nearest.
2. Points are numbered along a Z-order curve through the three features with the
   largest spread. The ``k`` points on either side are mostly close, and the k-th
   smallest of their distances bounds the k-th neighbour's distance (``radius``).
3. A grid over the same features, with cells about as wide as the radius, gives the
   candidates. Points with a larger radius look in a coarser grid, so none looks in
   more than 27 cells. True neighbours are never farther on one axis than in full
   distance, so none is missed.

Synthetic rows follow the usual recipe: pick a minority row and one of its
``k`` neighbours uniformly, and a step ``u`` in [0, 1]; the new row is
``a + u * (b - a)`` for every feature. Choices come from seeded hashes of the
synthetic row number, so the output is reproducible under any partitioning.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskframe.functions import col
from riskframe.operators.relational import number_rows

TWO_63 = float(2 ** 63)
# Bits of each of three coordinates in a place on the curve.
CURVE_BITS = 20


def uniform(seed: int, stream: int, idx) -> F.Column:
    """A reproducible number in [0, 1) from the row number, per seed and stream."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), idx)
    return (F.abs(h.cast("double")) / F.lit(TWO_63))


def _dist(a_prefix: str, b_prefix: str, features: Sequence[str]) -> F.Column:
    total = None
    for i in range(len(features)):
        d = F.col(f"{a_prefix}{i}") - F.col(f"{b_prefix}{i}")
        total = d * d if total is None else total + d * d
    return F.sqrt(total)


def _curve(axes: Sequence[str], low: dict[str, float], span: float) -> F.Column:
    """A point's place on the Z-order curve: the bits of its coordinates in turns."""
    code = F.lit(0).cast("long")
    for j, a in enumerate(axes):
        step = ((F.col(a) - F.lit(low[a])) / F.lit(span) * F.lit(float((1 << CURVE_BITS) - 1))).cast("long")
        for bit in range(CURVE_BITS):
            one = F.shiftright(step, bit).bitwiseAND(F.lit(1).cast("long"))
            code = code + F.shiftleft(one, bit * len(axes) + j)
    return code


def candidate_pairs(points: DataFrame, d: int, k: int) -> DataFrame:
    """Pairs of a point (``pid``) and another near it (``bid``, its features ``b0..``, its
    ``copies``) with their distance; each point's ``k`` nearest others are among them."""
    xs = [f"x{i}" for i in range(d)]
    stats = points.agg(*[f(x).alias(f"{n}{x}") for x in xs for n, f in (
        ("s", F.stddev_pop), ("lo", F.min), ("hi", F.max))]).collect()[0]
    axes = sorted(xs, key=lambda x: -(stats[f"s{x}"] or 0.0))[:3]
    span = max((stats[f"hi{x}"] or 0.0) - (stats[f"lo{x}"] or 0.0) for x in axes) or 1.0
    placed = points.withColumn("_z", _curve(axes, {x: stats[f"lo{x}"] or 0.0 for x in axes}, span))
    base = number_rows(placed, [F.col("_z").asc(), F.col("pid").asc()], "ord").drop("_z")
    mine = [F.col(x).alias(f"a{i}") for i, x in enumerate(xs)]
    theirs = [F.col(x).alias(f"b{i}") for i, x in enumerate(xs)]
    searching = base.where(F.col("copies") <= k)
    offsets = F.array(*[F.lit(o) for o in range(-k, k + 1) if o != 0])
    probe = searching.select("pid", "ord", *mine, F.explode(offsets).alias("_o")).withColumn(
        "ord", F.col("ord") + F.col("_o"))
    near = probe.join(base.select("ord", *theirs), "ord").select("pid", _dist("a", "b", xs).alias("dist"))
    radius = near.groupBy("pid").agg(F.array_max(F.slice(F.sort_array(F.collect_list("dist")), 1, k)).alias("radius"))
    # The radius gets a hair of slack, so that rounding cannot exclude the k-th neighbour.
    a = searching.join(radius, "pid").select("pid", *mine, (F.col("radius") * (1 + 1e-9)).alias("radius")).checkpoint()
    width = a.agg(F.percentile_approx("radius", 0.5)).collect()[0][0] or span / (1 << CURVE_BITS)
    level = F.greatest(F.lit(0), F.ceil(F.log2(F.greatest("radius", F.lit(width)) / F.lit(width)))).cast("int")
    a = a.withColumn("level", level)
    # Levels double in width, so there are only as many as the radii's range has bits.
    levels = [r[0] for r in a.select("level").distinct().collect()] or [0]

    def cell(x: F.Column) -> F.Column:
        return F.floor(x / (F.lit(width) * F.pow(F.lit(2.0), F.col("level")))).cast("long")

    b = base.select(F.col("pid").alias("bid"), "copies", *theirs, F.explode(F.array(*map(F.lit, levels))).alias("level"))
    for n, x in enumerate(axes):
        at = F.col(f"a{x[1:]}")
        a = a.withColumn(f"c{n}", F.explode(F.sequence(cell(at - F.col("radius")), cell(at + F.col("radius")))))
        b = b.withColumn(f"c{n}", cell(F.col(f"b{x[1:]}")))
    return (a.join(b, ["level", *[f"c{n}" for n in range(len(axes))]]).where("pid <> bid")
            .withColumn("dist", _dist("a", "b", xs)).where("dist <= radius")
            .select("pid", "bid", "copies", "dist", *[f"b{i}" for i in range(d)]))


def nearest_neighbours(rows: DataFrame, d: int, k: int = 5) -> DataFrame:
    """The exact ``k`` nearest other rows of each distinct point ``x0..x{d-1}`` of ``rows``
    (which also hold a unique ``rid``): ``nbrs`` is an array of feature structs ``b0..``
    ordered by distance, then by smallest ``rid``."""
    xs = [f"x{i}" for i in range(d)]
    points = rows.groupBy(*xs).agg(F.min("rid").alias("pid"), F.count(F.lit(1)).alias("copies"))
    w = Window.partitionBy("pid").orderBy("dist", "bid")
    top = candidate_pairs(points, d, k).withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k)
    others = top.groupBy("pid").agg(F.sort_array(F.collect_list(F.struct(
        "_n", F.struct(*[f"b{i}" for i in range(d)]).alias("at"),
        F.least("copies", F.lit(k)).cast("int").alias("times")))).alias("others"))
    itself = F.struct(*[F.col(x).alias(f"b{i}") for i, x in enumerate(xs)])
    own = F.array_repeat(itself, F.least(F.col("copies") - 1, F.lit(k)).cast("int"))
    far = F.flatten(F.transform("others", lambda o: F.array_repeat(o["at"], o["times"])))
    return points.join(others, "pid", "left").select(
        *xs, F.slice(F.when(F.col("others").isNull(), own).otherwise(F.concat(own, far)), 1, k).alias("nbrs"))


def smote(df: DataFrame, label: str, features: Sequence[str], order_key: str, k: int = 5,
          seed: int = 12, minority=1) -> DataFrame:
    """Synthetic minority rows that balance the classes (only the new rows).

    Returns ``n_majority - n_minority`` rows with the features and the label set
    to the minority class.
    """
    d = len(features)
    data = df.select(col(order_key).alias("_key"), col(label).alias("_y"),
                     *[col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)])
    counts = {r["_y"]: r["n"] for r in data.groupBy("_y").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_min = counts.get(minority, 0)
    n_major = sum(v for y, v in counts.items() if y != minority)
    n_new = n_major - n_min
    label_type = df.schema[label].dataType
    out_cols = [F.col(f"s{i}").alias(c) for i, c in enumerate(features)]
    spark = df.sparkSession
    if n_new <= 0 or n_min < 2:
        empty = spark.range(0).select(*[F.lit(None).cast("double").alias(c) for c in features],
                                      F.lit(minority).cast(label_type).alias(label))
        return empty
    minor = data.where(F.col("_y") == F.lit(minority))
    points = number_rows(minor, [F.col("_key").asc()], "rid").select(
        (F.col("rid") - 1).alias("rid"), *[f"x{i}" for i in range(d)])
    table = points.join(nearest_neighbours(points, d, k), [f"x{i}" for i in range(d)])
    idx = F.col("id")
    picks = spark.range(n_new).select(
        F.least(F.floor(uniform(seed, 1, idx) * n_min), F.lit(n_min - 1)).cast("long").alias("rid"),
        uniform(seed, 2, idx).alias("_j"), uniform(seed, 3, idx).alias("u"))
    joined = picks.join(table, "rid")
    j = (F.floor(F.col("_j") * F.size("nbrs")).cast("int") + 1)
    nb = F.element_at(F.col("nbrs"), j)
    synth = joined.select(*[(F.col(f"x{i}") + F.col("u") * (nb[f"b{i}"] - F.col(f"x{i}"))).alias(f"s{i}")
                            for i in range(d)])
    return synth.select(*out_cols, F.lit(minority).cast(label_type).alias(label))
