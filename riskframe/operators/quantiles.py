"""Exact quantiles that never hold a column's values in one task.

Spark's exact ``percentile`` and ``median`` aggregates keep every distinct
value of a group in one buffer, so a global quartile of a large table ends in
a single task. Here values are counted per ``(group, column, value)`` with
map-side combining, range-partitioned and sorted; the count of each partition
per ``(group, column)`` gives running offsets (one small row per partition and
column), from which every value's rank follows. The order statistics around
``(n - 1) p`` are then picked out by rank and interpolated as ``percentile``
does.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskframe.functions import col
from riskframe.session import work_dir


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                    keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, column_name, p, value)``: exact ``p``-quantiles of each column per key group.

    NULLs are skipped; a column with no value in a group gets no row. The
    value interpolates linearly between the order statistics at 0-based ranks
    ``floor((n-1)p)`` and ``ceil((n-1)p)``, as Spark's ``percentile``.
    """
    work_dir(df.sparkSession)
    keys = list(keys)
    group = [*keys, "column_name"]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).cast("double").alias("v"))
                      for c in columns])
    values = df.select(*[col(k) for k in keys], F.inline(pairs)).where(F.col("v").isNotNull())
    counts = values.groupBy(*group, "v").agg(F.count(F.lit(1)).alias("_c"))
    # Sorted once into range partitions; the checkpoint fixes which partition holds each value.
    local = counts.orderBy(*group, "v").withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    totals = local.groupBy("_pid", *group).agg(F.sum("_c").alias("_t"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *group, F.coalesce(F.sum("_t").over(earlier), F.lit(0)).alias("_off"))
    sizes = totals.groupBy(*group).agg(F.sum("_t").alias("_n"))
    within = Window.partitionBy("_pid", *group).orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    if not keys:  # a row per column, and per column and partition
        offsets, sizes = F.broadcast(offsets), F.broadcast(sizes)
    ranked = (local.join(offsets, ["_pid", *group]).join(sizes, group)
              .select(*group, "v", "_c", "_n",
                      (F.col("_off") + F.coalesce(F.sum("_c").over(within), F.lit(0))).alias("_first")))
    targets = F.array(*[F.lit(float(p)) for p in probs])
    pos = (F.col("_n") - 1) * F.col("p")
    rank_lo, rank_hi = F.floor(pos), F.ceil(pos)

    def holds(rank):
        return (rank >= F.col("_first")) & (rank < F.col("_first") + F.col("_c"))

    hits = (ranked.select("*", F.explode(targets).alias("p"))
            .where(holds(rank_lo) | holds(rank_hi)))
    picked = hits.groupBy(*group, "p").agg(
        F.max(F.when(holds(rank_lo), F.col("v"))).alias("_vl"),
        F.max(F.when(holds(rank_hi), F.col("v"))).alias("_vh"),
        F.first(pos).alias("_pos"))
    lo, hi, p = F.floor("_pos"), F.ceil("_pos"), F.col("_pos")
    value = F.when(lo == hi, F.col("_vl")).otherwise((hi - p) * F.col("_vl") + (p - lo) * F.col("_vh"))
    return picked.select(*[col(k) for k in keys], "column_name", "p", value.alias("value"))
