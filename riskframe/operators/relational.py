"""Joins, unions, splits by label, lookups and ordered numbering.

Joins attach per-applicant blocks (unique on the key) to the applications with
left outer equi-joins; the planner and adaptive execution choose broadcast or
sort-merge from measured sizes, so no side is broadcast on faith.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.window import Window

from riskframe.functions import col
from riskframe.session import work_dir

TEST_MARKER = 2


def drop_columns(df: DataFrame, cols: Iterable[str], strict: bool = True) -> DataFrame:
    """Drop columns; unknown names raise unless ``strict`` is false."""
    cols = list(cols)
    if strict:
        unknown = [c for c in cols if c not in df.columns]
        if unknown:
            raise KeyError(f"columns not found: {unknown}")
    return df.drop(*[c for c in cols if c in df.columns])


def exclude_value(df: DataFrame, column: str, value) -> DataFrame:
    """Remove rows equal to a value; NULL rows are kept."""
    return df.where(~col(column).eqNullSafe(F.lit(value)))


def stack_train_test(train: DataFrame, test: DataFrame, label: str = "TARGET",
                     marker: int = TEST_MARKER) -> DataFrame:
    """Union by column name with the test rows labelled ``marker``; missing columns are NULL."""
    label_type = train.schema[label].dataType
    tagged = test.withColumn(label, F.lit(marker).cast(label_type))
    return train.unionByName(tagged, allowMissingColumns=True)


def attach(base: DataFrame, features: DataFrame, key: str = "SK_ID_CURR") -> DataFrame:
    """Left join a block that is unique on ``key``; row count and NULLs for no match kept."""
    return base.join(features, on=key, how="left")


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_no") -> DataFrame:
    """Number rows 1..n in a total order without funnelling them into one task.

    The rows are range-partitioned and sorted; each partition's row count is
    taken (one small row per partition), turned into offsets, and added to the
    position within the partition. The sorted rows are checkpointed to the
    shared folder so both passes see the same partitioning.
    """
    work_dir(df.sparkSession)
    sorted_df = df.orderBy(*order)
    local = (sorted_df.withColumn("_pid", F.spark_partition_id())
             .withColumn("_mid", F.monotonically_increasing_id()))
    local = local.checkpoint(eager=True)
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    offsets = F.broadcast(offsets.fillna(0, subset=["_off"]))
    pos = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    out = local.join(offsets, on="_pid", how="left")
    return out.select(*[col(c) for c in df.columns],
                      (F.col("_off") + pos + F.lit(1)).cast("long").alias(name))


def _totals_so_far(group: str, amounts: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds to sorted rows what each amount came to in earlier rows of the group in this partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, carried = None, [0] * len(amounts)
        for batch in batches:
            if not batch.num_rows:
                continue
            runs = pc.run_end_encode(batch.column(group))
            ends = runs.run_ends.to_numpy()
            starts, sizes = np.append(0, ends[:-1]), np.diff(ends, prepend=0)
            goes_on, last = runs.values[0] == last, runs.values[-1]
            added = []
            for i, amount in enumerate(amounts):
                x = pc.fill_null(batch.column(amount), 0).to_numpy(zero_copy_only=False)
                before = np.cumsum(x) - x
                before -= np.repeat(before[starts], sizes)
                if goes_on:
                    before[:sizes[0]] += carried[i]
                carried[i] = before[-1] + x[-1]
                added.append(pa.array(before))
            yield pa.record_batch([*batch.columns, *added], names=[*batch.schema.names, *[f"_in_{a}" for a in amounts]])

    return run


def running_totals(df: DataFrame, group: str, order: str, amounts: Sequence[str]) -> DataFrame:
    """``df`` with ``<amount>_before`` for each amount: its sum over the rows of the same
    group with a smaller ``order``, of which each group holds every value once.

    As in :func:`number_rows`, rows are range-partitioned and each partition's sums become
    offsets (one row per partition and group in it), so a large group is never in one task.
    """
    work_dir(df.sparkSession)
    local = df.orderBy(group, order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = local.groupBy("_pid", group).agg(*[F.sum(a).alias(a) for a in amounts])
    offsets = totals.select("_pid", group, *[F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(f"_off_{a}")
                                             for a in amounts])
    # The partitions are sorted already; a window over them would shuffle and sort all rows again.
    schema = StructType([*local.schema, *[StructField(f"_in_{a}", totals.schema[a].dataType) for a in amounts]])
    return local.mapInArrow(_totals_so_far(group, amounts), schema).join(F.broadcast(offsets), ["_pid", group]).select(
        *df.columns, *[(F.col(f"_off_{a}") + F.col(f"_in_{a}")).alias(f"{a}_before") for a in amounts])


def sort_rows(df: DataFrame, cols: Sequence[str], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Rows sorted by ``cols``; NULLs go last in either direction."""
    flags = [ascending] * len(cols) if isinstance(ascending, bool) else list(ascending)
    return df.orderBy(*[col(c).asc_nulls_last() if a else col(c).desc_nulls_last()
                        for c, a in zip(cols, flags)])


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct values of one column (NULL included once) as a one-column table."""
    return df.select(col(key)).distinct()


def align_stats(frames: Sequence[DataFrame], key: str) -> DataFrame:
    """Statistics tables lined up by their label column, keeping labels from any side."""
    return reduce(lambda a, b: a.join(b, on=key, how="full"), frames)


def head(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """First ``n`` rows in an explicit order (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n)


def extremes(df: DataFrame, value: str, k: int = 10, tie: str | None = None) -> DataFrame:
    """The ``k`` smallest and ``k`` largest non-null values, tagged ``bottom``/``top`` with ranks.

    Each side is a top-k (bounded per-task heaps), never a global sort.
    """
    data = df.where(col(value).isNotNull())
    tie_cols = [col(tie).asc()] if tie else []
    bottom = (data.orderBy(col(value).asc(), *tie_cols).limit(k)
              .withColumn("side", F.lit("bottom")))
    top = (data.orderBy(col(value).desc(), *tie_cols).limit(k)
           .withColumn("side", F.lit("top")))
    w_b = Window.partitionBy("side").orderBy(col(value).asc(), *tie_cols)
    w_t = Window.partitionBy("side").orderBy(col(value).desc(), *tie_cols)
    return (bottom.withColumn("rank", F.row_number().over(w_b))
            .unionByName(top.withColumn("rank", F.row_number().over(w_t))))
