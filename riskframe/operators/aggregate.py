"""Grouped roll-ups built from a specification, in one aggregate per table.

Every statistic here is algebraic (count, sum, mean, min, max, sample
variance, conditional counts), so Spark computes it as a partial aggregate
before the shuffle and a final one after: a key that owns a third of the rows
still sends one partial row per input partition across the network.

Null semantics:
* ``count`` counts non-null values; ``size`` counts rows.
* ``sum`` of no values is 0 (taken inside the aggregate, so an applicant with
  no rows at all still gets NULL from a later left join).
* ``mean``/``min``/``max`` of no values are NULL; ``var`` is the sample
  variance, NULL below two values.
"""

from __future__ import annotations

from typing import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions import col

STATS = ("count", "mean", "max", "min", "sum", "var", "std", "median", "size")


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, (T.NumericType, T.BooleanType))


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Non-string columns in table order (booleans and integers included)."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if not isinstance(f.dataType, T.StringType) and f.name not in skip]


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in skip]


def stat_expr(column: str, stat: str) -> Column:
    """One statistic of one column; counts are long, everything else double.

    ``median`` here is Spark's exact aggregate, which buffers a group's
    distinct values; :func:`riskframe.operators.profile.grouped_summary` ranks
    medians by a distributed sort instead and suits groups of any size.
    """
    c = col(column)
    if stat == "count":
        return F.count(c)
    if stat == "size":
        return F.count(F.lit(1))
    x = c.cast("double")
    if stat == "mean":
        return F.avg(x)
    if stat == "max":
        return F.max(x)
    if stat == "min":
        return F.min(x)
    if stat == "sum":
        return F.coalesce(F.sum(x), F.lit(0.0))
    if stat == "var":
        return F.var_samp(x)
    if stat == "std":
        return F.stddev_samp(x)
    if stat == "median":
        return F.median(x)
    raise ValueError(f"unknown statistic {stat!r}; expected one of {STATS}")


def spec_expressions(columns: Sequence[str], stats: Sequence[str],
                     name: Callable[[str, str], str], order: str = "column") -> list[Column]:
    """Aliased aggregate expressions for columns x statistics.

    ``order='column'`` lists every statistic of the first column first (the
    flattened two-level header of a grouped ``agg``); ``order='stat'`` lists
    every column of the first statistic first (a hand-written spec loop).
    """
    if order == "column":
        pairs = [(c, s) for c in columns for s in stats]
    elif order == "stat":
        pairs = [(c, s) for s in stats for c in columns]
    else:
        raise ValueError("order must be 'column' or 'stat'")
    return [stat_expr(c, s).alias(name(c, s)) for c, s in pairs]


def aggregate_spec(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                   stats: Sequence[str], prefix: str, sep: str = "_",
                   order: str = "stat", extra: Sequence[Column] = ()) -> DataFrame:
    """Listed columns x statistics per key, named ``<prefix><sep><col>_<stat>``."""
    exprs = spec_expressions(columns, stats, lambda c, s: f"{prefix}{sep}{c}_{s}", order)
    return df.where(_keys_present(keys)).groupBy(*[col(k) for k in keys]).agg(*exprs, *extra)


def _keys_present(keys: Sequence[str]) -> Column:
    """Grouping drops rows whose key is NULL."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & col(k).isNotNull()
    return cond


def group_size(keys: Sequence[str] = (), name: str = "size") -> Column:
    """Rows per group."""
    return F.count(F.lit(1)).alias(name)


def conditional_count(cond: Column, name: str) -> Column:
    """Rows matching a condition; NULL (not 0) when none matches."""
    return F.sum(F.when(cond, F.lit(1))).cast("long").alias(name)


def conditional_rate(cond: Column, name: str) -> Column:
    """Share of the group's rows that match a condition (rows where it is NULL do not match)."""
    return (F.count(F.when(cond, F.lit(1))) / F.count(F.lit(1))).alias(name)


def conditional_sum(cond: Column, value: Column | str, name: str) -> Column:
    """Sum of a column over matching rows, NULLs as 0; NULL when no row matches."""
    v = col(value) if isinstance(value, str) else value
    return F.sum(F.when(cond, F.coalesce(v.cast("double"), F.lit(0.0)))).alias(name)


def count_distinct_by(column: str, name: str) -> Column:
    """Distinct non-null values."""
    return F.count_distinct(col(column)).alias(name)


def distinct_values(df: DataFrame, column: str) -> list:
    """Sorted distinct non-null values of a category column."""
    rows = df.where(col(column).isNotNull()).select(col(column).alias("v")).distinct().collect()
    return sorted(r["v"] for r in rows)


def crosstab_long(df: DataFrame, key: str, column: str, values: Sequence | None = None,
                  name: str = "n") -> DataFrame:
    """Rows per key and value of a column, 0 where absent, in long form.

    Rows are counted per key and value, gathered into one map per key, and every
    value is looked up there, so the plan does not widen with the number of values.
    """
    if values is None:
        values = distinct_values(df, column)
    if not values:
        return df.sparkSession.createDataFrame(
            [], T.StructType([df.schema[key], T.StructField("value", df.schema[column].dataType),
                              T.StructField(name, T.LongType())]))
    counts = df.where(col(key).isNotNull()).groupBy(col(key), col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    found = counts.groupBy(col(key)).agg(F.map_from_entries(F.collect_list(
        F.when(F.col("_v").isNotNull(), F.struct("_v", "_n")))).alias("_found"))
    every = found.select(col(key), "_found", F.explode(F.lit(list(values))).alias("value"))
    return every.select(col(key), "value", F.coalesce(F.try_element_at("_found", F.col("value")), F.lit(0)).alias(name))


def category_counts(column: str, values: Sequence, names: Sequence[str],
                    null_if_unseen: bool = False) -> list[Column]:
    """One count of matching rows per listed value of a column (0 where none match).

    With ``null_if_unseen`` a group whose column is NULL on every row gets NULL
    counts: a crosstab has no row for it, so joining the crosstab back finds none.
    """
    c = col(column)
    counts = [F.count(F.when(c == F.lit(v), F.lit(1))) for v in values]
    if null_if_unseen:
        counts = [F.when(F.count(c) > 0, n) for n in counts]
    return [n.alias(name) for n, name in zip(counts, names)]


def attach_crosstab(df: DataFrame, key: str, column: str, suffix: str = "y",
                    values: Sequence | None = None) -> DataFrame:
    """Detail rows with their key's row count per value of ``column`` (a crosstab
    joined back by key). Value names that clash with a column of ``df``,
    ignoring case, get ``suffix``; rows whose key has no match get NULL."""
    if values is None:
        values = distinct_values(df, column)
    taken = {c.lower() for c in df.columns}
    names = [f"{v}{suffix}" if str(v).lower() in taken else str(v) for v in values]
    counts = category_counts(column, values, names)
    table = df.where(col(key).isNotNull()).groupBy(col(key)).agg(*counts)
    return df.join(table, on=key, how="left")


def transform_over(df: DataFrame, keys: Sequence[str], exprs: Sequence[Column]) -> DataFrame:
    """Detail rows with named per-group aggregates of their group attached.

    One aggregate over the rows with a key, left-joined back on the keys: rows
    whose key is NULL get NULL, as a grouped transform gives them.
    """
    stats = df.where(_keys_present(keys)).groupBy(*[col(k) for k in keys]).agg(*exprs)
    return df.join(stats, on=list(keys), how="left")


def group_count_over(df: DataFrame, keys: Sequence[str], column: str, name: str) -> DataFrame:
    """Non-null count of ``column`` in each row's group, repeated on the row."""
    return transform_over(df, keys, [F.count(col(column)).alias(name)])


def scaled_sum(column: str, divisor: float) -> Column:
    """Group sum of a column divided by a constant; the sum of no values is 0."""
    return stat_expr(column, "sum") / F.lit(float(divisor))


def scaled_group_sum(df: DataFrame, keys: Sequence[str], column: str,
                     divisors: dict[str, float]) -> DataFrame:
    """Per key, the sum of ``column`` divided by each divisor, named by ``divisors``' keys."""
    return (df.where(_keys_present(keys)).groupBy(*[col(k) for k in keys])
            .agg(*[scaled_sum(column, d).alias(n) for n, d in divisors.items()]))


def to_long(df: DataFrame, ids: Sequence[str], values: Sequence[str] | None = None,
            name_col: str = "feature", value_col: str = "value",
            cast: str = "double") -> DataFrame:
    """Unpivot value columns into ``(name, value)`` rows; values cast to one type."""
    if values is None:
        values = [c for c in df.columns if c not in set(ids)]
    cast_df = df.select(*[col(i) for i in ids], *[col(v).cast(cast).alias(v) for v in values])
    return cast_df.unpivot(list(ids), list(values), name_col, value_col)
