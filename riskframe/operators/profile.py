"""Profiling: column kinds, value counts, null reports, summaries, histograms
and correlations with a label.

Each profile is computed on the executors and only its small result is
returned: one aggregate per table however many columns it has (columns are
unpivoted or aggregated side by side, never scanned one at a time).
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from riskframe.functions import col, finite
from riskframe.operators.aggregate import numeric_columns, stat_expr, string_columns
from riskframe.operators.clean import null_shares, vocabulary_frame
from riskframe.operators.quantiles import exact_quantiles
from riskframe.operators.relational import running_totals
from riskframe.session import work_dir


def column_kinds(df: DataFrame, table_name: str) -> list[tuple]:
    """``(table_name, column_name, position, kind)`` from the schema alone (no job)."""
    return [(table_name, f.name, i + 1,
             "categorical" if isinstance(f.dataType, T.StringType) else "numerical")
            for i, f in enumerate(df.schema.fields)]


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, value, n)`` for every distinct non-null value of text columns."""
    return vocabulary_frame(df, list(columns) if columns is not None else string_columns(df))


def grouped_summary(df: DataFrame, keys: Sequence[str], spec: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Per group of ``keys``, the listed ``(column, stat, output_name)`` statistics
    (mean, exact median, count, max, ...); NULL keys form no group.

    Algebraic statistics share one aggregate. Exact medians are ranked by a
    distributed sort (:func:`exact_quantiles`) and joined on the keys, so a
    group holding most rows is never buffered in one task.
    """
    present = F.lit(True)
    for k in keys:
        present = present & col(k).isNotNull()
    rows = df.where(present)
    keys = list(keys)
    simple = [stat_expr(c, s).alias(n) for c, s, n in spec if s != "median"]
    medians = [(c, n) for c, s, n in spec if s == "median"]
    out = rows.groupBy(*[col(k) for k in keys]).agg(*simple) if simple else rows.select(*keys).distinct()
    if medians:
        q = exact_quantiles(rows, sorted({c for c, _ in medians}), [0.5], keys)
        wide = q.groupBy(*keys).agg(*[F.max(F.when(F.col("column_name") == F.lit(c), F.col("value"))).alias(n)
                                      for c, n in medians])
        out = out.join(wide, keys, "left")
    return out.select(*keys, *[n for _, _, n in spec])


def class_balance(df: DataFrame, label: str = "TARGET") -> DataFrame:
    """Rows and percent of all rows per label value."""
    counts = df.groupBy(col(label)).agg(F.count(F.lit(1)).alias("Total"))
    total = F.sum("Total").over(Window.partitionBy())
    return counts.select(col(label), "Total", (F.col("Total") * 100.0 / total).alias("Percent"))


def missing_report(df: DataFrame, table_name: str) -> DataFrame:
    """Null count, percent and rank (most missing first, ties by position) per column."""
    shares = null_shares(df)
    w = Window.partitionBy().orderBy(F.col("n_missing").desc(), F.col("position").asc())
    return shares.select(
        F.lit(table_name).alias("table_name"), "column_name", "n_missing",
        (F.try_divide(F.col("n_missing") * 100.0, F.col("n_rows"))).alias("pct_missing"),
        F.row_number().over(w).cast("int").alias("rank"))


def describe(df: DataFrame, columns: Sequence[str] | None = None, exact: bool = True,
             accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per numeric column.

    Moments come from one aggregate. Exact quartiles interpolate linearly
    between the order statistics around ``(n-1)p`` and are ranked by a
    distributed sort (:func:`exact_quantiles`), never buffered in one task;
    the approximate form takes ``percentile_approx`` with a bounded sketch
    (rank error at most ``count / accuracy``) inside the same aggregate.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    probs = [0.25, 0.5, 0.75]
    aggs = []
    for i, c in enumerate(columns):
        x = col(c).cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
        if not exact:
            aggs.append(F.percentile_approx(x, probs, accuracy).alias(f"q{i}"))
    one = df.agg(*aggs)

    def fields(i: int, c: str) -> list:
        out = [F.lit(c).alias("column_name"), F.lit(i).alias("_pos"), F.col(f"c{i}").alias("count"),
               F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min")]
        if not exact:
            out += [F.col(f"q{i}")[j].alias(n) for j, n in enumerate(("q25", "q50", "q75"))]
        return out + [F.col(f"hi{i}").alias("max")]

    rows = F.array(*[F.struct(*fields(i, c)) for i, c in enumerate(columns)])
    stats = one.select(F.inline(rows))
    if exact:
        q = exact_quantiles(df, columns, probs)
        wide = q.groupBy("column_name").agg(
            *[F.max(F.when(F.col("p") == F.lit(p), F.col("value"))).alias(n)
              for p, n in zip(probs, ("q25", "q50", "q75"))])
        stats = stats.join(wide, "column_name", "left")
    return stats.orderBy("_pos").select("column_name", "count", "mean", "std", "min", "q25", "q50",
                                        "q75", "max")


def category_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per value of each column over all rows (NULL rows stay in the denominator)."""
    counts = vocabulary_frame(df, list(columns))
    total = df.count()
    return counts.select("column_name", "value", "n",
                         F.try_divide(F.col("n").cast("double"), F.lit(float(total))).alias("share"))


def histogram(df: DataFrame, variables: dict, bins: int = 10) -> DataFrame:
    """Equal-width histogram per variable, empty bins included.

    ``variables`` maps an output name to a column expression. Per variable the
    range is [min, max] over non-null values (a constant spans value +- 0.5);
    bins are [lo, hi) except the last, which is closed. Ranges come from one
    aggregate; counts from one grouped aggregate over an unpivot.
    """
    names = list(variables)
    stats = df.agg(*[agg for i, n in enumerate(names)
                     for agg in (F.min(variables[n]).alias(f"lo{i}"), F.max(variables[n]).alias(f"hi{i}"))]
                   ).collect()[0]
    ranges = {}
    for i, n in enumerate(names):
        lo, hi = stats[f"lo{i}"], stats[f"hi{i}"]
        if lo is None:
            continue
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        ranges[n] = (float(lo), float(hi))
    spark = df.sparkSession
    if not ranges:
        return spark.createDataFrame([], "column_name string, bin int, lo double, hi double, n long")
    pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), variables[n].cast("double").alias("x"),
                               F.lit(ranges[n][0]).alias("lo0"), F.lit(ranges[n][1]).alias("hi0"))
                      for n in ranges])
    # The quotient may round to the wrong side of an edge, so the bin is settled by
    # comparing with the edges themselves, computed as in the grid below.
    width = F.col("hi0") - F.col("lo0")
    near = F.least(F.floor((F.col("x") - F.col("lo0")) / width * F.lit(float(bins))) + 1, F.lit(bins)).cast("int")

    def edge(b):
        return F.col("lo0") + width * b / F.lit(bins)

    step = (F.when((F.col("near") < bins) & (F.col("x") >= edge(F.col("near"))), 1)
            .when((F.col("near") > 1) & (F.col("x") < edge(F.col("near") - 1)), -1).otherwise(0))
    assigned = (df.select(F.inline(pairs)).where(F.col("x").isNotNull()).withColumn("near", near)
                .select("column_name", (F.col("near") + step).alias("bin")))
    counts = assigned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid_rows = []
    for n, (lo, hi) in ranges.items():
        width = hi - lo
        for b in range(1, bins + 1):
            grid_rows.append((n, b, lo + width * (b - 1) / bins, hi if b == bins else lo + width * b / bins))
    grid = spark.createDataFrame(grid_rows, "column_name string, bin int, lo double, hi double")
    return (F.broadcast(grid).join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def target_rate_by_bin(df: DataFrame, value, edges: Sequence[float], label: str = "TARGET") -> DataFrame:
    """Rows and mean label per left-open, right-closed bin; empty bins included."""
    from riskframe.functions import cut
    binned = df.select(cut(value, edges).alias("bin"), col(label).cast("double").alias("_y"))
    counts = (binned.where(F.col("bin").isNotNull()).groupBy("bin")
              .agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("target_rate")))
    spark = df.sparkSession
    grid = spark.createDataFrame([(i, float(edges[i - 1]), float(edges[i])) for i in range(1, len(edges))],
                                 "bin int, lo double, hi double")
    return (F.broadcast(grid).join(counts, "bin", "left")
            .select("bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "target_rate"))


def pearson_with(df: DataFrame, target: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson r of each column with ``target`` over pairwise-complete finite rows.

    NULL when fewer than two such rows or either side is constant (no ANSI
    division error): ``r = sxy / sqrt(sxx * syy)`` with ``try_divide``.
    """
    columns = list(columns) if columns is not None else numeric_columns(df)
    y = finite(target)
    aggs = []
    for i, c in enumerate(columns):
        x = finite(c)
        aggs += [F.regr_sxy(y, x).alias(f"xy{i}"), F.regr_sxx(y, x).alias(f"xx{i}"),
                 F.regr_syy(y, x).alias(f"yy{i}")]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.try_divide(F.col(f"xy{i}"), F.sqrt(F.col(f"xx{i}") * F.col(f"yy{i}"))).alias("r"))
                     for i, c in enumerate(columns)])
    return one.select(F.inline(rows)).select("column_name", _clamp_unit(F.col("r")).alias("r"))


def _clamp_unit(r):
    """Clamp rounding overshoot into [-1, 1]; NULL stays NULL (unlike least/greatest)."""
    return F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)


def drift(train: DataFrame, test: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How far two tables differ in each column: ``(column_name, train_null_share,
    test_null_share, distance)``, the distance running from 0 (same distribution of non-null
    values) to 1 (no value in common).

    For numbers it is the Kolmogorov-Smirnov statistic, the largest gap between the two
    cumulative shares; for text the total variation, half the sum of the gaps between the
    shares of each value. It is NULL when a table has no value in the column.

    Values are counted before they are sorted, so frequent ones cost no more than rare ones.
    """
    work_dir(train.sparkSession)
    nulls = [null_shares(df, columns).select("column_name", F.col("null_share").alias(f"{side}_null_share"),
                                             (F.col("n_rows") - F.col("n_missing")).alias(f"n_{side}"))
             for df, side in ((train, "train"), (test, "test"))]
    sizes = nulls[0].join(nulls[1], "column_name").checkpoint()
    both = train.select(*[col(c) for c in columns], F.lit(1).alias("_train")).unionByName(
        test.select(*[col(c) for c in columns], F.lit(0).alias("_train")))
    texts = string_columns(both)

    def counts(names: Sequence[str], kind: str) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("column_name"), col(c).cast(kind).alias("value")) for c in names]
        pairs = F.array(*pairs).cast(f"array<struct<column_name: string, value: {kind}>>")
        return (both.select("_train", F.inline(pairs)).where("value is not null").groupBy("column_name", "value")
                .agg(F.sum("_train").alias("train"), F.sum(1 - F.col("_train")).alias("test")))

    def gap(a, b):
        return F.abs(F.try_divide(a, F.col("n_train")) - F.try_divide(b, F.col("n_test")))

    numbers = running_totals(counts([c for c in columns if c not in texts], "double"), "column_name", "value",
                             ["train", "test"]).join(F.broadcast(sizes), "column_name").groupBy("column_name").agg(
        F.max(gap(F.col("train_before") + F.col("train"), F.col("test_before") + F.col("test"))).alias("distance"))
    words = counts(texts, "string").join(F.broadcast(sizes), "column_name").groupBy("column_name").agg(
        (F.sum(gap(F.col("train"), F.col("test"))) / 2).alias("distance"))
    return sizes.join(numbers.union(words), "column_name", "left").select(
        "column_name", "train_null_share", "test_null_share", "distance")


def column_contents(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, n_rows, n_missing, n_distinct)`` of every column, from one
    scan that counts the rows of each value."""
    values = [(col(f.name) + F.lit(0.0) if isinstance(f.dataType, T.DoubleType) else col(f.name)).cast("string")
              for f in df.schema.fields]  # adding 0.0 makes -0.0 and 0.0 one value
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), v.alias("value")) for c, v in zip(df.columns, values)])
    counts = df.select(F.inline(pairs)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("n_missing"),
        F.count("value").alias("n_distinct"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(found, "column_name", "left").fillna(0).select(
        F.lit(table_name).alias("table_name"), "column_name", "n_rows", "n_missing", "n_distinct")


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def schema_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, column_name string, position int, kind string")
