"""Cleaning steps that learn from the data: sparse-column pruning, mean and
median fills, one-hot vocabularies, standard scaling and collinearity pruning.

Each learning step is split into a *fit* that runs one aggregate job and
returns small state (one number or name per column) and an *apply* that is a
lazy projection, so the state learned on one table can be reused on another.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions import col, finite, safe_log1p
from riskframe.operators.aggregate import string_columns
from riskframe.operators.quantiles import exact_quantiles


# --------------------------------------------------------------------------- null shares

def null_shares(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column_name``, ``n_missing``, ``n_rows``, ``null_share``.

    A single aggregate over the table (one scan whatever the column count),
    then an unpivot of that one row.
    """
    columns = list(columns) if columns is not None else df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(col(c).isNull()).alias(f"__m{i}") for i, c in enumerate(columns)]
    one = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                               F.col(f"__m{i}").alias("n_missing")) for i, c in enumerate(columns)])
    return (one.select(F.col("__rows").alias("n_rows"), F.inline(pairs))
            .select("column_name", "position", "n_missing", "n_rows",
                    F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows")).alias("null_share")))


@dataclass
class SparsePruner:
    """Fitted sparse-column pruning: the columns to drop and every null share."""
    threshold: float
    shares: dict[str, float] = field(default_factory=dict)
    drop: list[str] = field(default_factory=list)

    def apply(self, df: DataFrame) -> DataFrame:
        present = [c for c in self.drop if c in df.columns]
        return df.drop(*present)


def _null_count_row(df: DataFrame, tag: str) -> DataFrame:
    """One row: ``tag``, row count and an array of per-column null counts."""
    counts = F.array(*[F.count_if(col(c).isNull()) for c in df.columns]) if df.columns else F.array()
    return df.agg(F.lit(tag).alias("tag"), F.count(F.lit(1)).alias("rows"), counts.alias("nulls"))


def fit_sparse_pruners(specs: dict[str, tuple[DataFrame, float, Iterable[str]]]) -> dict[str, SparsePruner]:
    """Fit several sparse-column pruners in one Spark job.

    ``specs`` maps a name to ``(frame, threshold, keep)``. Each frame becomes a
    single-row aggregate of null counts; the rows are unioned and collected
    together (one small row per frame).
    """
    if not specs:
        return {}
    parts = [_null_count_row(df, name) for name, (df, _, _) in specs.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    got = {r["tag"]: r for r in union.collect()}
    out = {}
    for name, (df, threshold, keep) in specs.items():
        r = got[name]
        rows = r["rows"]
        shares = {c: (n / rows if rows else 0.0) for c, n in zip(df.columns, r["nulls"])}
        keep = set(keep)
        drop = [c for c in df.columns if shares[c] > threshold and c not in keep]
        out[name] = SparsePruner(threshold, shares, drop)
    return out


def fit_sparse_pruner(df: DataFrame, threshold: float = 0.5, keep: Iterable[str] = ()) -> SparsePruner:
    """Columns whose null share is strictly above the threshold (one job, one row collected)."""
    return fit_sparse_pruners({"t": (df, threshold, keep)})["t"]


# --------------------------------------------------------------------------- fills

def log1p_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Overwrite amounts with ``log(1 + x)``; NULL outside the logarithm's domain."""
    return df.withColumns({c: safe_log1p(c) for c in cols})


@dataclass
class ColumnValues:
    """Fitted per-column numbers (means, medians, ...), applied as NULL fills."""
    values: dict[str, float | None]

    def apply(self, df: DataFrame) -> DataFrame:
        out = []
        for name in df.columns:
            if name in self.values and self.values[name] is not None:
                v = self.values[name]
                kind = df.schema[name].dataType
                c = col(name)
                if isinstance(kind, T.BooleanType):
                    # A flag's mean is a share, so a filled flag becomes a double.
                    c = c.cast("double")
                fill = F.lit(v).cast(kind) if isinstance(kind, (T.FloatType, T.DoubleType)) else F.lit(v)
                out.append(F.coalesce(c, fill).alias(name))
            else:
                out.append(col(name))
        return df.select(*out)

    def to_frame(self, spark, value_name: str):
        rows = [(k, None if v is None else float(v)) for k, v in self.values.items()]
        return spark.createDataFrame(rows, f"column_name string, {value_name} double")


def fit_means(df: DataFrame, columns: Sequence[str]) -> ColumnValues:
    """Mean of the non-null, finite values of each column (one aggregate)."""
    if not columns:
        return ColumnValues({})
    row = df.agg(*[F.avg(finite(c)).alias(f"_m{i}") for i, c in enumerate(columns)]).collect()[0]
    return ColumnValues({c: row[f"_m{i}"] for i, c in enumerate(columns)})


def median_frame(df: DataFrame, columns: Sequence[str], exact: bool = True,
                 accuracy: int = 10000, name: str = "median") -> DataFrame:
    """Per-column medians as a lazy ``(column_name, median)`` table.

    Exact medians (mean of the two middle values for an even count) are ranked
    by a distributed sort (:func:`exact_quantiles`), so no task holds a whole
    column. The approximate form is one aggregate of ``percentile_approx``
    with a bounded sketch, whose rank error is at most ``1/accuracy`` of the
    count.
    """
    if exact:
        names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                                "column_name string, _pos int")
        medians = exact_quantiles(df, columns, [0.5]).select("column_name", F.col("value").alias(name))
        return names.join(medians, "column_name", "left").orderBy("_pos").select("column_name", name)
    aggs = [F.percentile_approx(col(c).cast("double"), 0.5, accuracy).alias(f"_q{i}")
            for i, c in enumerate(columns)]
    one = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_q{i}").alias(name))
                      for i, c in enumerate(columns)])
    return one.select(F.inline(pairs))


def fit_medians(df: DataFrame, columns: Sequence[str], exact: bool = True) -> ColumnValues:
    rows = median_frame(df, columns, exact).collect()
    return ColumnValues({r["column_name"]: r["median"] for r in rows})


# --------------------------------------------------------------------------- scaling

@dataclass
class StandardScaler:
    """Centre and divide by the population standard deviation; 0 for constant columns."""
    means: dict[str, float | None]
    stds: dict[str, float | None]

    def expr(self, name: str) -> Column:
        m, s = self.means.get(name), self.stds.get(name)
        x = col(name).cast("double")
        if m is None:
            return F.lit(None).cast("double")
        if not s:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(m)) / F.lit(s)

    def apply(self, df: DataFrame) -> DataFrame:
        return df.select(*[self.expr(c).alias(c) if c in self.means else col(c) for c in df.columns])


def fit_standard_scaler(df: DataFrame, columns: Sequence[str]) -> StandardScaler:
    aggs = []
    for i, c in enumerate(columns):
        x = col(c).cast("double")
        aggs += [F.avg(x).alias(f"_m{i}"), F.stddev_pop(x).alias(f"_s{i}")]
    row = df.agg(*aggs).collect()[0]
    return StandardScaler({c: row[f"_m{i}"] for i, c in enumerate(columns)},
                          {c: row[f"_s{i}"] for i, c in enumerate(columns)})


# --------------------------------------------------------------------------- one-hot

def vocabulary_frame(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(column_name, value, n)`` for every distinct non-null value, one shuffle.

    The string columns are unpivoted into ``(column_name, value)`` and counted
    in a single grouped aggregate with map-side combining.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, value string, n long")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value"))
                      for c in columns])
    return (df.select(F.inline(pairs)).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


@dataclass
class OneHotEncoder:
    """Fitted one-hot vocabulary: ``<col>_<value>`` indicators, sorted by value.

    NULL and values unseen at fit time give zeros in every indicator of the column.
    """
    vocab: dict[str, list[str]]

    def names(self) -> dict[tuple[str, str], str]:
        """Output name per (column, value): ``<col>_<value>``.

        Spark resolves names ignoring case, so an indicator whose name equals an
        earlier one ignoring case (``..._Retail`` after ``..._retail``) gets a
        ``~2``, ``~3``... suffix instead of failing the plan.
        """
        seen: dict[str, int] = {}
        out = {}
        for c, vals in self.vocab.items():
            for v in vals:
                name = f"{c}_{v}"
                low = name.lower()
                seen[low] = seen.get(low, 0) + 1
                out[(c, v)] = name if seen[low] == 1 else f"{name}~{seen[low]}"
        return out

    def output_columns(self) -> list[str]:
        return list(self.names().values())

    def apply(self, df: DataFrame, drop_input: bool = True) -> DataFrame:
        names = self.names()
        out: list[Column] = []
        for name in df.columns:
            if name in self.vocab:
                if not drop_input:
                    out.append(col(name))
                c = col(name)
                out += [c.eqNullSafe(F.lit(v)).cast("int").alias(names[(name, v)]) for v in self.vocab[name]]
            else:
                out.append(col(name))
        return df.select(*out)


def fit_one_hot(df: DataFrame, columns: Sequence[str] | None = None) -> OneHotEncoder:
    columns = list(columns) if columns is not None else string_columns(df)
    rows = vocabulary_frame(df, columns).select("column_name", "value").collect()
    vocab: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        vocab[r["column_name"]].append(r["value"])
    return OneHotEncoder({c: sorted(v) for c, v in vocab.items()})


# --------------------------------------------------------------------------- helpers
