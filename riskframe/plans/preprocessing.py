"""Preprocessing jobs: fitted fills, scaling, collinearity pruning, encoders and splits.

Every fit is one aggregate over the table returning one number (or name) per
column; every apply is a projection that reuses that small state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions import col
from riskframe.operators.aggregate import numeric_columns, string_columns
from riskframe.operators.clean import (
    fit_means,
    fit_medians,
    fit_one_hot,
    fit_standard_scaler,
    median_frame,
)
from riskframe.operators.correlation import correlations
from riskframe.operators.relational import exclude_value, stack_train_test
from riskframe.operators.split import holdout_flag, stratified_flag
from riskframe.plans.applications import KEY, LABEL
from riskframe.session import work_path
from riskframe.sources import read_table, schema_of, write_table

SCALED_COLUMNS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "DAYS_BIRTH"]
SPLIT_SEED = 42


def _stack(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stack_train_test(read_table(spark, tables_dir, "application_train"),
                            read_table(spark, tables_dir, "application_test"), LABEL)


def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "application_train")


def kept_training_applicants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training applicants the cleaning keeps (gender not 'XNA'; NULL kept)."""
    return exclude_value(_train(spark, tables_dir), "CODE_GENDER", "XNA")


def _feature_columns(table: str = "application_train") -> list[str]:
    return [f.name for f in schema_of(table).fields
            if not isinstance(f.dataType, T.StringType) and f.name not in (KEY, LABEL)]


# --------------------------------------------------------------------------- fills

def fill_mean_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the non-null finite values of each numeric application column over
    train and test together. The filled rows of both are written to
    ``filled/applications_mean`` in the working folder."""
    stack = _stack(spark, tables_dir)
    means = fit_means(stack, numeric_columns(stack, (KEY, LABEL)))
    write_table(means.apply(stack), work_path(spark, "filled", "applications_mean"))
    return means.to_frame(spark, "fill_value")


def _fill_mean_sql() -> str:
    stack = ("(SELECT * FROM application_train UNION ALL BY NAME "
             "SELECT *, CAST(2 AS INTEGER) AS TARGET FROM application_test)")
    return "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, AVG(CAST({c} AS DOUBLE)) AS fill_value FROM {stack}"
                                for c in _feature_columns())


FILL_MEAN_VALUES_SQL = _fill_mean_sql()


def fill_median_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median of each numeric training column (mean of the two middle values
    for an even count), learned on training rows only. Training and test rows filled
    with them are written to ``filled/train_median`` and ``filled/test_median``."""
    train = _train(spark, tables_dir)
    medians = fit_medians(train, numeric_columns(train, (KEY, LABEL)))
    write_table(medians.apply(train), work_path(spark, "filled", "train_median"))
    write_table(medians.apply(read_table(spark, tables_dir, "application_test")), work_path(spark, "filled", "test_median"))
    return medians.to_frame(spark, "median")


FILL_MEDIAN_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, MEDIAN(CAST({c} AS DOUBLE)) AS median FROM application_train"
    for c in _feature_columns())


def fill_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based medians of each numeric training column (rank error within
    0.1% of the count), for inputs too large for exact order statistics."""
    train = _train(spark, tables_dir)
    return median_frame(train, numeric_columns(train, (KEY, LABEL)), exact=False, accuracy=100000)


# --------------------------------------------------------------------------- scaling

def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five amounts and age centred and divided by their population standard
    deviation on training rows (0 for a constant column, NULL stays NULL)."""
    train = _train(spark, tables_dir)
    scaler = fit_standard_scaler(train, SCALED_COLUMNS)
    return scaler.apply(train.select(KEY, *SCALED_COLUMNS))


STANDARD_SCALE_SQL = f"""
WITH s AS (SELECT {", ".join(f"AVG(CAST({c} AS DOUBLE)) AS m_{c}, STDDEV_POP(CAST({c} AS DOUBLE)) AS s_{c}"
                             for c in SCALED_COLUMNS)} FROM application_train)
SELECT SK_ID_CURR, {", ".join(f"CASE WHEN {c} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0 "
                              f"ELSE ({c} - m_{c}) / s_{c} END AS {c}" for c in SCALED_COLUMNS)}
FROM application_train, s
"""


# --------------------------------------------------------------------------- collinearity

def collinear_columns(df: DataFrame, columns: list[str], threshold: float = 0.95) -> DataFrame:
    """Columns whose |r| with any earlier column exceeds the threshold, each with the
    earliest such partner (partners may themselves be dropped)."""
    near = correlations(df, columns).where((F.col("a") < F.col("b")) & (F.abs("r") > threshold))
    names = F.array(*[F.lit(c) for c in columns])
    first = near.groupBy("b").agg(F.min(F.struct("a", F.abs("r").alias("abs_r"))).alias("m"))
    return first.select(names[F.col("b")].alias("column_name"), names[F.col("m.a")].alias("partner"), F.col("m.abs_r").alias("abs_r"))


def drop_collinear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric application columns (train and test together, table order) dropped
    because |r| > 0.95 with an earlier column, with the earliest such partner."""
    stack = _stack(spark, tables_dir)
    return collinear_columns(stack, numeric_columns(stack, (KEY, LABEL)))


def apply_drop_collinear(matrix: DataFrame, dropped: DataFrame) -> DataFrame:
    """Drop the listed columns from a feature matrix; the key and label always stay."""
    names = [r["column_name"] for r in dropped.select("column_name").collect()]
    return matrix.drop(*[c for c in names if c not in (KEY, LABEL) and c in matrix.columns])


def _drop_collinear_sql() -> str:
    cols = _feature_columns()
    typed = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)
    order = " UNION ALL ".join(f"SELECT '{c}' AS c, {i} AS p" for i, c in enumerate(cols))
    return f"""
WITH t AS (SELECT row_number() OVER () AS rid, {typed}
           FROM (SELECT * FROM application_train UNION ALL BY NAME
                 SELECT *, CAST(2 AS INTEGER) AS TARGET FROM application_test)),
l AS (SELECT rid, c, v FROM t UNPIVOT INCLUDE NULLS (v FOR c IN ({", ".join(cols)}))),
o AS ({order}),
pairs AS (
    SELECT x.c AS a, y.c AS b,
           CASE WHEN MIN(x.v) FILTER (WHERE y.v IS NOT NULL) = MAX(x.v) FILTER (WHERE y.v IS NOT NULL)
                  OR MIN(y.v) FILTER (WHERE x.v IS NOT NULL) = MAX(y.v) FILTER (WHERE x.v IS NOT NULL) THEN NULL
                ELSE ABS(REGR_SXY(y.v, x.v) / NULLIF(SQRT(REGR_SXX(y.v, x.v) * REGR_SYY(y.v, x.v)), 0)) END AS abs_r
    FROM l x JOIN l y ON x.rid = y.rid
    GROUP BY x.c, y.c),
hits AS (SELECT b AS column_name, a AS partner, LEAST(abs_r, 1.0) AS abs_r, oa.p AS pa
         FROM pairs JOIN o oa ON oa.c = a JOIN o ob ON ob.c = b
         WHERE oa.p < ob.p AND abs_r > 0.95)
SELECT column_name, arg_min(partner, pa) AS partner, arg_min(abs_r, pa) AS abs_r
FROM hits GROUP BY column_name
"""


DROP_COLLINEAR_SQL = _drop_collinear_sql()


# --------------------------------------------------------------------------- fitted pipeline

def preprocessing_fit_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit median imputation, standard scaling and one-hot encoding on training rows
    and apply the same fitted state to training and test rows.

    Output: key, ``part`` ('train' or 'test'), the scaled numeric columns and the
    indicator columns. Categories unseen in training give all-zero indicators.
    """
    train = _train(spark, tables_dir)
    test = read_table(spark, tables_dir, "application_test")
    numeric = numeric_columns(train, (KEY, LABEL))
    categorical = string_columns(train)
    medians = fit_medians(train, numeric)
    imputed_train = medians.apply(train)
    scaler = fit_standard_scaler(imputed_train, numeric)
    encoder = fit_one_hot(train, categorical)

    def transform(df: DataFrame, part: str) -> DataFrame:
        out = encoder.apply(scaler.apply(medians.apply(df.select(KEY, *numeric, *categorical))))
        return out.select(KEY, F.lit(part).alias("part"), *[col(c) for c in out.columns if c != KEY])

    return transform(train, "train").unionByName(transform(test, "test"))


# --------------------------------------------------------------------------- splits

def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept training applicant in training or validation (about 20%), decided by
    a seeded hash of the key only."""
    kept = kept_training_applicants(spark, tables_dir).select(KEY)
    return holdout_flag(kept, KEY, 0.2, SPLIT_SEED)


HOLDOUT_SPLIT_SQL = """
SELECT SK_ID_CURR,
       CAST(('0x' || substr(md5('42:' || CAST(SK_ID_CURR AS VARCHAR)), 1, 15))::BIGINT AS DOUBLE)
           / 1152921504606846976.0 < 0.2 AS is_valid
FROM application_train WHERE CODE_GENDER IS DISTINCT FROM 'XNA'
"""


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept training applicants split 70/30 within each label class, exactly
    round(0.3 c) validation rows per class of c, by a seeded hash of the key."""
    kept = kept_training_applicants(spark, tables_dir).select(KEY, LABEL)
    return stratified_flag(kept, KEY, LABEL, 0.3, SPLIT_SEED)


STRATIFIED_SPLIT_SQL = """
WITH h AS (
    SELECT SK_ID_CURR, TARGET,
           ('0x' || substr(md5('42:' || CAST(SK_ID_CURR AS VARCHAR)), 1, 15))::BIGINT AS hv
    FROM application_train WHERE CODE_GENDER IS DISTINCT FROM 'XNA'),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY TARGET ORDER BY hv, SK_ID_CURR) AS rn,
             COUNT(*) OVER (PARTITION BY TARGET) AS c FROM h)
SELECT SK_ID_CURR, TARGET, rn <= (c * 3000 + 5000) // 10000 AS is_valid FROM r
"""
