"""Profiling jobs over the eight source tables and the training applications."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions import DAYS_SENTINEL, col, days_to_years, flag_sum
from riskframe.operators import correlation, profile
from riskframe.operators.aggregate import string_columns
from riskframe.operators.clean import null_shares
from riskframe.operators.relational import extremes, stack_train_test
from riskframe.plans.applications import CONTACT_FLAGS, KEY, LABEL
from riskframe.sources import TABLE_NAMES, read_table, schema_of

# Category columns whose value shares the profile charts.
CATEGORY_COLUMNS = ["NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY",
                    "NAME_TYPE_SUITE", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE",
                    "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE", "OCCUPATION_TYPE",
                    "WEEKDAY_APPR_PROCESS_START", "ORGANIZATION_TYPE", "FONDKAPREMONT_MODE",
                    "HOUSETYPE_MODE", "WALLSMATERIAL_MODE", "EMERGENCYSTATE_MODE"]

# Five-year age bands from 20 to 70.
AGE_EDGES = [20.0 + 5.0 * i for i in range(11)]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def tenure_years() -> F.Column:
    """Employment tenure in years with the not-employed sentinel counted as zero."""
    d = col("DAYS_EMPLOYED")
    return days_to_years(F.when(d == F.lit(DAYS_SENTINEL), F.lit(0)).otherwise(d))


# --------------------------------------------------------------------------- table-wide

def table_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and stored columns of each source table (row counts come from Parquet metadata)."""
    return _union([profile.table_shape(read_table(spark, tables_dir, t), t) for t in TABLE_NAMES])


def _table_shapes_sql() -> str:
    parts = [f"SELECT '{t}' AS table_name, COUNT(*) AS n_rows, "
             f"(SELECT CAST(COUNT(*) AS INTEGER) FROM information_schema.columns WHERE table_name = '{t}') AS n_columns "
             f"FROM {t}" for t in TABLE_NAMES]
    return "\nUNION ALL\n".join(parts)


TABLE_SHAPES_SQL = _table_shapes_sql()


def column_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of every source table as categorical (text) or numerical, from
    the stored schemas only."""
    rows = [r for t in TABLE_NAMES for r in profile.column_kinds(read_table(spark, tables_dir, t), t)]
    return profile.schema_frame(spark, rows)


COLUMN_KINDS_SQL = """
SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE WHEN data_type = 'VARCHAR' THEN 'categorical' ELSE 'numerical' END AS kind
FROM information_schema.columns
WHERE table_name IN ('application_train', 'application_test', 'bureau', 'bureau_balance',
                     'previous_application', 'credit_card_balance', 'pos_cash_balance',
                     'installments_payments')
"""


def category_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per distinct non-null value of every text column of every source table
    (exact text, so case and white-space variants are separate values)."""
    frames = []
    for t in TABLE_NAMES:
        df = read_table(spark, tables_dir, t)
        if string_columns(df):
            frames.append(profile.value_counts(df).select(F.lit(t).alias("table_name"), "*"))
    return _union(frames)


def _category_value_counts_sql() -> str:
    parts = []
    for t in TABLE_NAMES:
        for f in schema_of(t).fields:
            if isinstance(f.dataType, T.StringType):
                parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {f.name} AS value, "
                             f"COUNT(*) AS n FROM {t} WHERE {f.name} IS NOT NULL GROUP BY {f.name}")
    return "\nUNION ALL\n".join(parts)


CATEGORY_VALUE_COUNTS_SQL = _category_value_counts_sql()


def missing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count and percent of every column of every source table, ranked most
    missing first (ties by column position); one aggregate per table."""
    return _union([profile.missing_report(read_table(spark, tables_dir, t), t) for t in TABLE_NAMES])


def _missing_report_sql() -> str:
    parts = []
    for t in TABLE_NAMES:
        for i, f in enumerate(schema_of(t).fields):
            parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {i + 1} AS position, "
                         f"COUNT(*) - COUNT({f.name}) AS n_missing, COUNT(*) AS n_rows FROM {t}")
    return f"""
WITH m AS ({" UNION ALL ".join(parts)})
SELECT table_name, column_name, n_missing,
       CASE WHEN n_rows = 0 THEN NULL ELSE n_missing * 100.0 / n_rows END AS pct_missing,
       CAST(ROW_NUMBER() OVER (PARTITION BY table_name ORDER BY n_missing DESC, position) AS INTEGER) AS rank
FROM m
"""


MISSING_REPORT_SQL = _missing_report_sql()


def sparse_column_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns the default job prunes: null share strictly above the threshold, per
    input (history tables at 0.5, bureau also at 0.3, the stacked applications at 0.5)."""
    inputs = [(t, read_table(spark, tables_dir, t), 0.5) for t in
              ("bureau", "previous_application", "pos_cash_balance", "credit_card_balance",
               "installments_payments")]
    inputs.append(("bureau", read_table(spark, tables_dir, "bureau"), 0.3))
    stack = stack_train_test(read_table(spark, tables_dir, "application_train"),
                             read_table(spark, tables_dir, "application_test"), LABEL)
    inputs.append(("application", stack, 0.5))
    frames = [null_shares(df).where(F.col("null_share") > F.lit(th))
              .select(F.lit(name).alias("table_name"), F.lit(th).alias("threshold"),
                      "column_name", "null_share")
              for name, df, th in inputs]
    return _union(frames)


def _sparse_column_report_sql() -> str:
    def shares(name, source, table):
        return " UNION ALL ".join(
            f"SELECT '{name}' AS table_name, '{f.name}' AS column_name, "
            f"AVG(CASE WHEN {f.name} IS NULL THEN 1.0 ELSE 0.0 END) AS null_share FROM {source}"
            for f in schema_of(table).fields)
    parts = []
    for t in ("bureau", "previous_application", "pos_cash_balance", "credit_card_balance",
              "installments_payments"):
        parts.append(f"SELECT table_name, 0.5 AS threshold, column_name, null_share FROM ({shares(t, t, t)}) "
                     f"WHERE null_share > 0.5")
    parts.append(f"SELECT table_name, 0.3 AS threshold, column_name, null_share FROM "
                 f"({shares('bureau', 'bureau', 'bureau')}) WHERE null_share > 0.3")
    stack = ("(SELECT * FROM application_train UNION ALL BY NAME "
             "SELECT *, CAST(2 AS INTEGER) AS TARGET FROM application_test)")
    parts.append(f"SELECT table_name, 0.5 AS threshold, column_name, null_share FROM "
                 f"({shares('application', stack, 'application_train')}) WHERE null_share > 0.5")
    return "\nUNION ALL\n".join(parts)


SPARSE_COLUMN_REPORT_SQL = _sparse_column_report_sql()


# --------------------------------------------------------------------------- training applications

def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "application_train")


def class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training applicants and their percent per label value."""
    return profile.class_balance(_train(spark, tables_dir), LABEL)


CLASS_BALANCE_SQL = """
SELECT TARGET, COUNT(*) AS Total, COUNT(*) * 100.0 / SUM(COUNT(*)) OVER () AS Percent
FROM application_train GROUP BY TARGET
"""


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max of every
    numeric training-application column."""
    return profile.describe(_train(spark, tables_dir), exact=True)


def describe_numeric_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same summary with sketch-based quartiles (rank error within 1% of the count)."""
    return profile.describe(_train(spark, tables_dir), exact=False, accuracy=10000)


def _describe_sql() -> str:
    cols = [f.name for f in schema_of("application_train").fields if not isinstance(f.dataType, T.StringType)]
    parts = [f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean, STDDEV_SAMP({c}) AS std, "
             f"CAST(MIN({c}) AS DOUBLE) AS min, QUANTILE_CONT({c}, 0.25) AS q25, QUANTILE_CONT({c}, 0.5) AS q50, "
             f"QUANTILE_CONT({c}, 0.75) AS q75, CAST(MAX({c}) AS DOUBLE) AS max FROM application_train"
             for c in cols]
    return "\nUNION ALL\n".join(parts)


DESCRIBE_NUMERIC_SQL = _describe_sql()


def category_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all training applicants holding each value of sixteen category
    columns (NULL rows stay in the denominator)."""
    return profile.category_shares(_train(spark, tables_dir), CATEGORY_COLUMNS)


def _category_shares_sql() -> str:
    parts = [f"SELECT '{c}' AS column_name, {c} AS value, COUNT(*) AS n, "
             f"COUNT(*) * 1.0 / (SELECT COUNT(*) FROM application_train) AS share "
             f"FROM application_train WHERE {c} IS NOT NULL GROUP BY {c}" for c in CATEGORY_COLUMNS]
    return "\nUNION ALL\n".join(parts)


CATEGORY_SHARES_SQL = _category_shares_sql()


def contact_count_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of the number of contact channels among training applicants."""
    train = _train(spark, tables_dir)
    total = train.count()
    cnt = flag_sum(CONTACT_FLAGS).cast("int").alias("contact_cnt")
    return (train.select(cnt).where(F.col("contact_cnt").isNotNull()).groupBy("contact_cnt")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("contact_cnt", "n", (F.col("n") / F.lit(float(total))).alias("share")))


CONTACT_COUNT_SHARES_SQL = """
SELECT CAST(FLAG_MOBIL + FLAG_EMP_PHONE + FLAG_WORK_PHONE + FLAG_CONT_MOBILE + FLAG_PHONE + FLAG_EMAIL AS INTEGER) AS contact_cnt,
       COUNT(*) AS n, COUNT(*) * 1.0 / (SELECT COUNT(*) FROM application_train) AS share
FROM application_train
WHERE FLAG_MOBIL + FLAG_EMP_PHONE + FLAG_WORK_PHONE + FLAG_CONT_MOBILE + FLAG_PHONE + FLAG_EMAIL IS NOT NULL
GROUP BY 1
"""


def histogram_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten equal-width bins of age, tenure (sentinel as zero) and four amounts for
    training applicants, empty bins included."""
    variables = {"age": days_to_years("DAYS_BIRTH"), "years_employed": tenure_years(),
                 "AMT_INCOME_TOTAL": col("AMT_INCOME_TOTAL").cast("double"),
                 "AMT_CREDIT": col("AMT_CREDIT").cast("double"),
                 "AMT_ANNUITY": col("AMT_ANNUITY").cast("double"),
                 "AMT_GOODS_PRICE": col("AMT_GOODS_PRICE").cast("double")}
    return profile.histogram(_train(spark, tables_dir), variables, bins=10)


def _histogram_sql() -> str:
    variables = {"age": "DAYS_BIRTH / -365.0",
                 "years_employed": "(CASE WHEN DAYS_EMPLOYED = 365243 THEN 0 ELSE DAYS_EMPLOYED END) / -365.0",
                 "AMT_INCOME_TOTAL": "AMT_INCOME_TOTAL", "AMT_CREDIT": "AMT_CREDIT",
                 "AMT_ANNUITY": "AMT_ANNUITY", "AMT_GOODS_PRICE": "AMT_GOODS_PRICE"}
    vals = " UNION ALL ".join(f"SELECT '{n}' AS column_name, CAST({e} AS DOUBLE) AS x FROM application_train"
                              for n, e in variables.items())
    return f"""
WITH v AS (SELECT * FROM ({vals}) WHERE x IS NOT NULL),
r AS (SELECT column_name,
             CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS lo0,
             CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS hi0
      FROM v GROUP BY column_name),
b AS (SELECT v.column_name,
             CAST(LEAST(FLOOR((x - lo0) / (hi0 - lo0) * 10.0) + 1, 10) AS INTEGER) AS bin
      FROM v JOIN r USING (column_name)),
grid AS (SELECT column_name, CAST(i AS INTEGER) AS bin,
                lo0 + (hi0 - lo0) * (i - 1) / 10 AS lo,
                CASE WHEN i = 10 THEN hi0 ELSE lo0 + (hi0 - lo0) * i / 10 END AS hi
         FROM r, range(1, 11) t(i))
SELECT g.column_name, g.bin, g.lo, g.hi, COUNT(b.bin) AS n
FROM grid g LEFT JOIN b ON g.column_name = b.column_name AND g.bin = b.bin
GROUP BY g.column_name, g.bin, g.lo, g.hi
"""


HISTOGRAM_BINS_SQL = _histogram_sql()


def target_rate_by_age_bin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate of training applicants per five-year age band (20, 70], bands
    left-open and right-closed, empty bands included."""
    return profile.target_rate_by_bin(_train(spark, tables_dir), days_to_years("DAYS_BIRTH"),
                                      AGE_EDGES, LABEL)


TARGET_RATE_BY_AGE_BIN_SQL = """
WITH a AS (SELECT DAYS_BIRTH / -365.0 AS age, TARGET FROM application_train),
grid AS (SELECT CAST(i AS INTEGER) AS bin, 20.0 + 5.0 * (i - 1) AS lo, 20.0 + 5.0 * i AS hi FROM range(1, 11) t(i))
SELECT g.bin, g.lo, g.hi, COUNT(a.age) AS n, AVG(a.TARGET) AS target_rate
FROM grid g LEFT JOIN a ON a.age > g.lo AND a.age <= g.hi
GROUP BY g.bin, g.lo, g.hi
"""


def income_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tenure mean, exact median, count and max, and exact median age, per income
    type of training applicants."""
    train = _train(spark, tables_dir)
    years = tenure_years()
    age = days_to_years("DAYS_BIRTH")
    rows = train.select("NAME_INCOME_TYPE", years.alias("y"), age.alias("a"))
    return profile.grouped_summary(rows, ["NAME_INCOME_TYPE"], [
        ("y", "mean", "years_employed_mean"), ("y", "median", "years_employed_median"),
        ("y", "count", "years_employed_count"), ("y", "max", "years_employed_max"),
        ("a", "median", "age_median")])


INCOME_TYPE_SUMMARY_SQL = """
WITH t AS (SELECT NAME_INCOME_TYPE,
                  (CASE WHEN DAYS_EMPLOYED = 365243 THEN 0 ELSE DAYS_EMPLOYED END) / -365.0 AS y,
                  DAYS_BIRTH / -365.0 AS a
           FROM application_train WHERE NAME_INCOME_TYPE IS NOT NULL)
SELECT NAME_INCOME_TYPE, AVG(y) AS years_employed_mean, MEDIAN(y) AS years_employed_median,
       COUNT(y) AS years_employed_count, MAX(y) AS years_employed_max, MEDIAN(a) AS age_median
FROM t GROUP BY NAME_INCOME_TYPE
"""


def target_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every numeric training column with the label, over
    rows where both are present and finite."""
    return profile.pearson_with(_train(spark, tables_dir), LABEL)


def _pearson_sql_expr(a: str, b: str) -> str:
    return (f"REGR_SXY(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) / "
            f"NULLIF(SQRT(REGR_SXX(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) * "
            f"REGR_SYY(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE))), 0)")


def _target_correlation_sql() -> str:
    cols = [f.name for f in schema_of("application_train").fields if not isinstance(f.dataType, T.StringType)]
    return "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, {_clamp(_pearson_sql_expr(c, LABEL))} AS r "
                                f"FROM application_train" for c in cols)


def _clamp(expr: str) -> str:
    return f"CASE WHEN ({expr}) > 1.0 THEN 1.0 WHEN ({expr}) < -1.0 THEN -1.0 ELSE ({expr}) END"


TARGET_CORRELATION_SQL = _target_correlation_sql()


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric training columns,
    pairwise-complete, diagonal included (one pass of moment matrices)."""
    return correlation.correlation_matrix(_train(spark, tables_dir))


def _correlation_matrix_sql() -> str:
    cols = [f.name for f in schema_of("application_train").fields if not isinstance(f.dataType, T.StringType)]
    typed = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)
    return f"""
WITH t AS (SELECT SK_ID_CURR AS rid, {typed} FROM application_train),
l AS (SELECT rid, c, v FROM t UNPIVOT INCLUDE NULLS (v FOR c IN ({", ".join(cols)})))
SELECT x.c AS col_a, y.c AS col_b,
       CASE WHEN MIN(x.v) FILTER (WHERE y.v IS NOT NULL) = MAX(x.v) FILTER (WHERE y.v IS NOT NULL)
              OR MIN(y.v) FILTER (WHERE x.v IS NOT NULL) = MAX(y.v) FILTER (WHERE x.v IS NOT NULL) THEN NULL
            ELSE {_clamp("REGR_SXY(y.v, x.v) / NULLIF(SQRT(REGR_SXX(y.v, x.v) * REGR_SYY(y.v, x.v)), 0)")}
       END AS r
FROM l x JOIN l y ON x.rid = y.rid
GROUP BY x.c, y.c
"""


CORRELATION_MATRIX_SQL = _correlation_matrix_sql()


def correlation_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most negative and ten most positive correlations with the label
    (ties by column name); each side is a top-k, not a sort."""
    corr = target_correlation(spark, tables_dir)
    return extremes(corr, "r", 10, tie="column_name").select(
        "side", F.col("rank").cast("int").alias("rank"), "column_name", "r")


def _correlation_extremes_sql() -> str:
    return f"""
WITH c AS (SELECT * FROM ({TARGET_CORRELATION_SQL}) WHERE r IS NOT NULL)
SELECT * FROM (
    SELECT 'bottom' AS side, CAST(ROW_NUMBER() OVER (ORDER BY r ASC, column_name ASC) AS INTEGER) AS rank, column_name, r FROM c)
WHERE rank <= 10
UNION ALL
SELECT * FROM (
    SELECT 'top' AS side, CAST(ROW_NUMBER() OVER (ORDER BY r DESC, column_name ASC) AS INTEGER) AS rank, column_name, r FROM c)
WHERE rank <= 10
"""


CORRELATION_EXTREMES_SQL = _correlation_extremes_sql()


def train_test_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the applicants to be scored differ from the training applicants, per column:
    null shares on both sides and the distance between the distributions."""
    train, test = (read_table(spark, tables_dir, t) for t in ("application_train", "application_test"))
    return profile.drift(train, test, [c for c in train.columns if c in test.columns and c != KEY])


def _train_test_drift_sql() -> str:
    parts = []
    for f in schema_of("application_test").fields:
        if f.name == KEY:
            continue
        text = isinstance(f.dataType, T.StringType)
        value = f.name if text else f"CASE WHEN isnan(CAST({f.name} AS DOUBLE)) THEN NULL ELSE CAST({f.name} AS DOUBLE) END"
        gap = "a / sum(a) OVER () - b / sum(b) OVER ()" if text else (
            "sum(a) OVER (ORDER BY x) / sum(a) OVER () - sum(b) OVER (ORDER BY x) / sum(b) OVER ()")
        parts.append(f"""
SELECT '{f.name}' AS column_name,
       (SELECT avg(CASE WHEN ({value}) IS NULL THEN 1.0 ELSE 0.0 END) FROM application_train) AS train_null_share,
       (SELECT avg(CASE WHEN ({value}) IS NULL THEN 1.0 ELSE 0.0 END) FROM application_test) AS test_null_share,
       (SELECT {'sum(abs(gap)) / 2' if text else 'max(abs(gap))'} FROM (
            SELECT {gap} AS gap FROM (
                SELECT x, CAST(count(*) FILTER (WHERE side = 'train') AS DOUBLE) AS a,
                       CAST(count(*) FILTER (WHERE side = 'test') AS DOUBLE) AS b
                FROM (SELECT {value} AS x, 'train' AS side FROM application_train
                      UNION ALL SELECT {value}, 'test' FROM application_test)
                WHERE x IS NOT NULL GROUP BY x))) AS distance""")
    return "\nUNION ALL\n".join(parts)


TRAIN_TEST_DRIFT_SQL = _train_test_drift_sql()
