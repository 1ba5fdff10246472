"""Application jobs: stack train and test, clean, derive ratios and encode.

All steps are narrow projections over the stacked applications (no shuffle)
except the learning steps (null shares, one-hot vocabulary), which are one
small aggregate each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskframe.functions import (
    DAYS_SENTINEL,
    col,
    days_to_years,
    flag_sum,
    flag_value,
    per_period,
    ratio,
    recode,
    safe_log1p,
    sentinel_to_null,
)
from riskframe.operators.aggregate import string_columns
from riskframe.operators.clean import fit_one_hot, fit_sparse_pruner, vocabulary_frame
from riskframe.operators.indicators import number_values, set_positions
from riskframe.operators.relational import exclude_value, stack_train_test
from riskframe.session import data_tag, work_path
from riskframe.sources import read_table, write_table

KEY = "SK_ID_CURR"
LABEL = "TARGET"

# Binary text columns recoded to 0/1.
RECODES: dict[str, dict[str, int]] = {
    "NAME_CONTRACT_TYPE": {"Cash loans": 0, "Revolving loans": 1},
    "CODE_GENDER": {"M": 0, "F": 1},
    "FLAG_OWN_CAR": {"N": 0, "Y": 1},
    "FLAG_OWN_REALTY": {"N": 0, "Y": 1},
}

# Contact-channel indicator columns.
CONTACT_FLAGS = ["FLAG_MOBIL", "FLAG_EMP_PHONE", "FLAG_WORK_PHONE", "FLAG_CONT_MOBILE",
                 "FLAG_PHONE", "FLAG_EMAIL"]

# Amounts replaced by log(1 + x) after the ratios are taken.
LOG_AMOUNTS = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE"]

# Raw columns dropped once the derived features exist (default job, then notebooks).
SCRIPT_DROPPED = ["DAYS_EMPLOYED", "FLAG_MOBIL", "FLAG_EMP_PHONE", "FLAG_WORK_PHONE",
                  "FLAG_CONT_MOBILE", "FLAG_PHONE", "FLAG_EMAIL", "DAYS_BIRTH", "DAYS_ID_PUBLISH",
                  "DAYS_LAST_PHONE_CHANGE"]
NOTEBOOK_F_DROPPED = SCRIPT_DROPPED[:8]

# Housing-block columns the notebooks drop before modelling.
NOTEBOOK_HOUSING_DROPPED = [
    "COMMONAREA_MODE", "ELEVATORS_MODE", "ENTRANCES_MODE", "FLOORSMIN_MODE", "LANDAREA_MODE",
    "LIVINGAPARTMENTS_MODE", "LIVINGAREA_MODE", "NONLIVINGAPARTMENTS_MODE", "ENTRANCES_AVG",
    "NONLIVINGAREA_MODE", "COMMONAREA_MEDI", "ELEVATORS_MEDI", "ENTRANCES_MEDI", "FLOORSMAX_MEDI",
    "LANDAREA_MEDI", "LIVINGAPARTMENTS_MEDI", "LIVINGAREA_MEDI", "NONLIVINGAPARTMENTS_MEDI",
    "NONLIVINGAREA_MEDI", "NONLIVINGAREA_AVG", "COMMONAREA_AVG", "LIVINGAPARTMENTS_AVG",
    "WALLSMATERIAL_MODE", "NONLIVINGAPARTMENTS_AVG", "FONDKAPREMONT_MODE", "EMERGENCYSTATE_MODE",
    "BASEMENTAREA_AVG", "BASEMENTAREA_MEDI", "BASEMENTAREA_MODE", "ELEVATORS_AVG"]

PRESETS = ("script", "notebook_f", "notebook_n")


# --------------------------------------------------------------------------- building blocks

def stacked_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and test applications in one table, test rows labelled 2."""
    return stack_train_test(read_table(spark, tables_dir, "application_train"),
                            read_table(spark, tables_dir, "application_test"), LABEL)


def _replace(df: DataFrame, exprs: dict[str, Column], extra: dict[str, Column] | None = None) -> DataFrame:
    """One projection replacing some columns in place and appending others."""
    out = [exprs[c].alias(c) if c in exprs else col(c) for c in df.columns]
    out += [e.alias(n) for n, e in (extra or {}).items()]
    return df.select(*out)


def clean_frame(df: DataFrame, preset: str = "script") -> DataFrame:
    """Clean stacked applications.

    All presets remove unknown-gender rows (NULL gender is kept) and recode the
    four binaries to 0/1 (other spellings become NULL). ``script`` clears the
    employment (365243) and phone-change (0) sentinels *before* deriving age,
    tenure, id-publish and phone-change years. The notebook presets drop the
    housing block and zero-fill car age. ``notebook_f`` also flags the
    employment sentinel (from the raw value), counts it as a tenure of 0 and
    derives age and tenure only; ``notebook_n`` clears and derives like ``script``.
    """
    if preset not in PRESETS:
        raise ValueError(f"preset must be one of {PRESETS}")
    df = exclude_value(df, "CODE_GENDER", "XNA")
    if preset != "script":
        df = df.drop(*[c for c in NOTEBOOK_HOUSING_DROPPED if c in df.columns])
    employed = sentinel_to_null("DAYS_EMPLOYED", DAYS_SENTINEL)
    exprs = {c: recode(c, m).cast("int") for c, m in RECODES.items() if c in df.columns}
    exprs["DAYS_EMPLOYED"] = employed
    extra: dict[str, Column] = {}
    if preset != "notebook_f":
        phone = sentinel_to_null("DAYS_LAST_PHONE_CHANGE", 0)
        exprs["DAYS_LAST_PHONE_CHANGE"] = phone
        extra = {"age": days_to_years("DAYS_BIRTH"), "Years_employed": days_to_years(employed),
                 "yr_ID_PUBLISH": days_to_years("DAYS_ID_PUBLISH"),
                 "yr_PHONE_CHANGE": days_to_years(phone)}
    else:
        tenure = F.when(col("DAYS_EMPLOYED") == DAYS_SENTINEL, F.lit(0)).otherwise(col("DAYS_EMPLOYED"))
        exprs["DAYS_EMPLOYED"] = tenure
        extra = {"DAYS_EMPLOYED_Anomaly": flag_value("DAYS_EMPLOYED", DAYS_SENTINEL),
                 "age": days_to_years("DAYS_BIRTH"), "Years_employed": days_to_years(tenure)}
    if preset != "script":
        exprs["OWN_CAR_AGE"] = F.coalesce(col("OWN_CAR_AGE"), F.lit(0.0))
    return _replace(df, exprs, extra)


def application_features(df: DataFrame, preset: str = "script") -> DataFrame:
    """Monthly income, three ratios and the contact-channel count, then log amounts
    (after the ratios) and drop the raw inputs the features replace."""
    extra = {
        "AMT_INCOME_MONTHLY": per_period("AMT_INCOME_TOTAL", 12),
        "CREDIT_INCOME_Ratio": ratio("AMT_CREDIT", "AMT_INCOME_TOTAL"),
        "ANNUITY_INCOME_Ratio": ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
        "PAYMENT_Ratio": ratio("AMT_ANNUITY", "AMT_CREDIT"),
        "# of contact cnt": flag_sum(CONTACT_FLAGS),
    }
    logs = {c: safe_log1p(c) for c in LOG_AMOUNTS}
    out = _replace(df, logs, extra)
    dropped = NOTEBOOK_F_DROPPED if preset == "notebook_f" else SCRIPT_DROPPED
    return out.drop(*[c for c in dropped if c in out.columns])


def application_base(spark: SparkSession, tables_dir: str, preset: str = "script",
                     threshold: float | None = 0.5, pruner=None) -> tuple[DataFrame, list[str]]:
    """Cleaned, derived and one-hot encoded applications (train and test stacked).

    The default job first prunes columns whose null share over the stack is
    above ``threshold`` (key and label are always kept); the notebook presets
    skip pruning. Returns the frame and the one-hot output columns.
    """
    stack = stacked_applications(spark, tables_dir)
    if threshold is not None and preset == "script":
        pruner = pruner or fit_sparse_pruner(stack, threshold, keep=(KEY, LABEL))
        stack = pruner.apply(stack)
    cleaned = application_features(clean_frame(stack, preset), preset)
    categorical = string_columns(cleaned)
    encoder = fit_one_hot(cleaned, categorical)
    return encoder.apply(cleaned), encoder.output_columns()


# --------------------------------------------------------------------------- jobs

def stack_train_test_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and test applications unioned by column name, test rows labelled 2."""
    return stacked_applications(spark, tables_dir)


STACK_TRAIN_TEST_SQL = """
SELECT * FROM application_train
UNION ALL BY NAME
SELECT *, CAST(2 AS INTEGER) AS TARGET FROM application_test
"""


def clean_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stacked applications cleaned the default way: unknown gender removed, four
    binaries recoded to 0/1, day sentinels cleared, then years derived."""
    return clean_frame(stacked_applications(spark, tables_dir), "script")


CLEAN_APPLICATIONS_SQL = """
WITH stack AS (
    SELECT * FROM application_train
    UNION ALL BY NAME
    SELECT *, CAST(2 AS INTEGER) AS TARGET FROM application_test),
kept AS (SELECT * FROM stack WHERE CODE_GENDER IS DISTINCT FROM 'XNA')
SELECT * REPLACE (
           CAST(CASE NAME_CONTRACT_TYPE WHEN 'Cash loans' THEN 0 WHEN 'Revolving loans' THEN 1 END AS INTEGER) AS NAME_CONTRACT_TYPE,
           CAST(CASE CODE_GENDER WHEN 'M' THEN 0 WHEN 'F' THEN 1 END AS INTEGER) AS CODE_GENDER,
           CAST(CASE FLAG_OWN_CAR WHEN 'N' THEN 0 WHEN 'Y' THEN 1 END AS INTEGER) AS FLAG_OWN_CAR,
           CAST(CASE FLAG_OWN_REALTY WHEN 'N' THEN 0 WHEN 'Y' THEN 1 END AS INTEGER) AS FLAG_OWN_REALTY,
           NULLIF(DAYS_EMPLOYED, 365243) AS DAYS_EMPLOYED,
           NULLIF(DAYS_LAST_PHONE_CHANGE, 0) AS DAYS_LAST_PHONE_CHANGE),
       DAYS_BIRTH / -365.0 AS age,
       NULLIF(DAYS_EMPLOYED, 365243) / -365.0 AS Years_employed,
       DAYS_ID_PUBLISH / -365.0 AS yr_ID_PUBLISH,
       NULLIF(DAYS_LAST_PHONE_CHANGE, 0) / -365.0 AS yr_PHONE_CHANGE
FROM kept
"""


def employment_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per applicant: the not-employed flag (from the raw value) and tenure in years
    with the sentinel counted as zero years."""
    apps = (read_table(spark, tables_dir, "application_train").select(KEY, "DAYS_EMPLOYED")
            .unionByName(read_table(spark, tables_dir, "application_test").select(KEY, "DAYS_EMPLOYED")))
    zeroed = F.when(col("DAYS_EMPLOYED") == F.lit(DAYS_SENTINEL), F.lit(0)).otherwise(col("DAYS_EMPLOYED"))
    return apps.select(KEY, flag_value("DAYS_EMPLOYED", DAYS_SENTINEL).alias("DAYS_EMPLOYED_Anomaly"),
                       days_to_years(zeroed).alias("years_employed"))


EMPLOYMENT_TENURE_SQL = """
SELECT SK_ID_CURR,
       COALESCE(DAYS_EMPLOYED = 365243, FALSE) AS DAYS_EMPLOYED_Anomaly,
       CASE WHEN DAYS_EMPLOYED = 365243 THEN 0 ELSE DAYS_EMPLOYED END / -365.0 AS years_employed
FROM (SELECT SK_ID_CURR, DAYS_EMPLOYED FROM application_train
      UNION ALL SELECT SK_ID_CURR, DAYS_EMPLOYED FROM application_test)
"""


def one_hot_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator columns one-hot encoding creates on the cleaned stack, with their row
    counts and whether another indicator name equals it ignoring case (such names
    cannot coexist in a case-insensitive catalog)."""
    stack = stacked_applications(spark, tables_dir)
    pruner = fit_sparse_pruner(stack, 0.5, keep=(KEY, LABEL))
    kept = exclude_value(stack, "CODE_GENDER", "XNA")
    columns = [c for c in string_columns(pruner.apply(stack)) if c not in RECODES]
    vocab = vocabulary_frame(kept, columns)
    out = F.concat(F.col("column_name"), F.lit("_"), F.col("value"))
    clash = F.count(F.lit(1)).over(Window.partitionBy(F.lower(out))) > 1
    return vocab.select("column_name", "value", out.alias("output_column"), "n", clash.alias("clash"))


def _one_hot_vocabulary_sql() -> str:
    from pyspark.sql import types as T
    from riskframe.sources import schema_of
    columns = [f.name for f in schema_of("application_test").fields
               if isinstance(f.dataType, T.StringType) and f.name not in RECODES]
    shares = " UNION ALL ".join(
        f"SELECT '{c}' AS c, AVG(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS share FROM stack"
        for c in columns)
    unions = "\n    UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value FROM kept WHERE {c} IS NOT NULL" for c in columns)
    return f"""
WITH stack AS (
    SELECT * FROM application_train
    UNION ALL BY NAME
    SELECT *, CAST(2 AS INTEGER) AS TARGET FROM application_test),
shares AS ({shares}),
kept AS (SELECT * FROM stack WHERE CODE_GENDER IS DISTINCT FROM 'XNA'),
pairs AS (
    {unions}),
counts AS (SELECT column_name, value, column_name || '_' || value AS output_column, COUNT(*) AS n
           FROM pairs WHERE column_name IN (SELECT c FROM shares WHERE share <= 0.5)
           GROUP BY column_name, value)
SELECT *, COUNT(*) OVER (PARTITION BY lower(output_column)) > 1 AS clash FROM counts
"""


ONE_HOT_VOCABULARY_SQL = _one_hot_vocabulary_sql()


# --------------------------------------------------------------------------- indicators by position

def indicator_values_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the columns and values behind the positions are written."""
    return work_path(spark, "indicator_values", data_tag(spark, tables_dir))


def application_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hot encode every text column of all applications, whatever the number of values:
    per applicant the sorted ``positions`` of the indicators that are 1. What each position
    stands for is written to ``indicator_values_path``."""
    stack = stacked_applications(spark, tables_dir)
    columns = string_columns(stack)
    write_table(number_values(stack, columns), indicator_values_path(spark, tables_dir))
    return set_positions(stack, KEY, columns, spark.read.parquet(indicator_values_path(spark, tables_dir)))
