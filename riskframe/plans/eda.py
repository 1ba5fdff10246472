"""Exploratory profile of applications and bureau loans.

The per-loan bureau profile repeats applicant-level statistics on every loan
row (a grouped transform). It is computed as one per-applicant aggregate
joined back to the loans, not as unordered windows over the detail rows, so a
hot applicant is pre-aggregated before the shuffle and the join-back can be
split by adaptive skew handling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import col
from riskframe.operators.aggregate import (
    category_counts,
    distinct_values,
    scaled_sum,
    stat_expr,
    to_long,
    transform_over,
)
from riskframe.plans import profiling
from riskframe.sources import read_table

KEY = "SK_ID_CURR"
LOAN_KEY = "SK_ID_BUREAU"


def _unique_names(names: list[str], taken: set[str]) -> list[str]:
    """Names made unique ignoring case (later clashes get ``~2``, ``~3`` ...)."""
    seen = {t.lower(): 1 for t in taken}
    out = []
    for n in names:
        low = n.lower()
        seen[low] = seen.get(low, 0) + 1
        out.append(n if seen[low] == 1 else f"{n}~{seen[low]}")
    return out


def _on_loans(bureau: DataFrame, per_app: list, names: list[str]) -> DataFrame:
    """Applicant-level aggregates repeated on each loan row (one aggregate joined back)."""
    return transform_over(bureau, [KEY], per_app).select(KEY, LOAN_KEY, *names)


def _category_names(bureau: DataFrame, fixed: list[str]) -> tuple[list, list[str], list, list[str]]:
    statuses = distinct_values(bureau, "CREDIT_ACTIVE")
    types = distinct_values(bureau, "CREDIT_TYPE")
    names = _unique_names([str(v) for v in statuses] + [str(v) for v in types], set(fixed))
    return statuses, names[:len(statuses)], types, names[len(statuses):]


def loan_profile(bureau: DataFrame) -> DataFrame:
    """One row per bureau loan with its applicant's loan count, loans per status and
    per credit type, overdue and end-date extremes, largest debt and limit, and the
    most recent update as days ago; missing values filled with 0."""
    fixed = ["loans_count", "CREDIT_DAY_OVERDUE_max", "DAYS_CREDIT_ENDDATE_min", "DAYS_CREDIT_ENDDATE_max",
             "AMT_CREDIT_MAX_OVERDUE_max", "AMT_CREDIT_SUM_DEBT_max", "AMT_CREDIT_SUM_LIMIT_max",
             "DAYS_CREDIT_UPDATE_max", KEY, LOAN_KEY]
    statuses, status_names, types, type_names = _category_names(bureau, fixed)
    per_app = [
        F.count(LOAN_KEY).alias("loans_count"),
        *category_counts("CREDIT_ACTIVE", statuses, status_names),
        F.max("CREDIT_DAY_OVERDUE").cast("double").alias("CREDIT_DAY_OVERDUE_max"),
        F.min("DAYS_CREDIT_ENDDATE").alias("DAYS_CREDIT_ENDDATE_min"),
        F.max("DAYS_CREDIT_ENDDATE").alias("DAYS_CREDIT_ENDDATE_max"),
        F.max("AMT_CREDIT_MAX_OVERDUE").alias("AMT_CREDIT_MAX_OVERDUE_max"),
        F.max("AMT_CREDIT_SUM_DEBT").alias("AMT_CREDIT_SUM_DEBT_max"),
        F.max("AMT_CREDIT_SUM_LIMIT").alias("AMT_CREDIT_SUM_LIMIT_max"),
        (-F.max("DAYS_CREDIT_UPDATE")).cast("double").alias("DAYS_CREDIT_UPDATE_max"),
        *category_counts("CREDIT_TYPE", types, type_names)]
    names = [fixed[0], *status_names, *fixed[1:8], *type_names]
    return _on_loans(bureau, per_app, names).fillna(0)


def bureau_loan_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bureau loan: the applicant-level bureau profile repeated on the loan row."""
    return loan_profile(read_table(spark, tables_dir, "bureau"))


# Days since the loan was granted are summed and rescaled by half a year and by
# a year (a rate-like figure, not a time window).
HALF_YEAR_DAYS = -183
YEAR_DAYS = -365


def loan_days_profile(bureau: DataFrame) -> DataFrame:
    """One row per bureau loan with its applicant's loan count, loans per status and
    per credit type, days since the loans were granted (mean, max and min of the raw
    negative days, each negated after aggregating, so ``_max`` is the most recent
    loan), the summed days rescaled by half a year and a year, amount mean, max and
    min, largest debt and limit, and the latest update as days ago. Not zero-filled:
    a loan without an applicant id gets NULLs, and so do an applicant's status or
    type counts when none of their loans has a status or type."""
    fixed = ["loans_count", "DAYS_CREDIT_mean", "DAYS_CREDIT_max", "DAYS_CREDIT_min", "DAYS_CREDIT_6m",
             "DAYS_CREDIT_12m", "AMT_CREDIT_SUM_mean", "AMT_CREDIT_SUM_max", "AMT_CREDIT_SUM_min",
             "AMT_CREDIT_SUM_DEBT_max", "AMT_CREDIT_SUM_LIMIT_max", "DAYS_CREDIT_UPDATE_max", KEY, LOAN_KEY]
    statuses, status_names, types, type_names = _category_names(bureau, fixed)
    per_app = [
        F.count(LOAN_KEY).alias("loans_count"),
        *category_counts("CREDIT_ACTIVE", statuses, status_names, null_if_unseen=True),
        (-stat_expr("DAYS_CREDIT", "mean")).alias("DAYS_CREDIT_mean"),
        (-stat_expr("DAYS_CREDIT", "max")).alias("DAYS_CREDIT_max"),
        (-stat_expr("DAYS_CREDIT", "min")).alias("DAYS_CREDIT_min"),
        scaled_sum("DAYS_CREDIT", HALF_YEAR_DAYS).alias("DAYS_CREDIT_6m"),
        scaled_sum("DAYS_CREDIT", YEAR_DAYS).alias("DAYS_CREDIT_12m"),
        stat_expr("AMT_CREDIT_SUM", "mean").alias("AMT_CREDIT_SUM_mean"),
        stat_expr("AMT_CREDIT_SUM", "max").alias("AMT_CREDIT_SUM_max"),
        stat_expr("AMT_CREDIT_SUM", "min").alias("AMT_CREDIT_SUM_min"),
        stat_expr("AMT_CREDIT_SUM_DEBT", "max").alias("AMT_CREDIT_SUM_DEBT_max"),
        stat_expr("AMT_CREDIT_SUM_LIMIT", "max").alias("AMT_CREDIT_SUM_LIMIT_max"),
        (-stat_expr("DAYS_CREDIT_UPDATE", "max")).alias("DAYS_CREDIT_UPDATE_max"),
        *category_counts("CREDIT_TYPE", types, type_names, null_if_unseen=True)]
    names = [fixed[0], *status_names, *fixed[1:12], *type_names]
    return _on_loans(bureau, per_app, names)


def bureau_days_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bureau loan: the applicant's loan timing and amount profile repeated on the loan row."""
    return loan_days_profile(read_table(spark, tables_dir, "bureau"))


def _section(df: DataFrame, name: str, item, values: list[str]) -> DataFrame:
    keyed = df.select(item.cast("string").alias("item"), *[col(v) for v in values])
    return to_long(keyed, ["item"], values, "metric", "value").select(
        F.lit(name).alias("section"), "item", "metric", "value")


def eda_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications and bureau loans profiled in one long table
    ``(section, item, metric, value)``: class balance, null report of both tables,
    category shares, default rate by age band, tenure and age by income type, and
    the per-loan bureau profile."""
    parts = [
        _section(profiling.class_balance(spark, tables_dir), "class_balance", col("TARGET"),
                 ["Total", "Percent"]),
        _section(profiling.missing_report(spark, tables_dir)
                 .where(F.col("table_name").isin("application_train", "bureau")), "missing",
                 F.concat_ws(".", "table_name", "column_name"), ["n_missing", "pct_missing", "rank"]),
        _section(profiling.category_shares(spark, tables_dir), "category_shares",
                 F.concat_ws("=", "column_name", "value"), ["n", "share"]),
        _section(profiling.target_rate_by_age_bin(spark, tables_dir), "age_bins",
                 F.format_string("(%s, %s]", F.col("lo"), F.col("hi")), ["n", "target_rate"]),
        _section(profiling.income_type_summary(spark, tables_dir), "income_type", col("NAME_INCOME_TYPE"),
                 ["years_employed_mean", "years_employed_median", "years_employed_count",
                  "years_employed_max", "age_median"]),
    ]
    profile = bureau_loan_profile(spark, tables_dir)
    metrics = [c for c in profile.columns if c not in (KEY, LOAN_KEY)]
    parts.append(_section(profile, "bureau_loan_profile", col(LOAN_KEY), metrics))
    return reduce(lambda x, y: x.unionByName(y), parts)
