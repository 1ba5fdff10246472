"""Bureau jobs: loans reported by other lenders and their monthly statuses.

Plan shape shared by these jobs: monthly statuses are rolled up per loan
(partial + final aggregate keyed by ``SK_ID_BUREAU``), attached to the loans by
a left join on that unique key, and the loans are rolled up per applicant in a
single aggregate. Every statistic is algebraic, so an applicant owning a large
share of the loans is pre-aggregated on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions import col, late_flag, negate, ratio
from riskframe.operators.aggregate import (
    aggregate_spec,
    conditional_count,
    conditional_sum,
    count_distinct_by,
    crosstab_long,
    distinct_values,
    numeric_columns,
    spec_expressions,
    stat_expr,
    to_long,
)
from riskframe.operators.clean import fit_sparse_pruner
from riskframe.sources import read_table

KEY = "SK_ID_CURR"
LOAN_KEY = "SK_ID_BUREAU"
ACTIVE = "Active"


# --------------------------------------------------------------------------- building blocks

def loan_late_ratio(bureau_balance: DataFrame) -> DataFrame:
    """Per loan: months reported, months late and their share (0 when never late)."""
    return (bureau_balance.where(col(LOAN_KEY).isNotNull())
            .groupBy(LOAN_KEY)
            .agg(F.count(F.lit(1)).alias("tot_count"),
                 F.sum(late_flag("STATUS")).cast("long").alias("late_count"))
            .select(LOAN_KEY, "tot_count", "late_count",
                    (F.col("late_count") / F.col("tot_count")).alias("late_ratio")))


def loans_with_late_ratio(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Bureau loans with the late share of their months (NULL for loans without months)."""
    ratios = loan_late_ratio(bureau_balance).select(LOAN_KEY, "late_ratio")
    return bureau.join(ratios, on=LOAN_KEY, how="left")


def summary_aggregates() -> list:
    """Per-applicant loan counts, active loans, loan types and amount statistics."""
    active = col("CREDIT_ACTIVE") == F.lit(ACTIVE)
    return [
        F.count(F.lit(1)).alias("loans_count"),
        conditional_count(active, "Active_app_count"),
        conditional_sum(active, "AMT_CREDIT_SUM", "Active_app_credit_amt"),
        count_distinct_by("CREDIT_TYPE", "BUREAU_LOAN_TYPES"),
        F.avg("late_ratio").alias("bureau_late_ratio_mean"),
    ]


def bureau_summary(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Default-job bureau summary per applicant (see :func:`bureau_summary_features`)."""
    loans = loans_with_late_ratio(bureau.where(col(KEY).isNotNull()), bureau_balance)
    amount = spec_expressions(["AMT_CREDIT_SUM"], ["count", "mean", "max", "min", "sum"],
                              lambda c, s: f"bureau_{c}_{s}", "column")
    debt = stat_expr("AMT_CREDIT_SUM_DEBT", "sum").alias("bureau_AMT_CREDIT_SUM_DEBT_sum")
    per_app = loans.groupBy(KEY).agg(*summary_aggregates(), *amount, debt)
    return per_app.select(
        KEY, "loans_count", "Active_app_count", "Active_app_credit_amt", "BUREAU_LOAN_TYPES",
        "bureau_late_ratio_mean", "bureau_AMT_CREDIT_SUM_count", "bureau_AMT_CREDIT_SUM_mean",
        "bureau_AMT_CREDIT_SUM_max", "bureau_AMT_CREDIT_SUM_min", "bureau_AMT_CREDIT_SUM_sum",
        "bureau_AMT_CREDIT_SUM_DEBT_sum",
        ratio("bureau_AMT_CREDIT_SUM_DEBT_sum", "bureau_AMT_CREDIT_SUM_sum").alias("AMT_CREDIT_debit_ratio"),
        ratio("Active_app_count", "loans_count").alias("active_ratio"))


def bureau_rollup(bureau: DataFrame, bureau_balance: DataFrame, threshold: float = 0.5,
                  stats=("count", "mean", "max", "min", "sum")) -> DataFrame:
    """Default-job roll-up of every kept numeric bureau column, wide.

    Columns with a null share above ``threshold`` are pruned first (one fit
    job); the loans' late share is rolled up with the rest. Names are
    ``bureau_<col>_<stat>``, column-major.
    """
    pruner = fit_sparse_pruner(bureau, threshold, keep=(KEY, LOAN_KEY))
    kept = pruner.apply(bureau)
    loans = loans_with_late_ratio(kept.where(col(KEY).isNotNull()), bureau_balance)
    columns = numeric_columns(kept, (KEY, LOAN_KEY)) + ["late_ratio"]
    exprs = spec_expressions(columns, list(stats), lambda c, s: f"bureau_{c}_{s}", "column")
    return loans.groupBy(KEY).agg(*exprs)


BLOCK_KEEP = (KEY, LOAN_KEY, "CREDIT_ACTIVE", "CREDIT_TYPE", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT")


def bureau_block(bureau: DataFrame, bureau_balance: DataFrame, threshold: float = 0.5,
                 pruner=None) -> DataFrame:
    """Default-job bureau features per applicant in one aggregate: every kept numeric
    column (and the loans' late share) by count, mean, max, min and sum, the loan
    count, active loans and amount, loan types, debt ratio and active share."""
    pruner = pruner or fit_sparse_pruner(bureau, threshold, keep=BLOCK_KEEP)
    kept = pruner.apply(bureau)
    loans = loans_with_late_ratio(kept.where(col(KEY).isNotNull()), bureau_balance)
    columns = numeric_columns(kept, (KEY, LOAN_KEY)) + ["late_ratio"]
    exprs = spec_expressions(columns, ["count", "mean", "max", "min", "sum"],
                             lambda c, s: f"bureau_{c}_{s}", "column")
    active = col("CREDIT_ACTIVE") == F.lit(ACTIVE)
    agg = loans.groupBy(KEY).agg(
        *exprs, F.count(F.lit(1)).alias("loans_count"),
        conditional_count(active, "Active_app_count"),
        conditional_sum(active, "AMT_CREDIT_SUM", "Active_app_credit_amt"),
        count_distinct_by("CREDIT_TYPE", "BUREAU_LOAN_TYPES"))
    return agg.select("*",
                      ratio("bureau_AMT_CREDIT_SUM_DEBT_sum", "bureau_AMT_CREDIT_SUM_sum").alias("AMT_CREDIT_debit_ratio"),
                      ratio("Active_app_count", "loans_count").alias("active_ratio"))


# Notebook roll-up: six loan columns by five statistics.
LISTED_COLUMNS = ["DAYS_CREDIT", "AMT_CREDIT_SUM", "DAYS_CREDIT_UPDATE", "CREDIT_DAY_OVERDUE",
                  "AMT_ANNUITY", "AMT_CREDIT_SUM_DEBT"]
LISTED_STATS = ["mean", "min", "max", "sum", "var"]


def bureau_listed(bureau: DataFrame, negate_days: bool = False, with_active: bool = True) -> DataFrame:
    """Notebook bureau roll-up: ``bureau_AGG__<col>_<stat>``, loan counts and two ratios.

    ``negate_days`` turns ``DAYS_CREDIT`` and ``DAYS_CREDIT_UPDATE`` into days
    ago before rolling up (the first notebook); ``with_active`` adds
    ``Active_count`` and ``active_ratio`` (the second notebook).
    """
    src = bureau.where(col(KEY).isNotNull())
    if negate_days:
        src = src.withColumns({c: negate(c) for c in ("DAYS_CREDIT", "DAYS_CREDIT_UPDATE")})
    extra = [F.count(F.lit(1)).alias("loans_count")]
    if with_active:
        extra.append(conditional_count(col("CREDIT_ACTIVE") == F.lit(ACTIVE), "Active_count"))
    agg = aggregate_spec(src, [KEY], LISTED_COLUMNS, LISTED_STATS, "bureau_AGG_", "_", "stat", extra)
    listed = [f"bureau_AGG__{c}_{s}" for s in LISTED_STATS for c in LISTED_COLUMNS]
    out = [KEY, "loans_count"] + (["Active_count"] if with_active else []) + listed
    ratios = [ratio("bureau_AGG__AMT_CREDIT_SUM_DEBT_sum", "bureau_AGG__AMT_CREDIT_SUM_sum")
              .alias("AMT_CREDIT_debit_ratio")]
    if with_active:
        ratios.append(ratio("Active_count", "loans_count").alias("active_ratio"))
    return agg.select(*out, *ratios)


# --------------------------------------------------------------------------- jobs

def bureau_balance_late_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bureau loan: months reported, months late and the late share.

    A month is late unless its status is exactly ``C`` (closed), ``0`` (on
    time) or ``X`` (unknown); a NULL or lower-case status counts as late.
    Repeated and late-arriving rows count like any other.
    """
    return loan_late_ratio(read_table(spark, tables_dir, "bureau_balance"))


BUREAU_BALANCE_LATE_RATIO_SQL = """
SELECT SK_ID_BUREAU,
       COUNT(*) AS tot_count,
       CAST(SUM(CASE WHEN STATUS IN ('C', '0', 'X') THEN 0 ELSE 1 END) AS BIGINT) AS late_count,
       SUM(CASE WHEN STATUS IN ('C', '0', 'X') THEN 0 ELSE 1 END) * 1.0 / COUNT(*) AS late_ratio
FROM bureau_balance
GROUP BY SK_ID_BUREAU
"""


def applicant_loan_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every applicant (train and test): bureau loan count, active share and
    the mean monthly late share of their loans.

    Applicants without bureau loans keep NULL features; monthly rows of loans
    missing from the bureau table are ignored.
    """
    apps = (read_table(spark, tables_dir, "application_train").select(KEY)
            .unionByName(read_table(spark, tables_dir, "application_test").select(KEY)))
    loans = loans_with_late_ratio(read_table(spark, tables_dir, "bureau").where(col(KEY).isNotNull()),
                                  read_table(spark, tables_dir, "bureau_balance"))
    per_app = (loans.groupBy(KEY)
               .agg(F.count(F.lit(1)).alias("loans_count"),
                    conditional_count(col("CREDIT_ACTIVE") == F.lit(ACTIVE), "active_count"),
                    F.avg("late_ratio").alias("bureau_late_ratio_mean"))
               .select(KEY, "loans_count", ratio("active_count", "loans_count").alias("active_ratio"),
                       "bureau_late_ratio_mean"))
    return apps.join(per_app, on=KEY, how="left")


APPLICANT_LOAN_OVERVIEW_SQL = """
WITH months AS (
    SELECT SK_ID_BUREAU, COUNT(*) AS tot_count,
           SUM(CASE WHEN STATUS IN ('C', '0', 'X') THEN 0 ELSE 1 END) AS late_count
    FROM bureau_balance GROUP BY SK_ID_BUREAU),
loans AS (
    SELECT b.SK_ID_CURR, b.CREDIT_ACTIVE, m.late_count * 1.0 / m.tot_count AS late_ratio
    FROM bureau b LEFT JOIN months m ON b.SK_ID_BUREAU = m.SK_ID_BUREAU),
per_app AS (
    SELECT SK_ID_CURR, COUNT(*) AS loans_count,
           SUM(CASE WHEN CREDIT_ACTIVE = 'Active' THEN 1 END) * 1.0 / COUNT(*) AS active_ratio,
           AVG(late_ratio) AS bureau_late_ratio_mean
    FROM loans GROUP BY SK_ID_CURR),
apps AS (
    SELECT SK_ID_CURR FROM application_train UNION ALL SELECT SK_ID_CURR FROM application_test)
SELECT a.SK_ID_CURR, p.loans_count, p.active_ratio, p.bureau_late_ratio_mean
FROM apps a LEFT JOIN per_app p ON a.SK_ID_CURR = p.SK_ID_CURR
"""


def bureau_summary_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per applicant with bureau loans: loan count, active loans and their amount,
    distinct loan types, mean monthly late share, credit-amount statistics, total
    debt, debt-to-credit ratio and active share."""
    return bureau_summary(read_table(spark, tables_dir, "bureau"),
                          read_table(spark, tables_dir, "bureau_balance"))


BUREAU_SUMMARY_FEATURES_SQL = """
WITH months AS (
    SELECT SK_ID_BUREAU,
           SUM(CASE WHEN STATUS IN ('C', '0', 'X') THEN 0 ELSE 1 END) * 1.0 / COUNT(*) AS late_ratio
    FROM bureau_balance GROUP BY SK_ID_BUREAU),
loans AS (
    SELECT b.*, m.late_ratio FROM bureau b LEFT JOIN months m ON b.SK_ID_BUREAU = m.SK_ID_BUREAU),
agg AS (
    SELECT SK_ID_CURR,
           COUNT(*) AS loans_count,
           CAST(SUM(CASE WHEN CREDIT_ACTIVE = 'Active' THEN 1 END) AS BIGINT) AS Active_app_count,
           SUM(CASE WHEN CREDIT_ACTIVE = 'Active' THEN COALESCE(AMT_CREDIT_SUM, 0) END) AS Active_app_credit_amt,
           COUNT(DISTINCT CREDIT_TYPE) AS BUREAU_LOAN_TYPES,
           AVG(late_ratio) AS bureau_late_ratio_mean,
           COUNT(AMT_CREDIT_SUM) AS bureau_AMT_CREDIT_SUM_count,
           AVG(AMT_CREDIT_SUM) AS bureau_AMT_CREDIT_SUM_mean,
           MAX(AMT_CREDIT_SUM) AS bureau_AMT_CREDIT_SUM_max,
           MIN(AMT_CREDIT_SUM) AS bureau_AMT_CREDIT_SUM_min,
           COALESCE(SUM(AMT_CREDIT_SUM), 0) AS bureau_AMT_CREDIT_SUM_sum,
           COALESCE(SUM(AMT_CREDIT_SUM_DEBT), 0) AS bureau_AMT_CREDIT_SUM_DEBT_sum
    FROM loans GROUP BY SK_ID_CURR)
SELECT *,
       bureau_AMT_CREDIT_SUM_DEBT_sum / NULLIF(bureau_AMT_CREDIT_SUM_sum, 0) AS AMT_CREDIT_debit_ratio,
       Active_app_count * 1.0 / loans_count AS active_ratio
FROM agg
"""


def bureau_rollup_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default-job bureau roll-up in long form: one ``(SK_ID_CURR, feature, value)``
    row per applicant, kept numeric column (plus the loans' late share) and
    statistic among count, mean, max, min and sum."""
    wide = bureau_rollup(read_table(spark, tables_dir, "bureau"),
                         read_table(spark, tables_dir, "bureau_balance"))
    return to_long(wide, [KEY])


def bureau_listed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-notebook bureau roll-up: six loan columns by mean, min, max, sum and
    sample variance, loan and active counts, debt ratio and active share."""
    return bureau_listed(read_table(spark, tables_dir, "bureau"), negate_days=False, with_active=True)


def _listed_sql() -> str:
    names = {"mean": "AVG({c})", "min": "MIN({c})", "max": "MAX({c})",
             "sum": "COALESCE(SUM({c}), 0)", "var": "VAR_SAMP({c})"}
    exprs = ",\n           ".join(f"CAST({names[s].format(c=c)} AS DOUBLE) AS bureau_AGG__{c}_{s}"
                                  for s in LISTED_STATS for c in LISTED_COLUMNS)
    return f"""
WITH agg AS (
    SELECT SK_ID_CURR, COUNT(*) AS loans_count,
           CAST(SUM(CASE WHEN CREDIT_ACTIVE = 'Active' THEN 1 END) AS BIGINT) AS Active_count,
           {exprs}
    FROM bureau GROUP BY SK_ID_CURR)
SELECT *,
       bureau_AGG__AMT_CREDIT_SUM_DEBT_sum / NULLIF(bureau_AGG__AMT_CREDIT_SUM_sum, 0) AS AMT_CREDIT_debit_ratio,
       Active_count * 1.0 / loans_count AS active_ratio
FROM agg
"""


BUREAU_LISTED_FEATURES_SQL = _listed_sql()


def credit_profile(bureau: DataFrame) -> DataFrame:
    """Per applicant: negated credit-day mean/max/min, day sums over -183 and -365,
    and credit-amount mean/max/min."""
    d = col("DAYS_CREDIT").cast("double")
    a = col("AMT_CREDIT_SUM").cast("double")
    s = F.coalesce(F.sum(d), F.lit(0.0))
    return (bureau.where(col(KEY).isNotNull()).groupBy(KEY)
            .agg((-F.avg(d)).alias("DAYS_CREDIT_mean"),
                 (-F.max(d)).alias("DAYS_CREDIT_max"),
                 (-F.min(d)).alias("DAYS_CREDIT_min"),
                 (s / F.lit(-183.0)).alias("DAYS_CREDIT_6m"),
                 (s / F.lit(-365.0)).alias("DAYS_CREDIT_12m"),
                 F.avg(a).alias("AMT_CREDIT_SUM_mean"),
                 F.max(a).alias("AMT_CREDIT_SUM_max"),
                 F.min(a).alias("AMT_CREDIT_SUM_min")))


def bureau_credit_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per applicant: credit-day statistics turned into days ago (names kept although
    negation swaps max and min), day sums rescaled to half-year and year units, and
    credit-amount statistics."""
    return credit_profile(read_table(spark, tables_dir, "bureau"))


BUREAU_CREDIT_PROFILE_SQL = """
SELECT SK_ID_CURR,
       -1 * AVG(DAYS_CREDIT) AS DAYS_CREDIT_mean,
       -1.0 * MAX(DAYS_CREDIT) AS DAYS_CREDIT_max,
       -1.0 * MIN(DAYS_CREDIT) AS DAYS_CREDIT_min,
       COALESCE(SUM(DAYS_CREDIT), 0) / -183.0 AS DAYS_CREDIT_6m,
       COALESCE(SUM(DAYS_CREDIT), 0) / -365.0 AS DAYS_CREDIT_12m,
       AVG(AMT_CREDIT_SUM) AS AMT_CREDIT_SUM_mean,
       MAX(AMT_CREDIT_SUM) AS AMT_CREDIT_SUM_max,
       MIN(AMT_CREDIT_SUM) AS AMT_CREDIT_SUM_min
FROM bureau GROUP BY SK_ID_CURR
"""


def bureau_crosstabs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per applicant, loans in each credit status and each credit type, zeros
    included, in long form ``(SK_ID_CURR, column_name, value, n)``.

    The value lists are a small vocabulary job; the counts are one aggregate per
    column with a conditional count per value, inlined to rows.
    """
    bureau = read_table(spark, tables_dir, "bureau")
    parts = []
    for column in ("CREDIT_ACTIVE", "CREDIT_TYPE"):
        values = distinct_values(bureau, column)
        parts.append(crosstab_long(bureau, KEY, column, values)
                     .select(KEY, F.lit(column).alias("column_name"), "value", "n"))
    return parts[0].unionByName(parts[1])


BUREAU_CROSSTABS_SQL = """
WITH cols AS (
    SELECT SK_ID_CURR, 'CREDIT_ACTIVE' AS column_name, CREDIT_ACTIVE AS value FROM bureau
    UNION ALL
    SELECT SK_ID_CURR, 'CREDIT_TYPE', CREDIT_TYPE FROM bureau),
apps AS (SELECT DISTINCT SK_ID_CURR FROM bureau),
vals AS (SELECT DISTINCT column_name, value FROM cols WHERE value IS NOT NULL),
counts AS (SELECT SK_ID_CURR, column_name, value, COUNT(*) AS n FROM cols
           WHERE value IS NOT NULL GROUP BY ALL)
SELECT a.SK_ID_CURR, v.column_name, v.value, COALESCE(c.n, 0) AS n
FROM apps a CROSS JOIN vals v
LEFT JOIN counts c ON c.SK_ID_CURR = a.SK_ID_CURR AND c.column_name = v.column_name AND c.value = v.value
"""


def risk_flags(bureau: DataFrame, base_currency: str = "currency 1") -> DataFrame:
    """Per applicant: any loan in another currency, any overdue, any prolonged, and
    the worst maximum overdue amount relative to the loan amount."""
    cur = col("CREDIT_CURRENCY")
    return (bureau.where(col(KEY).isNotNull()).groupBy(KEY)
            .agg(F.coalesce(F.bool_or(cur.isNotNull() & (cur != F.lit(base_currency))),
                            F.lit(False)).alias("any_other_currency"),
                 F.coalesce(F.bool_or(col("CREDIT_DAY_OVERDUE") > 0), F.lit(False)).alias("any_overdue"),
                 F.coalesce(F.bool_or(col("CNT_CREDIT_PROLONG") > 0), F.lit(False)).alias("any_prolonged"),
                 F.max(ratio("AMT_CREDIT_MAX_OVERDUE", "AMT_CREDIT_SUM")).alias("max_overdue_ratio")))


def bureau_risk_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per applicant risk flags from the bureau (base currency 'currency 1')."""
    return risk_flags(read_table(spark, tables_dir, "bureau"))


BUREAU_RISK_FLAGS_SQL = """
SELECT SK_ID_CURR,
       COALESCE(BOOL_OR(CREDIT_CURRENCY IS NOT NULL AND CREDIT_CURRENCY <> 'currency 1'), FALSE) AS any_other_currency,
       COALESCE(BOOL_OR(CREDIT_DAY_OVERDUE > 0), FALSE) AS any_overdue,
       COALESCE(BOOL_OR(CNT_CREDIT_PROLONG > 0), FALSE) AS any_prolonged,
       MAX(AMT_CREDIT_MAX_OVERDUE / NULLIF(AMT_CREDIT_SUM, 0)) AS max_overdue_ratio
FROM bureau GROUP BY SK_ID_CURR
"""


def bureau_loans_of(spark: SparkSession, tables_dir: str, applicant: int = 100003) -> DataFrame:
    """Every bureau loan of one applicant, all columns unchanged (pushed to the scan)."""
    return read_table(spark, tables_dir, "bureau").where(col(KEY) == F.lit(applicant))


def applicant_bureau_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bureau loan of applicant 100003; its row count equals that applicant's
    ``loans_count``, which makes it a duplicate check after merges."""
    return bureau_loans_of(spark, tables_dir, 100003)


APPLICANT_BUREAU_LOOKUP_SQL = "SELECT * FROM bureau WHERE SK_ID_CURR = 100003"


def loan_status_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How loans move between monthly statuses: per pair of statuses in neighbouring months, the
    number of moves and their share of all moves from the first status.

    Repeated reports of a month count once; a month without a following one makes no move. A
    null status is one of its own."""
    months = read_table(spark, tables_dir, "bureau_balance").groupBy("SK_ID_BUREAU", "MONTHS_BALANCE").agg(
        F.min(F.struct("STATUS")).alias("s"))
    before = months.select("SK_ID_BUREAU", (F.col("MONTHS_BALANCE") + 1).alias("MONTHS_BALANCE"), F.col("s.STATUS").alias("from_status"))
    after = months.select("SK_ID_BUREAU", "MONTHS_BALANCE", F.col("s.STATUS").alias("to_status"))
    moves = before.join(after, ["SK_ID_BUREAU", "MONTHS_BALANCE"]).groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n"))
    # Windows over one row per pair of statuses.
    every = F.sum("n").over(Window.partitionBy("from_status"))
    return moves.select("from_status", "to_status", "n", (F.col("n") / every).alias("share"))


LOAN_STATUS_MOVES_SQL = """
WITH m AS (SELECT DISTINCT SK_ID_BUREAU, MONTHS_BALANCE, STATUS FROM bureau_balance)
SELECT a.STATUS AS from_status, b.STATUS AS to_status, COUNT(*) AS n,
       COUNT(*) * 1.0 / SUM(COUNT(*)) OVER (PARTITION BY a.STATUS) AS share
FROM m a JOIN m b ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1
GROUP BY a.STATUS, b.STATUS
"""
