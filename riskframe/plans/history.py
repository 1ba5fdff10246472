"""Roll-ups of the lender's own history tables: earlier applications, monthly
card and cash-loan balances, and instalment payments.

Each roll-up is one grouped aggregate per table keyed by ``SK_ID_CURR`` (the
earlier-loan key ``SK_ID_PREV`` is never a feature). The statistics are
algebraic, so the hot applicant that owns a tenth of the payments is reduced
to one partial row per input partition before the shuffle. Default-job
roll-ups first prune columns whose null share is above one half (one small
aggregate job); long forms are an unpivot of the wide aggregate, with no
extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions import DAYS_SENTINEL, col, payment_diff, payment_ratio, ratio, sentinel_to_null
from riskframe.operators.aggregate import (
    aggregate_spec,
    conditional_count,
    count_distinct_by,
    numeric_columns,
    spec_expressions,
    to_long,
)
from riskframe.operators.clean import fit_sparse_pruner
from riskframe.operators.relational import attach, number_rows
from riskframe.sources import read_table, schema_of

KEY = "SK_ID_CURR"
PREV_KEY = "SK_ID_PREV"

# Day columns of earlier applications that use the 365243 sentinel.
PREVIOUS_SENTINEL_DAYS = ["DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION",
                          "DAYS_LAST_DUE", "DAYS_TERMINATION"]

# Notebook roll-up lists.
PREVIOUS_LISTED = ["AMT_ANNUITY", "AMT_APPLICATION", "AMT_CREDIT", "AMT_DOWN_PAYMENT",
                   "AMT_GOODS_PRICE", "CNT_PAYMENT", "DAYS_DECISION", "HOUR_APPR_PROCESS_START",
                   "RATE_DOWN_PAYMENT"]
CARD_LISTED = ["AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", "AMT_DRAWINGS_ATM_CURRENT",
               "AMT_DRAWINGS_CURRENT", "AMT_DRAWINGS_OTHER_CURRENT", "AMT_DRAWINGS_POS_CURRENT",
               "AMT_INST_MIN_REGULARITY", "AMT_PAYMENT_CURRENT", "AMT_PAYMENT_TOTAL_CURRENT",
               "AMT_RECEIVABLE_PRINCIPAL", "AMT_RECIVABLE", "AMT_TOTAL_RECEIVABLE",
               "CNT_DRAWINGS_ATM_CURRENT", "CNT_DRAWINGS_CURRENT", "CNT_DRAWINGS_OTHER_CURRENT",
               "CNT_DRAWINGS_POS_CURRENT", "CNT_INSTALMENT_MATURE_CUM"]
POS_LISTED = ["SK_DPD", "SK_DPD_DEF"]
INSTALMENT_LISTED = ["AMT_INSTALMENT", "AMT_PAYMENT"]

FIVE_STATS = ["mean", "min", "max", "sum", "var"]


# --------------------------------------------------------------------------- building blocks

def pruned_rollup(df: DataFrame, prefix: str, stats, threshold: float = 0.5,
                  prepare=None, extra=(), pruner=None) -> DataFrame:
    """Default-job roll-up: prune sparse columns (measured on the raw table), optionally
    transform the rest, then every numeric column x statistic per applicant."""
    pruner = pruner or fit_sparse_pruner(df, threshold, keep=(KEY, PREV_KEY))
    kept = pruner.apply(df)
    if prepare is not None:
        kept = prepare(kept)
    columns = numeric_columns(kept, (KEY, PREV_KEY))
    exprs = spec_expressions(columns, list(stats), lambda c, s: f"{prefix}_{c}_{s}", "column")
    return kept.where(col(KEY).isNotNull()).groupBy(KEY).agg(*exprs, *extra)


def clear_previous_sentinels(df: DataFrame) -> DataFrame:
    present = [c for c in PREVIOUS_SENTINEL_DAYS if c in df.columns]
    return df.withColumns({c: sentinel_to_null(c, float(DAYS_SENTINEL)) for c in present})


def previous_summary(prev: DataFrame) -> DataFrame:
    """Earlier applications per applicant: types, counts, approvals and applied/granted."""
    approved = col("NAME_CONTRACT_STATUS") == F.lit("Approved")
    agg = (prev.where(col(KEY).isNotNull()).groupBy(KEY)
           .agg(count_distinct_by("NAME_CONTRACT_TYPE", "OnUS_LOAN_TYPES"),
                F.count(F.lit(1)).alias("tot_pre_count"),
                conditional_count(approved, "approve_count"),
                F.coalesce(F.sum(col("AMT_APPLICATION")), F.lit(0.0)).alias("_applied"),
                F.coalesce(F.sum(col("AMT_CREDIT")), F.lit(0.0)).alias("_granted")))
    return agg.select(KEY, "OnUS_LOAN_TYPES", "tot_pre_count", "approve_count",
                      ratio("approve_count", "tot_pre_count").alias("app_rate"),
                      ratio("_applied", "_granted").alias("previous_APP_CREDIT_ratio"))


def previous_rollup(prev: DataFrame) -> DataFrame:
    """Default-job roll-up of earlier applications, sentinels cleared after pruning."""
    return pruned_rollup(prev, "previous", ["var", "mean", "max", "min", "sum"],
                         prepare=clear_previous_sentinels)


def card_rollup(card: DataFrame, pruner=None) -> DataFrame:
    return pruned_rollup(card, "creditcrd", ["mean", "max", "min", "sum"], pruner=pruner)


def pos_rollup(pos: DataFrame, pruner=None) -> DataFrame:
    return pruned_rollup(pos, "POS", ["mean", "max", "sum"], pruner=pruner)


def instalment_rollup(inst: DataFrame, pruner=None) -> DataFrame:
    """Default-job instalment roll-up plus total paid over total due."""
    wide = pruned_rollup(inst, "instal", ["mean", "max", "sum"], pruner=pruner)
    if "instal_AMT_PAYMENT_sum" in wide.columns and "instal_AMT_INSTALMENT_sum" in wide.columns:
        wide = wide.withColumn("inatal_PAYMENT_Ratio",
                               ratio("instal_AMT_PAYMENT_sum", "instal_AMT_INSTALMENT_sum"))
    return wide


PREVIOUS_BLOCK_KEEP = (KEY, PREV_KEY, "NAME_CONTRACT_TYPE", "NAME_CONTRACT_STATUS",
                       "AMT_APPLICATION", "AMT_CREDIT")
ROLLUP_KEEP = (KEY, PREV_KEY)


def previous_block(prev: DataFrame, pruner=None) -> DataFrame:
    """Default-job earlier-application features per applicant in one aggregate."""
    approved = col("NAME_CONTRACT_STATUS") == F.lit("Approved")
    pruner = pruner or fit_sparse_pruner(prev, 0.5, keep=PREVIOUS_BLOCK_KEEP)
    kept = clear_previous_sentinels(pruner.apply(prev))
    columns = numeric_columns(kept, (KEY, PREV_KEY))
    exprs = spec_expressions(columns, ["var", "mean", "max", "min", "sum"],
                             lambda c, s: f"previous_{c}_{s}", "column")
    agg = kept.where(col(KEY).isNotNull()).groupBy(KEY).agg(
        *exprs, count_distinct_by("NAME_CONTRACT_TYPE", "OnUS_LOAN_TYPES"),
        F.count(F.lit(1)).alias("tot_pre_count"), conditional_count(approved, "approve_count"))
    return agg.select("*", ratio("approve_count", "tot_pre_count").alias("app_rate"),
                      ratio("previous_AMT_APPLICATION_sum", "previous_AMT_CREDIT_sum")
                      .alias("previous_APP_CREDIT_ratio"))


def listed_rollup(df: DataFrame, columns, stats, prefix: str) -> DataFrame:
    """Notebook roll-up: listed columns x statistics, stat-major, ``<prefix>_<col>_<stat>``."""
    return aggregate_spec(df, [KEY], columns, stats, prefix, "_", "stat")


# --------------------------------------------------------------------------- jobs

def previous_application_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per applicant: distinct earlier contract types, earlier applications, approvals,
    approval rate and total applied over total granted."""
    return previous_summary(read_table(spark, tables_dir, "previous_application"))


PREVIOUS_APPLICATION_SUMMARY_SQL = """
SELECT SK_ID_CURR,
       COUNT(DISTINCT NAME_CONTRACT_TYPE) AS OnUS_LOAN_TYPES,
       COUNT(*) AS tot_pre_count,
       CAST(SUM(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1 END) AS BIGINT) AS approve_count,
       SUM(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1 END) * 1.0 / COUNT(*) AS app_rate,
       COALESCE(SUM(AMT_APPLICATION), 0) / NULLIF(COALESCE(SUM(AMT_CREDIT), 0), 0) AS previous_APP_CREDIT_ratio
FROM previous_application GROUP BY SK_ID_CURR
"""


def previous_rollup_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier applications rolled up per applicant in long form
    ``(SK_ID_CURR, feature, value)``: every kept numeric column by sample variance,
    mean, max, min and sum, with the 365243 day sentinels cleared."""
    return to_long(previous_rollup(read_table(spark, tables_dir, "previous_application")), [KEY])


def previous_listed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notebook roll-up of nine earlier-application columns by mean, min, max, sum
    and sample variance (``PRE_APP__<col>_<stat>``); no sentinel clearing, no pruning."""
    prev = read_table(spark, tables_dir, "previous_application")
    return listed_rollup(prev, PREVIOUS_LISTED, FIVE_STATS, "PRE_APP_")


def credit_card_rollup_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly card balances rolled up per applicant in long form: every kept
    numeric column by mean, max, min and sum (``creditcrd_<col>_<stat>``)."""
    return to_long(card_rollup(read_table(spark, tables_dir, "credit_card_balance")), [KEY])


def credit_card_listed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notebook roll-up of seventeen card-balance columns by mean, min, max, sum and
    sample variance per applicant (``credit__<col>_<stat>``)."""
    card = read_table(spark, tables_dir, "credit_card_balance")
    return listed_rollup(card, CARD_LISTED, FIVE_STATS, "credit_")


def pos_cash_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cash-loan balances rolled up per applicant: every kept numeric
    column by mean, max and sum (``POS_<col>_<stat>``)."""
    return pos_rollup(read_table(spark, tables_dir, "pos_cash_balance"))


def pos_cash_listed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notebook roll-up of days past due on cash loans by mean, max and sum."""
    pos = read_table(spark, tables_dir, "pos_cash_balance")
    return listed_rollup(pos, POS_LISTED, ["mean", "max", "sum"], "POS_CASH_")


def installment_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instalment payments rolled up per applicant by mean, max and sum, with total
    paid over total due (``inatal_PAYMENT_Ratio``)."""
    return instalment_rollup(read_table(spark, tables_dir, "installments_payments"))


def installment_listed_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notebook roll-up of instalment amounts due and paid by max, mean and sum."""
    inst = read_table(spark, tables_dir, "installments_payments")
    return listed_rollup(inst, INSTALMENT_LISTED, ["max", "mean", "sum"], "instal_")


def payment_gap(inst: DataFrame) -> DataFrame:
    return inst.select(PREV_KEY, KEY, "NUM_INSTALMENT_NUMBER", "AMT_INSTALMENT", "AMT_PAYMENT",
                       payment_ratio("AMT_PAYMENT", "AMT_INSTALMENT").alias("PAYMENT_Ratio"),
                       payment_diff("AMT_INSTALMENT", "AMT_PAYMENT").alias("PAYMENT_DIFF"))


def installment_payment_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment row: share of the instalment paid and the amount left unpaid
    (a narrow projection, no shuffle)."""
    return payment_gap(read_table(spark, tables_dir, "installments_payments"))


INSTALLMENT_PAYMENT_GAP_SQL = """
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER, AMT_INSTALMENT, AMT_PAYMENT,
       AMT_PAYMENT / NULLIF(AMT_INSTALMENT, 0) AS PAYMENT_Ratio,
       AMT_INSTALMENT - AMT_PAYMENT AS PAYMENT_DIFF
FROM installments_payments
"""


def loan_history(prev: DataFrame, card: DataFrame, pos: DataFrame, inst: DataFrame) -> DataFrame:
    """Each earlier loan with its months on record, worst delay and payments.

    Monthly balances of both kinds count together. Loans without balance rows have NULL
    months and delay, loans without payment rows NULL payment columns. Repeated payment
    rows count each time; an amount that is NULL adds nothing."""
    months = card.select(PREV_KEY, "MONTHS_BALANCE", "SK_DPD").unionByName(pos.select(PREV_KEY, "MONTHS_BALANCE", "SK_DPD"))
    balances = months.where(col(PREV_KEY).isNotNull()).groupBy(PREV_KEY).agg(
        count_distinct_by("MONTHS_BALANCE", "months_reported"), F.max("SK_DPD").alias("worst_dpd"))
    payments = inst.where(col(PREV_KEY).isNotNull()).groupBy(PREV_KEY).agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count_if(col("DAYS_ENTRY_PAYMENT") > col("DAYS_INSTALMENT")).alias("n_late"),
        F.coalesce(F.sum("AMT_INSTALMENT"), F.lit(0.0)).alias("amt_due"),
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("amt_paid"))
    loans = attach(attach(prev.select(PREV_KEY, KEY, "NAME_CONTRACT_STATUS"), balances, PREV_KEY), payments, PREV_KEY)
    return loans.withColumn("PAYMENT_Ratio", payment_ratio("amt_paid", "amt_due"))


def earlier_loan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every earlier application with the course of its loan: months on record, worst delay,
    late payments, amounts due and paid."""
    return loan_history(*[read_table(spark, tables_dir, t) for t in (
        "previous_application", "credit_card_balance", "pos_cash_balance", "installments_payments")])


EARLIER_LOAN_HISTORY_SQL = """
WITH months AS (
    SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM credit_card_balance
    UNION ALL SELECT SK_ID_PREV, MONTHS_BALANCE, SK_DPD FROM pos_cash_balance),
balances AS (SELECT SK_ID_PREV, COUNT(DISTINCT MONTHS_BALANCE) AS months_reported, MAX(SK_DPD) AS worst_dpd
             FROM months GROUP BY SK_ID_PREV),
payments AS (SELECT SK_ID_PREV, COUNT(*) AS n_payments,
                    COUNT(*) FILTER (WHERE DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT) AS n_late,
                    SUM(COALESCE(AMT_INSTALMENT, 0)) AS amt_due, SUM(COALESCE(AMT_PAYMENT, 0)) AS amt_paid
             FROM installments_payments GROUP BY SK_ID_PREV)
SELECT p.SK_ID_PREV, p.SK_ID_CURR, p.NAME_CONTRACT_STATUS, months_reported, worst_dpd, n_payments, n_late,
       amt_due, amt_paid, amt_paid / NULLIF(amt_due, 0) AS PAYMENT_Ratio
FROM previous_application p LEFT JOIN balances USING (SK_ID_PREV) LEFT JOIN payments USING (SK_ID_PREV)
"""


def card_history_of(spark: SparkSession, tables_dir: str, applicant: int = 100003) -> DataFrame:
    """One applicant's monthly card balances in month order with a 1-based row number."""
    card = read_table(spark, tables_dir, "credit_card_balance").where(col(KEY) == F.lit(applicant))
    rows = card.select(PREV_KEY, "MONTHS_BALANCE", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", "SK_DPD")
    numbered = number_rows(rows, [F.col("MONTHS_BALANCE").asc_nulls_last(),
                                  F.col(PREV_KEY).asc_nulls_last()], "row_no")
    return numbered.select("row_no", PREV_KEY, "MONTHS_BALANCE", "AMT_BALANCE",
                           "AMT_CREDIT_LIMIT_ACTUAL", "SK_DPD")


def applicant_card_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applicant 100003's monthly card balances ordered by month then earlier loan,
    repeated rows included, for inspection."""
    return card_history_of(spark, tables_dir, 100003)


# --------------------------------------------------------------------------- reference SQL

def _numeric_names(table: str, exclude=(KEY, PREV_KEY)) -> list[str]:
    from pyspark.sql import types as T
    return [f.name for f in schema_of(table).fields
            if not isinstance(f.dataType, T.StringType) and f.name not in exclude]


_SQL_STATS = {"count": "CAST(COUNT({v}) AS DOUBLE)", "mean": "AVG({v})", "max": "MAX({v})",
              "min": "MIN({v})", "sum": "COALESCE(SUM({v}), 0)", "var": "VAR_SAMP({v})"}


def pruned_long_sql(table: str, prefix: str, stats, threshold: float = 0.5,
                    sentinel_columns=()) -> str:
    """Long-form roll-up SQL: unpivot numeric columns, keep those with null share <= threshold."""
    cols = _numeric_names(table)
    cast = ", ".join(
        (f"CASE WHEN {c} = {DAYS_SENTINEL} THEN NULL ELSE CAST({c} AS DOUBLE) END AS {c}"
         if c in sentinel_columns else f"CAST({c} AS DOUBLE) AS {c}") for c in cols)
    shares = " UNION ALL ".join(
        f"SELECT '{c}' AS c, AVG(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS share FROM {table}"
        for c in cols)
    stat_rows = " UNION ALL ".join(
        f"SELECT SK_ID_CURR, '{prefix}_' || c || '_{s}' AS feature, {_SQL_STATS[s].format(v='v')} AS value "
        f"FROM long GROUP BY SK_ID_CURR, c" for s in stats)
    return f"""
WITH shares AS ({shares}),
typed AS (SELECT SK_ID_CURR, {cast} FROM {table}),
long AS (
    SELECT SK_ID_CURR, c, v
    FROM typed UNPIVOT INCLUDE NULLS (v FOR c IN ({", ".join(cols)}))
    WHERE c IN (SELECT c FROM shares WHERE share <= {threshold}))
{stat_rows}
"""


def listed_sql(table: str, columns, stats, prefix: str) -> str:
    exprs = ",\n       ".join(
        f"{_SQL_STATS[s].format(v=f'CAST({c} AS DOUBLE)')} AS {prefix}_{c}_{s}"
        for s in stats for c in columns)
    return f"SELECT SK_ID_CURR,\n       {exprs}\nFROM {table} GROUP BY SK_ID_CURR"


def pruned_wide_sql(table: str, prefix: str, stats, threshold: float = 0.5) -> str:
    """Wide roll-up SQL over every numeric column; the test drops pruned outputs."""
    cols = _numeric_names(table)
    exprs = ",\n       ".join(
        f"{_SQL_STATS[s].format(v=f'CAST({c} AS DOUBLE)')} AS {prefix}_{c}_{s}"
        for c in cols for s in stats)
    return f"SELECT SK_ID_CURR,\n       {exprs}\nFROM {table} GROUP BY SK_ID_CURR"


PREVIOUS_ROLLUP_LONG_SQL = pruned_long_sql("previous_application", "previous",
                                           ["var", "mean", "max", "min", "sum"],
                                           sentinel_columns=PREVIOUS_SENTINEL_DAYS)
CREDIT_CARD_ROLLUP_LONG_SQL = pruned_long_sql("credit_card_balance", "creditcrd",
                                              ["mean", "max", "min", "sum"])
CREDIT_CARD_LISTED_FEATURES_SQL = listed_sql("credit_card_balance", CARD_LISTED, FIVE_STATS, "credit_")
PREVIOUS_LISTED_FEATURES_SQL = listed_sql("previous_application", PREVIOUS_LISTED, FIVE_STATS, "PRE_APP_")
POS_CASH_LISTED_FEATURES_SQL = listed_sql("pos_cash_balance", POS_LISTED, ["mean", "max", "sum"], "POS_CASH_")
INSTALLMENT_LISTED_FEATURES_SQL = listed_sql("installments_payments", INSTALMENT_LISTED,
                                             ["max", "mean", "sum"], "instal_")
POS_CASH_FEATURES_SQL = pruned_wide_sql("pos_cash_balance", "POS", ["mean", "max", "sum"])
INSTALLMENT_FEATURES_SQL = (
    "SELECT *, instal_AMT_PAYMENT_sum / NULLIF(instal_AMT_INSTALMENT_sum, 0) AS inatal_PAYMENT_Ratio "
    "FROM (" + pruned_wide_sql("installments_payments", "instal", ["mean", "max", "sum"]) + ")")

APPLICANT_CARD_HISTORY_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY MONTHS_BALANCE ASC NULLS LAST, SK_ID_PREV ASC NULLS LAST) AS row_no,
       SK_ID_PREV, MONTHS_BALANCE, AMT_BALANCE, AMT_CREDIT_LIMIT_ACTUAL, SK_DPD
FROM credit_card_balance WHERE SK_ID_CURR = 100003
"""
