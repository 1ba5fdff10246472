import os

import pytest

from oracle import assert_matches_sql
from riskframe.plans import history as h

ORACLES = [
    (h.previous_application_summary, h.PREVIOUS_APPLICATION_SUMMARY_SQL, ["SK_ID_CURR"]),
    (h.previous_rollup_long, h.PREVIOUS_ROLLUP_LONG_SQL, ["SK_ID_CURR", "feature"]),
    (h.previous_listed_features, h.PREVIOUS_LISTED_FEATURES_SQL, ["SK_ID_CURR"]),
    (h.credit_card_rollup_long, h.CREDIT_CARD_ROLLUP_LONG_SQL, ["SK_ID_CURR", "feature"]),
    (h.credit_card_listed_features, h.CREDIT_CARD_LISTED_FEATURES_SQL, ["SK_ID_CURR"]),
    (h.pos_cash_features, h.POS_CASH_FEATURES_SQL, ["SK_ID_CURR"]),
    (h.pos_cash_listed_features, h.POS_CASH_LISTED_FEATURES_SQL, ["SK_ID_CURR"]),
    (h.installment_features, h.INSTALLMENT_FEATURES_SQL, ["SK_ID_CURR"]),
    (h.installment_listed_features, h.INSTALLMENT_LISTED_FEATURES_SQL, ["SK_ID_CURR"]),
    (h.installment_payment_gap, h.INSTALLMENT_PAYMENT_GAP_SQL, None),
    (h.earlier_loan_history, h.EARLIER_LOAN_HISTORY_SQL, ["SK_ID_PREV"]),
]


@pytest.mark.parametrize("job,sql,key", ORACLES, ids=[o[0].__name__ for o in ORACLES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, key, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(job(spark, tables), sql, tables, key, rel=1e-8, abs_=1e-6)


def test_card_history_numbering(spark, sf_dir):
    got = h.applicant_card_history(spark, sf_dir).toPandas()
    assert sorted(got["row_no"]) == list(range(1, len(got) + 1))
    ordered = got.sort_values("row_no")
    keys = list(zip(ordered["MONTHS_BALANCE"], ordered["SK_ID_PREV"]))
    assert keys == sorted(keys)
    from oracle import duckdb_frame
    want = duckdb_frame(sf_dir, h.APPLICANT_CARD_HISTORY_SQL)
    assert len(want) == len(got) > 0


def test_previous_rollup_clears_sentinels_after_pruning(spark):
    # Made-up earlier applications: the sentinel counts as a value for the null-share test.
    rows = [(1, 10, 365243.0, 5.0), (2, 10, -100.0, None), (3, 11, None, None)]
    prev = spark.createDataFrame(rows, "SK_ID_PREV long, SK_ID_CURR long, DAYS_FIRST_DUE double, AMT_X double")
    got = {r["SK_ID_CURR"]: r for r in h.previous_rollup(prev).collect()}
    assert got[10]["previous_DAYS_FIRST_DUE_max"] == -100.0
    assert got[10]["previous_DAYS_FIRST_DUE_sum"] == -100.0
    assert "previous_AMT_X_mean" not in h.previous_rollup(prev).columns
