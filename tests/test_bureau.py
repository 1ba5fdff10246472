import pytest
from pyspark.sql import functions as F

from oracle import assert_matches_sql
from riskframe.plans import bureau as b


ORACLES = [
    (b.bureau_balance_late_ratio, b.BUREAU_BALANCE_LATE_RATIO_SQL, ["SK_ID_BUREAU"]),
    (b.applicant_loan_overview, b.APPLICANT_LOAN_OVERVIEW_SQL, ["SK_ID_CURR"]),
    (b.bureau_summary_features, b.BUREAU_SUMMARY_FEATURES_SQL, ["SK_ID_CURR"]),
    (b.bureau_listed_features, b.BUREAU_LISTED_FEATURES_SQL, ["SK_ID_CURR"]),
    (b.bureau_credit_profile, b.BUREAU_CREDIT_PROFILE_SQL, ["SK_ID_CURR"]),
    (b.bureau_crosstabs, b.BUREAU_CROSSTABS_SQL, ["SK_ID_CURR", "column_name", "value"]),
    (b.bureau_risk_flags, b.BUREAU_RISK_FLAGS_SQL, ["SK_ID_CURR"]),
    (b.applicant_bureau_lookup, b.APPLICANT_BUREAU_LOOKUP_SQL, ["SK_ID_BUREAU"]),
]


@pytest.mark.parametrize("job,sql,key", ORACLES, ids=[o[0].__name__ for o in ORACLES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, key, scale):
    import os
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(job(spark, tables), sql, tables, key)


def _toy_tables(spark):
    # Hand-sized loans and monthly statuses (made up for the test): applicants 1-4.
    bureau = spark.createDataFrame([
        (10, 1, "Active", "card", 100.0, 50.0),
        (11, 1, "Closed", "car", 300.0, None),
        (12, 1, "Active", "card", None, 30.0),
        (20, 2, "Closed", "car", 0.0, 10.0),
        (30, 3, "Active", None, None, None),
    ], "SK_ID_BUREAU long, SK_ID_CURR long, CREDIT_ACTIVE string, CREDIT_TYPE string, "
       "AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double")
    months = [(10, s) for s in ("C", "0", "1", "2")] + [(11, "X"), (11, "C"), (20, None), (99, "5")]
    balance = spark.createDataFrame(months, "SK_ID_BUREAU long, STATUS string")
    return bureau, balance


def test_late_ratio_per_loan(spark):
    _, balance = _toy_tables(spark)
    got = {r["SK_ID_BUREAU"]: (r["tot_count"], r["late_count"], r["late_ratio"])
           for r in b.loan_late_ratio(balance).collect()}
    assert got[10] == (4, 2, 0.5)
    assert got[11] == (2, 0, 0.0)
    assert got[20] == (1, 1, 1.0)


def test_two_level_rollup_hand_computed(spark):
    bureau, balance = _toy_tables(spark)
    got = {r["SK_ID_CURR"]: r.asDict() for r in b.bureau_summary(bureau, balance).collect()}
    assert set(got) == {1, 2, 3}
    one, two, three = got[1], got[2], got[3]
    assert (one["loans_count"], two["loans_count"], three["loans_count"]) == (3, 1, 1)
    assert (one["Active_app_count"], two["Active_app_count"], three["Active_app_count"]) == (2, None, 1)
    assert (one["Active_app_credit_amt"], two["Active_app_credit_amt"], three["Active_app_credit_amt"]) == (100.0, None, 0.0)
    assert (one["BUREAU_LOAN_TYPES"], two["BUREAU_LOAN_TYPES"], three["BUREAU_LOAN_TYPES"]) == (2, 1, 0)
    assert (one["bureau_AMT_CREDIT_SUM_count"], two["bureau_AMT_CREDIT_SUM_count"], three["bureau_AMT_CREDIT_SUM_count"]) == (2, 1, 0)
    assert (one["bureau_AMT_CREDIT_SUM_sum"], two["bureau_AMT_CREDIT_SUM_sum"], three["bureau_AMT_CREDIT_SUM_sum"]) == (400.0, 0.0, 0.0)
    assert one["bureau_late_ratio_mean"] == pytest.approx(0.25)
    assert two["bureau_late_ratio_mean"] == 1.0
    assert three["bureau_late_ratio_mean"] is None
    assert one["AMT_CREDIT_debit_ratio"] == pytest.approx(0.2)
    assert two["AMT_CREDIT_debit_ratio"] is None
    assert one["active_ratio"] == pytest.approx(2 / 3)
    assert three["active_ratio"] == 1.0


def test_listed_variance_is_sample_variance(spark):
    bureau, _ = _toy_tables(spark)
    full = bureau.select("*", *[F.lit(None).cast(t).alias(c) for c, t in [
        ("DAYS_CREDIT", "long"), ("DAYS_CREDIT_UPDATE", "long"), ("CREDIT_DAY_OVERDUE", "long"),
        ("AMT_ANNUITY", "double")]])
    got = {r["SK_ID_CURR"]: r for r in b.bureau_listed(full).collect()}
    assert got[1]["bureau_AGG__AMT_CREDIT_SUM_var"] == pytest.approx(20000.0)
    assert got[2]["bureau_AGG__AMT_CREDIT_SUM_var"] is None


def test_lookup_pushes_filter_to_scan(spark, sf_dir):
    plan = b.applicant_bureau_lookup(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(SK_ID_CURR), EqualTo(SK_ID_CURR,100003)]" in plan


def test_lookup_count_equals_loans_count(spark, sf_dir):
    n = b.applicant_bureau_lookup(spark, sf_dir).count()
    row = b.bureau_summary_features(spark, sf_dir).where("SK_ID_CURR = 100003").collect()
    assert row and row[0]["loans_count"] == n
