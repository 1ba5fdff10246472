import pytest
from pyspark.sql import functions as F

from oracle import assert_matches_sql, duckdb_frame
from riskframe.operators.clean import OneHotEncoder
from riskframe.plans import matrix as m


@pytest.fixture(scope="module")
def script_matrix(spark, sf_dir):
    return m.feature_matrix_script(spark, sf_dir)


def test_one_row_per_kept_applicant(script_matrix, sf_dir):
    kept = duckdb_frame(sf_dir, """
        SELECT COUNT(*) AS n FROM (
            SELECT SK_ID_CURR, CODE_GENDER FROM application_train
            UNION ALL SELECT SK_ID_CURR, CODE_GENDER FROM application_test)
        WHERE CODE_GENDER IS DISTINCT FROM 'XNA'""")["n"][0]
    assert script_matrix.count() == kept
    assert script_matrix.select("SK_ID_CURR").distinct().count() == kept


def test_script_matrix_names_and_pruning(script_matrix):
    cols = set(script_matrix.columns)
    for name in ("SK_ID_CURR", "TARGET", "AMT_INCOME_MONTHLY", "CREDIT_INCOME_Ratio", "# of contact cnt",
                 "loans_count", "bureau_late_ratio_mean", "AMT_CREDIT_debit_ratio", "tot_pre_count",
                 "inatal_PAYMENT_Ratio", "POS_SK_DPD_max"):
        assert name in cols, name
    assert "DAYS_BIRTH" not in cols and "FLAG_MOBIL" not in cols
    shares = script_matrix.select([F.avg(F.col(f"`{c}`").isNull().cast("double")).alias(str(i))
                                   for i, c in enumerate(script_matrix.columns)]).collect()[0]
    assert max(shares) <= 0.5


def test_block_values_match_standalone_jobs(spark, sf_dir, script_matrix):
    from riskframe.plans import bureau
    summary = bureau.bureau_summary_features(spark, sf_dir).select("SK_ID_CURR", "loans_count", "active_ratio")
    joined = script_matrix.select("SK_ID_CURR", F.col("loans_count").alias("m_loans"),
                                  F.col("active_ratio").alias("m_ratio")).join(summary, "SK_ID_CURR")
    bad = joined.where(~F.col("m_loans").eqNullSafe(F.col("loans_count"))
                       | ~F.col("m_ratio").eqNullSafe(F.col("active_ratio"))).count()
    assert bad == 0


def test_notebook_presets(spark, sf_dir):
    f = m.feature_matrix_notebook_f(spark, sf_dir)
    n = m.feature_matrix_notebook_n(spark, sf_dir)
    assert "DAYS_EMPLOYED_Anomaly" in f.columns and "Active_count" not in f.columns
    assert "Active_count" in n.columns and "active_ratio" in n.columns
    assert "credit__AMT_BALANCE_var" in f.columns and "POS_CASH__SK_DPD_sum" in n.columns
    assert "POS_CASH__SK_DPD_sum" not in f.columns
    assert "COMMONAREA_MODE" not in f.columns
    row = f.where("SK_ID_CURR = 100003").select("bureau_AGG__DAYS_CREDIT_max").collect()
    raw = duckdb_frame(sf_dir, "SELECT -MIN(DAYS_CREDIT) AS v FROM bureau WHERE SK_ID_CURR = 100003")["v"][0]
    assert row[0][0] == raw


def test_attach_row_check(spark, sf_dir):
    assert_matches_sql(m.attach_row_check(spark, sf_dir), m.ATTACH_ROW_CHECK_SQL, sf_dir, ["block"])


def test_one_hot_names_unique_ignoring_case():
    enc = OneHotEncoder({"OCC": ["Retail", "retail", " Retail"]})
    names = enc.output_columns()
    assert len({n.lower() for n in names}) == 3
