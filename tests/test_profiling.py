import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_matches_sql, duckdb_frame
from riskframe.operators import profile
from riskframe.plans import applications as a
from riskframe.plans import profiling as p

ORACLES = [
    (a.stack_train_test_job, a.STACK_TRAIN_TEST_SQL, ["SK_ID_CURR"]),
    (a.clean_applications, a.CLEAN_APPLICATIONS_SQL, ["SK_ID_CURR"]),
    (a.employment_tenure, a.EMPLOYMENT_TENURE_SQL, ["SK_ID_CURR"]),
    (a.one_hot_vocabulary, a.ONE_HOT_VOCABULARY_SQL, ["column_name", "value"]),
    (p.table_shapes, p.TABLE_SHAPES_SQL, ["table_name"]),
    (p.column_kinds, p.COLUMN_KINDS_SQL, ["table_name", "column_name"]),
    (p.category_value_counts, p.CATEGORY_VALUE_COUNTS_SQL, ["table_name", "column_name", "value"]),
    (p.missing_report, p.MISSING_REPORT_SQL, ["table_name", "column_name"]),
    (p.sparse_column_report, p.SPARSE_COLUMN_REPORT_SQL, ["table_name", "threshold", "column_name"]),
    (p.class_balance, p.CLASS_BALANCE_SQL, ["TARGET"]),
    (p.describe_numeric, p.DESCRIBE_NUMERIC_SQL, ["column_name"]),
    (p.category_shares, p.CATEGORY_SHARES_SQL, ["column_name", "value"]),
    (p.contact_count_shares, p.CONTACT_COUNT_SHARES_SQL, ["contact_cnt"]),
    (p.histogram_bins, p.HISTOGRAM_BINS_SQL, ["column_name", "bin"]),
    (p.target_rate_by_age_bin, p.TARGET_RATE_BY_AGE_BIN_SQL, ["bin"]),
    (p.income_type_summary, p.INCOME_TYPE_SUMMARY_SQL, ["NAME_INCOME_TYPE"]),
    (p.target_correlation, p.TARGET_CORRELATION_SQL, ["column_name"]),
    (p.correlation_matrix, p.CORRELATION_MATRIX_SQL, ["col_a", "col_b"]),
    (p.correlation_extremes, p.CORRELATION_EXTREMES_SQL, ["side", "rank"]),
    (p.train_test_drift, p.TRAIN_TEST_DRIFT_SQL, ["column_name"]),
]


@pytest.mark.parametrize("job,sql,key", ORACLES, ids=[o[0].__name__ for o in ORACLES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, key, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(job(spark, tables), sql, tables, key, rel=1e-7, abs_=1e-7)


def test_describe_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = profile.describe(df, ["x"]).collect()[0]
    assert (r["mean"], r["q25"], r["q50"], r["q75"]) == (4.0, 1.75, 2.5, 4.75)
    assert r["std"] == pytest.approx(4.0825, abs=1e-4)


def test_describe_approx_ranks_within_tolerance(spark, sf_dir):
    got = {r["column_name"]: r for r in p.describe_numeric_approx(spark, sf_dir).collect()}
    train = duckdb_frame(sf_dir, "SELECT * FROM application_train")
    for name, r in got.items():
        values = sorted(train[name].dropna().tolist())
        n = len(values)
        if n == 0:
            assert r["q50"] is None
            continue
        for q, prob in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            assert r[q] in values
            ranks = [i + 1 for i, v in enumerate(values) if v == r[q]]
            assert any(abs(k - prob * n) <= max(0.01 * n, 1) for k in ranks), (name, q)


def test_histogram_two_bins(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    got = [(r["bin"], r["n"]) for r in profile.histogram(df, {"x": F.col("x")}, bins=2).orderBy("bin").collect()]
    assert got == [(1, 1), (2, 2)]


def test_histogram_constant_column_spans_half_unit(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = profile.histogram(df, {"x": F.col("x")}, bins=10).orderBy("bin").collect()
    assert rows[0]["lo"] == 2.5 and rows[-1]["hi"] == 3.5
    assert sum(r["n"] for r in rows) == 2


def test_age_bins_left_open(spark):
    df = spark.createDataFrame([(-365 * 20, 1), (int(-365 * 20.1), 0), (-365 * 25, 1), (-365 * 70, 1),
                                (int(-365 * 70.1), 1)], "DAYS_BIRTH long, TARGET int")
    from riskframe.functions import days_to_years
    got = {r["bin"]: r["n"] for r in profile.target_rate_by_bin(df, days_to_years("DAYS_BIRTH"),
                                                                 p.AGE_EDGES).collect()}
    assert got[1] == 2 and got[10] == 1 and sum(got.values()) == 3


def test_correlation_matrix_symmetric_and_bounded(spark, sf_dir):
    rows = p.correlation_matrix(spark, sf_dir).collect()
    r = {(x["col_a"], x["col_b"]): x["r"] for x in rows}
    for (ca, cb), v in r.items():
        if v is not None:
            assert -1.0 <= v <= 1.0
            assert r[(cb, ca)] == pytest.approx(v, abs=1e-12)
        if ca == cb and v is not None:
            assert v == pytest.approx(1.0)


def test_one_hot_encoder_nulls_are_all_zero(spark):
    from riskframe.operators.clean import fit_one_hot
    df = spark.createDataFrame([("a",), (None,), ("b",)], "c string")
    enc = fit_one_hot(df, ["c"])
    rows = [tuple(r) for r in enc.apply(df).collect()]
    assert rows == [(1, 0), (0, 0), (0, 1)]


def test_drift_of_small_tables(spark):
    train = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "b", None), (4, None, None)], "x int, t string, none double")
    test = spark.createDataFrame([(3, "a", 1.0), (4, "c", None)], "x int, t string, none double")
    for a, b in ((train, test), (test, train)):
        got = {r["column_name"]: r["distance"] for r in profile.drift(a, b, ["x", "t", "none"]).collect()}
        assert got == {"x": 0.5, "t": pytest.approx(0.5), "none": None}
    assert profile.drift(train, test.limit(0), ["x"]).collect()[0]["distance"] is None
