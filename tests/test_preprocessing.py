import math
import os

import pytest

from oracle import assert_matches_sql, duckdb_frame
from riskframe.plans import preprocessing as pp

ORACLES = [
    (pp.fill_mean_values, pp.FILL_MEAN_VALUES_SQL, ["column_name"]),
    (pp.fill_median_values, pp.FILL_MEDIAN_VALUES_SQL, ["column_name"]),
    (pp.standard_scale, pp.STANDARD_SCALE_SQL, ["SK_ID_CURR"]),
    (pp.drop_collinear, pp.DROP_COLLINEAR_SQL, ["column_name"]),
    (pp.holdout_split, pp.HOLDOUT_SPLIT_SQL, ["SK_ID_CURR"]),
    (pp.stratified_split, pp.STRATIFIED_SPLIT_SQL, ["SK_ID_CURR"]),
]


@pytest.mark.parametrize("job,sql,key", ORACLES, ids=[o[0].__name__ for o in ORACLES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, key, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(job(spark, tables), sql, tables, key, rel=1e-7, abs_=1e-7)


def test_median_approx_rank_tolerance(spark, sf_dir):
    got = {r["column_name"]: r["median"] for r in pp.fill_median_approx(spark, sf_dir).collect()}
    train = duckdb_frame(sf_dir, "SELECT * FROM application_train")
    for name, m in got.items():
        values = sorted(train[name].dropna().tolist())
        n = len(values)
        if n == 0:
            assert m is None
            continue
        ranks = [i + 1 for i, v in enumerate(values) if v == m]
        assert ranks and any(abs(k - n / 2) <= max(0.001 * n, 1) for k in ranks), name


def test_standard_scale_example(spark):
    from riskframe.operators.clean import fit_standard_scaler
    df = spark.createDataFrame([(1.0,), (3.0,), (None,)], "x double")
    got = [r["x"] for r in fit_standard_scaler(df, ["x"]).apply(df).collect()]
    assert got == [-1.0, 1.0, None]


def test_stratified_exact_counts(spark, odd_dir):
    got = pp.stratified_split(spark, odd_dir).toPandas()
    assert got["SK_ID_CURR"].is_unique
    for _, grp in got.groupby("TARGET"):
        assert abs(grp["is_valid"].sum() - 0.3 * len(grp)) <= 1


def test_fit_apply_uses_training_state(spark, sf_dir):
    out = pp.preprocessing_fit_apply(spark, sf_dir)
    test_rows = out.where("part = 'test'").count()
    assert test_rows == duckdb_frame(sf_dir, "SELECT COUNT(*) AS n FROM application_test")["n"][0]
    train = out.where("part = 'train'").toPandas()
    assert abs(train["AMT_CREDIT"].mean()) < 1e-9


def test_mean_fill_of_flags_and_integers(spark):
    from riskframe.operators.clean import fit_means
    df = spark.createDataFrame([(1, True, 4), (2, False, None), (3, None, 8), (4, True, None)],
                               "id long, flag boolean, n int")
    means = fit_means(df, ["flag", "n"])
    assert means.values["flag"] == pytest.approx(2 / 3)
    assert means.values["n"] == pytest.approx(6.0)
    out = {r["id"]: (r["flag"], r["n"]) for r in means.apply(df).collect()}
    assert out[3][0] == pytest.approx(2 / 3) and out[1][0] == 1.0
    assert out[2][1] == pytest.approx(6.0) and out[4][1] == pytest.approx(6.0)
