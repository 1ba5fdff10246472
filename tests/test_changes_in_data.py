import numpy as np

from riskframe.operators import aggregate, clean, profile
from riskframe.plans.applications import application_features, clean_frame
from riskframe.session import data_tag
from riskframe.sources import read_table


def test_columns_of_many_values(spark):
    df = spark.range(6000).selectExpr("id % 3 AS k", "CAST(id AS string) AS v")
    rows = aggregate.crosstab_long(df, "k", "v").groupBy("k").sum("n").collect()
    assert {(r["k"], r["sum(n)"]) for r in rows} == {(0, 2000), (1, 2000), (2, 2000)}
    assert len(clean.fit_one_hot(df, ["v"]).vocab["v"]) == 6000


def test_value_on_a_bin_edge_opens_the_bin(spark):
    df = spark.createDataFrame([(0.0,), (0.7,), (7.0,)], "x double")
    got = {r["bin"]: r["n"] for r in profile.histogram(df, {"x": df["x"]}, 10).collect()}
    assert (got[1], got[2], got[10]) == (1, 1, 1)


def test_replaced_files_change_the_tag(spark, tmp_path):
    np.arange(3).tofile(tmp_path / "a")
    before = data_tag(spark, str(tmp_path))
    assert data_tag(spark, str(tmp_path)) == before
    np.arange(4).tofile(tmp_path / "a")
    assert data_tag(spark, str(tmp_path)) != before


def test_notebook_presets_treat_sentinels_apart(spark, sf_dir):
    raw = read_table(spark, sf_dir, "application_train").where("DAYS_EMPLOYED = 365243 AND DAYS_LAST_PHONE_CHANGE = 0")
    f, n = (application_features(clean_frame(raw, p), p) for p in ("notebook_f", "notebook_n"))
    assert {r[0] for r in f.select("Years_employed").distinct().collect()} == {0.0}
    assert {tuple(r) for r in n.select("Years_employed", "yr_PHONE_CHANGE").distinct().collect()} == {(None, None)}
    assert "yr_ID_PUBLISH" in n.columns and "DAYS_ID_PUBLISH" not in n.columns and "DAYS_ID_PUBLISH" in f.columns
