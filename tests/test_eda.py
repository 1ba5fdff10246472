import pandas as pd
import pytest

from oracle import assert_frames_match, data_dir, duckdb_frame
from riskframe.plans import eda


def test_loan_profile_one_row_per_loan(spark, sf_dir):
    prof = eda.bureau_loan_profile(spark, sf_dir)
    n = duckdb_frame(sf_dir, "SELECT COUNT(*) AS n FROM bureau")["n"][0]
    assert prof.count() == n
    row = prof.where("SK_ID_CURR = 100003").first().asDict()
    want = duckdb_frame(sf_dir, """
        SELECT COUNT(*) AS loans_count, SUM(CASE WHEN CREDIT_ACTIVE = 'Active' THEN 1 ELSE 0 END) AS active,
               -MAX(DAYS_CREDIT_UPDATE) AS upd FROM bureau WHERE SK_ID_CURR = 100003""").iloc[0]
    assert row["loans_count"] == want["loans_count"]
    assert row["Active"] == want["active"]
    assert row["DAYS_CREDIT_UPDATE_max"] == want["upd"]
    assert not [c for c in prof.columns if prof.where(f"`{c}` IS NULL").count()]


def test_report_sections(spark, sf_dir):
    got = {r["section"] for r in eda.eda_profile_report(spark, sf_dir).select("section").distinct().collect()}
    assert got == {"class_balance", "missing", "category_shares", "age_bins", "income_type",
                   "bureau_loan_profile"}


def _pandas_days_profile(tables_dir):
    """The per-loan days profile as pandas grouped transforms (brute force)."""
    b = duckdb_frame(tables_dir, "SELECT * FROM bureau")
    g = b.groupby("SK_ID_CURR")
    out = b[["SK_ID_CURR", "SK_ID_BUREAU"]].copy()
    out["loans_count"] = g["SK_ID_BUREAU"].transform("count")
    statuses = pd.crosstab(b["SK_ID_CURR"], b["CREDIT_ACTIVE"])
    out = out.join(statuses, on="SK_ID_CURR")
    for stat in ("mean", "max", "min"):
        out[f"DAYS_CREDIT_{stat}"] = -g["DAYS_CREDIT"].transform(stat)
    sums = g["DAYS_CREDIT"].sum()
    out["DAYS_CREDIT_6m"] = b["SK_ID_CURR"].map(sums / -183)
    out["DAYS_CREDIT_12m"] = b["SK_ID_CURR"].map(sums / -365)
    for stat in ("mean", "max", "min"):
        out[f"AMT_CREDIT_SUM_{stat}"] = g["AMT_CREDIT_SUM"].transform(stat)
    out["AMT_CREDIT_SUM_DEBT_max"] = g["AMT_CREDIT_SUM_DEBT"].transform("max")
    out["AMT_CREDIT_SUM_LIMIT_max"] = g["AMT_CREDIT_SUM_LIMIT"].transform("max")
    out["DAYS_CREDIT_UPDATE_max"] = -g["DAYS_CREDIT_UPDATE"].transform("max")
    return out.join(pd.crosstab(b["SK_ID_CURR"], b["CREDIT_TYPE"]), on="SK_ID_CURR")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_days_profile_matches_grouped_transforms(spark, scale):
    tables = data_dir(scale)
    got = eda.bureau_days_profile(spark, tables).toPandas()
    want = _pandas_days_profile(tables)
    assert sorted(got.columns) == sorted(want.columns)
    assert_frames_match(got, want[list(got.columns)], ["SK_ID_CURR", "SK_ID_BUREAU"], rel=1e-9, abs_=1e-9)


def test_loan_profile_counts_loan_ids_per_applicant(spark, odd_dir):
    got = eda.bureau_loan_profile(spark, odd_dir).select("SK_ID_CURR", "loans_count").distinct().toPandas()
    b = duckdb_frame(odd_dir, "SELECT SK_ID_CURR, COUNT(SK_ID_BUREAU) AS n FROM bureau GROUP BY 1")
    want = {(None if pd.isna(k) else int(k)): (0 if pd.isna(k) else int(n)) for k, n in zip(b.SK_ID_CURR, b.n)}
    assert {(None if pd.isna(k) else int(k)): int(n) for k, n in zip(got.SK_ID_CURR, got.loans_count)} == want
