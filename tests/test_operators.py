import pytest
from pyspark.sql import functions as F

from riskframe.operators.aggregate import (
    attach_crosstab,
    conditional_rate,
    group_count_over,
    scaled_group_sum,
)
from riskframe.operators.clean import log1p_columns
from riskframe.operators.profile import grouped_summary
from riskframe.operators.relational import align_stats, distinct_keys, running_totals, sort_rows


@pytest.fixture(scope="module")
def loans(spark):
    # Made-up loans: a NULL key, a NULL status and a status spelled like a column.
    rows = [(1, 10, "Active", -100.0), (1, 11, "Closed", None), (1, 12, None, -300.0),
            (2, 20, "Active", -50.0), (None, 30, "Active", -10.0), (3, None, "id", None)]
    return spark.createDataFrame(rows, "id long, loan long, status string, days double")


def test_group_count_over_counts_non_null_per_key(loans):
    got = {r["loan"]: r["n"] for r in group_count_over(loans, ["id"], "days", "n").collect()}
    assert got == {10: 2, 11: 2, 12: 2, 20: 1, 30: None, None: 0}


def test_conditional_rate_divides_by_all_rows(loans):
    got = {r["id"]: r["rate"] for r in
           loans.groupBy("id").agg(conditional_rate(F.col("status") == "Active", "rate")).collect()}
    assert got[1] == pytest.approx(1 / 3) and got[2] == 1.0 and got[3] == 0.0


def test_scaled_group_sum_zero_for_no_values(loans):
    got = {r["id"]: (r["half"], r["year"]) for r in
           scaled_group_sum(loans, ["id"], "days", {"half": -183, "year": -365}).collect()}
    assert got[1] == pytest.approx((400 / 183, 400 / 365))
    assert got[3] == (0.0, 0.0) and None not in got


def test_attach_crosstab_suffixes_clashing_names(loans):
    out = attach_crosstab(loans, "id", "status")
    assert out.columns == ["id", "loan", "status", "days", "Active", "Closed", "idy"]
    first = out.where("loan = 10").first()
    assert (first["Active"], first["Closed"], first["idy"]) == (1, 1, 0)
    assert out.where("loan = 30").first()["Active"] is None


def test_align_stats_keeps_labels_from_either_side(spark):
    a = spark.createDataFrame([("x", 1), ("y", 2)], "label string, n long")
    b = spark.createDataFrame([("y", 0.5), ("z", 0.7)], "label string, share double")
    got = {tuple(r) for r in align_stats([a, b], "label").collect()}
    assert got == {("x", 1, None), ("y", 2, 0.5), ("z", None, 0.7)}


def test_sort_rows_puts_nulls_last_both_ways(loans):
    up = [r["days"] for r in sort_rows(loans, ["days"]).collect()]
    down = [r["days"] for r in sort_rows(loans, ["days"], ascending=False).collect()]
    assert up[:4] == [-300.0, -100.0, -50.0, -10.0] and up[4:] == [None, None]
    assert down[:4] == [-10.0, -50.0, -100.0, -300.0] and down[4:] == [None, None]


def test_distinct_keys_keeps_one_null(loans):
    assert sorted(distinct_keys(loans, "id").collect(), key=lambda r: (r[0] is None, r[0])) == \
        [(1,), (2,), (3,), (None,)]


def test_log1p_columns_outside_domain_is_null(spark):
    df = spark.createDataFrame([(0.0,), (-1.0,), (-5.0,), (None,)], "amt double")
    assert [r["amt"] for r in log1p_columns(df, ["amt"]).collect()] == [0.0, None, None, None]


def test_grouped_summary_exact_median(loans):
    got = {r["id"]: tuple(r)[1:] for r in
           grouped_summary(loans, ["id"], [("days", "mean", "m"), ("days", "median", "med"),
                                           ("days", "count", "n"), ("days", "max", "mx")]).collect()}
    assert got[1] == (-200.0, -200.0, 2, -100.0)
    assert got[3] == (None, None, 0, None) and None not in got


def test_exact_quantiles_match_numpy_across_partitions(spark):
    import numpy as np
    from riskframe.operators.quantiles import exact_quantiles
    rng = np.random.default_rng(5)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 else f"g{i % 7}"
        a = float(rng.integers(0, 40)) if i % 11 else None   # ties and NULLs
        b = float(rng.normal()) if g != "g2" else None         # a group with no values
        rows.append((g, a, b))
    df = spark.createDataFrame(rows, "g string, a double, b double").repartition(13)
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {(r["g"], r["column_name"], r["p"]): r["value"]
           for r in exact_quantiles(df, ["a", "b"], probs, ["g"]).collect()}
    for g in {r[0] for r in rows}:
        for j, c in enumerate(["a", "b"]):
            vals = np.array([r[j + 1] for r in rows if r[0] == g and r[j + 1] is not None])
            for p in probs:
                if len(vals) == 0:
                    assert (g, c, p) not in got
                else:
                    assert got[(g, c, p)] == pytest.approx(np.percentile(vals, p * 100), rel=1e-12, abs=1e-12)


def test_running_totals_sort_the_rows_once(spark):
    rows = [(g, float(v), v % 7, v / 4) for g in ("a", "b") for v in range(40)] + [("c", None, 5, 0.5), ("c", 1.0, 2, 0.25)]
    df = spark.createDataFrame(rows, "g string, v double, n long, x double")
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(batch)
    spark.conf.set(batch, "3")
    try:
        got = running_totals(df, "g", "v", ["n", "x"])
        found = {(r.g, r.v): (r.n_before, r.x_before) for r in got.collect()}
    finally:
        spark.conf.set(batch, before)
    low = {row: float("-inf") if row[1] is None else row[1] for row in rows}
    assert found == {r[:2]: tuple(sum(o[k] for o in rows if o[0] == r[0] and low[o] < low[r]) for k in (2, 3)) for r in rows}
    # Only the offsets, a row per partition and group, go through a window.
    assert got._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 1
