"""The matrix as others get it, and the tables that credit teams read."""

import csv
import glob
import math

import numpy as np
import pytest

from oracle import assert_matches_sql
from riskframe.plans import bureau
from riskframe.plans.scorecards import scorecard_bins, value_bands


def test_value_bands(spark):
    rng = np.random.default_rng(3)
    values = [None if rng.random() < 0.1 else float(rng.integers(40)) for _ in range(300)]
    labels = [int(rng.random() < 0.2) for _ in values]
    df = spark.createDataFrame(list(zip(labels, values)), "y int, x double").repartition(4)
    got = {r.bin: r for r in value_bands(df, "y", ["x"]).collect()}
    known = [v for v in values if v is not None]
    band = [0 if v is None else math.ceil(10 * sum(k <= v for k in known) / len(known)) for v in values]
    assert set(got) == set(band)
    value = 0
    for b in set(band):
        mine = [(y, v) for y, v, k in zip(labels, values, band) if k == b]
        bad = sum(y for y, _ in mine)
        g, d = (len(mine) - bad + 0.5) / labels.count(0), (bad + 0.5) / labels.count(1)
        value += (g - d) * math.log(g / d)
        assert (got[b].n, got[b].defaults, got[b].woe) == (len(mine), bad, pytest.approx(math.log(g / d)))
        assert (got[b].lo, got[b].hi) == ((None, None) if not b else (min(v for _, v in mine), max(v for _, v in mine)))
    assert all(r.information_value == pytest.approx(value) for r in got.values())
    assert {r.woe for r in value_bands(df.where("y = 0"), "y", ["x"]).collect()} == {None}


def test_every_row_is_in_a_band_of_every_feature(spark, smallest_dir):
    sizes = scorecard_bins(spark, smallest_dir).groupBy("feature").sum("n").collect()
    assert len({r[1] for r in sizes}) == 1


def test_status_moves(spark, odd_dir):
    assert_matches_sql(bureau.loan_status_moves(spark, odd_dir), bureau.LOAN_STATUS_MOVES_SQL, odd_dir, ["from_status", "to_status"])
