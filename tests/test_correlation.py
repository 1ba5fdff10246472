"""Correlations of wide tables against pandas."""

import numpy as np
import pandas as pd
import pytest

from riskframe.operators.correlation import correlation_matrix, correlations


@pytest.mark.parametrize("partitions", [1, 7])
def test_wide_table_with_gaps(spark, partitions):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 70)) @ rng.normal(size=(70, 70)) * 10.0 ** rng.integers(-3, 9, 70) + 1e6
    x[rng.random(300) < 0.4, 5:20] = np.nan  # columns of one source miss together
    x[rng.random(x.shape) < 0.1] = np.nan
    x[:, 30], x[:, 31], x[:, 32] = 7.1, np.nan, np.where(np.arange(300) < 1, 2.0, np.nan)
    names = [f"c{i}" for i in range(70)]
    table = pd.DataFrame(x, columns=names)
    want = table.corr(min_periods=2).to_numpy()
    want[30:33], want[:, 30:33] = np.nan, np.nan
    table.iloc[3, 40] = np.inf  # not a number to correlate, like a gap
    want[40], want[:, 40] = (table.replace(np.inf, np.nan).corr(min_periods=2)["c40"].to_numpy(),) * 2
    want[40, 30:33], want[30:33, 40] = np.nan, np.nan
    got = np.full((70, 70), 9.0)
    for r in correlations(spark.createDataFrame(table).repartition(partitions), names).collect():
        assert got[r.a, r.b] == 9.0
        got[r.a, r.b] = np.nan if r.r is None else r.r
    assert np.allclose(got, want, rtol=0, atol=1e-7, equal_nan=True)


def test_table_without_rows(spark):
    assert correlation_matrix(spark.createDataFrame([], "x double, y int")).collect() == []
