"""Neighbours over hundreds of features, and the balanced training table."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from riskframe.operators.near_points import _search, near_points
from riskframe.plans import balancing as b


def points_of(spark, x):
    return spark.createDataFrame([(i, row) for i, row in enumerate(x.tolist())], "id long, v array<double>").repartition(4)


def distances(x):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    np.fill_diagonal(d, np.inf)
    return d


def test_one_leaf_is_exact(spark):
    x = np.random.default_rng(1).normal(size=(90, 7)) * 1e6
    x[40:60] = x[40]  # twenty equal rows
    want = np.sort(distances(x), axis=1)[:, :5]
    got = near_points(points_of(spark, x), len(x)).collect()
    assert len(got) == len(x)
    for r in got:
        assert [n.distance for n in r.near] == pytest.approx(want[r.id].tolist())
        assert r.id not in {n.other for n in r.near} and len({n.other for n in r.near}) == 5


def test_few_points(spark):
    x = np.array([[0.0, 0.0], [3.0, 4.0], [0.0, 1.0]])
    assert {r.id: [(n.other, n.distance) for n in r.near] for r in near_points(points_of(spark, x), 3).collect()}[0] == [(2, 1.0), (1, 5.0)]
    assert near_points(points_of(spark, x[:1]), 1).collect() == []


def test_balanced_table(spark, sf_dir):
    origins = sorted(b.balanced_training_matrix(spark, sf_dir).collect())
    rows = spark.read.parquet(b.balanced_matrix_path(spark, sf_dir) + "/rows").toPandas()
    real, made = rows[rows.SK_ID_CURR.notna()], rows[rows.SK_ID_CURR.isna()]
    assert (rows.TARGET == 1).sum() == (rows.TARGET == 0).sum() and len(made) == len(origins)
    assert [r.row_no for r in origins] == list(range(1, len(origins) + 1))
    bad = real[real.TARGET == 1].set_index("SK_ID_CURR").drop(columns="TARGET")
    x, place = bad.to_numpy(), {k: i for i, k in enumerate(bad.index)}
    d = distances(x)
    want = []
    for r in origins:
        i, j = place[r.base_id], place[r.neighbour_id]
        assert 0 <= r.u <= 1 and r.distance == pytest.approx(d[i, j]) and d[i, j] <= np.sort(d[i])[4] * (1 + 1e-9)
        want.append(x[i] + r.u * (x[j] - x[i]))
    got = made.drop(columns=["SK_ID_CURR", "TARGET"]).to_numpy()
    assert np.allclose(np.array(sorted(got.tolist())), np.array(sorted(np.array(want).tolist())))
    assert not rows.drop(columns="SK_ID_CURR").isna().any().any()
    assert sorted(b.balanced_training_matrix(spark, sf_dir).collect()) == origins


def test_nothing_to_balance(spark):
    one = points_of(spark, np.ones((1, 3)))
    assert b.draw_origins(one, 1, 10).collect() == [] and b.draw_origins(one, 5, 0).collect() == []


def test_a_leaf_needs_a_few_times_its_own_size():
    x = np.random.default_rng(2).normal(size=(8000, 60))
    ends = pa.array(np.arange(0, x.size + 1, 60, dtype=np.int32))
    leaf = pa.table({"id": pa.array(np.arange(8000)[::-1]), "v": pa.ListArray.from_arrays(ends, pa.array(x.reshape(-1)))})
    tracemalloc.start()
    found = _search(5)(leaf)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows == 40_000 and peak < 8 * x.nbytes
