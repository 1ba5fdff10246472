import numpy as np
import pytest


def _planted(spark, n=400):
    # Made-up applicants with a planted signal: default is likelier when x0 is high.
    rng = np.random.default_rng(7)
    x = rng.normal(size=(n, 3))
    y = (x[:, 0] + 0.3 * rng.normal(size=n) > 0.8).astype(int)
    rows = [(i, int(y[i]), float(x[i, 0]), float(x[i, 1]), None if i % 9 == 0 else float(x[i, 2]))
            for i in range(n)]
    return spark.createDataFrame(rows, "k long, TARGET int, a double, b double, c double")


def test_smote_rows_are_on_neighbour_segments(spark):
    from riskframe.operators.smote import smote
    rng = np.random.default_rng(11)
    n_min, n_maj = 30, 75
    x = np.vstack([rng.normal(size=(n_min, 2)) * [1, 50], rng.normal(size=(n_maj, 2))])
    x[3] = x[4]  # a repeated point
    y = [1] * n_min + [0] * n_maj
    df = spark.createDataFrame([(i, y[i], float(x[i, 0]), float(x[i, 1])) for i in range(len(y))],
                               "k long, y int, f0 double, f1 double")
    out = smote(df, "y", ["f0", "f1"], "k", k=5, seed=12).toPandas()
    assert len(out) == n_maj - n_min and (out["y"] == 1).all()
    mino = x[:n_min]
    dist = np.sqrt(((mino[:, None] - mino[None]) ** 2).sum(-1))
    np.fill_diagonal(dist, np.inf)
    kth = np.sort(dist, axis=1)[:, 4]
    for s in out[["f0", "f1"]].to_numpy():
        found = False
        for i in range(n_min):
            for j in np.where(dist[i] <= kth[i] + 1e-12)[0]:
                d = mino[j] - mino[i]
                if np.allclose(d, 0):
                    found |= np.allclose(s, mino[i])
                    continue
                u = np.dot(s - mino[i], d) / np.dot(d, d)
                if -1e-9 <= u <= 1 + 1e-9 and np.allclose(mino[i] + u * d, s, atol=1e-9):
                    found = True
        assert found


def test_neighbours_of_copies_and_outliers(spark):
    from riskframe.operators.smote import nearest_neighbours
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(size=(300, 2)), [[0.5, 0.5]] * 9, [[2.0, 2.0]] * 3, [[1e5, -1e5]]])
    rows = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(x)], "rid long, x0 double, x1 double")
    got = {(r["x0"], r["x1"]): np.array(r["nbrs"]) for r in nearest_neighbours(rows, 2, 5).collect()}
    assert len(got) == 303
    dist = np.sqrt(((x[:, None] - x[None]) ** 2).sum(-1))
    np.fill_diagonal(dist, np.inf)
    for i, (a, b) in enumerate(x.tolist()):
        found = np.sqrt(((got[a, b] - x[i]) ** 2).sum(-1))
        assert np.allclose(found, np.sort(dist[i])[:5])
