"""Vector clusters against plain k-means over all distances."""

import hashlib

import numpy as np
import pytest

from riskframe.llm.vector_clusters import cluster_vectors, embedding_clusters

VECTORS = "vec_id long, embedding array<float>, label int"


def plain(rows, clusters, rounds, dimensions, seed=2):
    kept = [(i, [int(np.floor(256.0 * x)) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and np.isfinite(x) for x in v)]
    kept.sort(key=lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest())
    x = np.array([v for _, v in kept], dtype=np.int64)
    c = x[:clusters].copy()
    for k in range(rounds + 1):
        distance = ((x[:, None] - c) ** 2).sum(axis=2)
        near = distance.argmin(axis=1)
        if k < rounds:
            for j in set(near.tolist()):
                c[j] = x[near == j].sum(axis=0) // (near == j).sum()
    least = distance.min(axis=1)
    return {i: (int(near[n]), int(least[n]), int(least[near == near[n]].sum()), int(least.sum()),
                hashlib.sha256(",".join(map(str, c[near[n]].tolist())).encode()).hexdigest()) for n, (i, _) in enumerate(kept)}


def test_equal_to_plain_k_means(spark):
    rng = np.random.default_rng(5)
    near = rng.normal(size=(6, 8))
    rows = [(i, [float(np.float32(x)) for x in near[i % 6] + 0.2 * rng.normal(size=8)]) for i in range(700)]
    rows += [(1000 + i, rows[0][1]) for i in range(50)]          # one vector many times
    rows += [(2000, None), (2001, []), (2002, [1.0] * 7), (2003, [1.0] * 7 + [None]), (2004, [float("nan")] * 8),
             (2005, [float("inf")] + [0.0] * 7), (2006, [900.0] + [0.0] * 7), (2007, [0.0] * 8)]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], VECTORS).repartition(5)
    got = {r[0]: tuple(r)[1:] for r in cluster_vectors(df, clusters=9, rounds=4, dimensions=8).collect()}
    assert got == plain(rows, 9, 4, 8)


def test_few_vectors_and_none(spark):
    some = spark.createDataFrame([(None, [1.0, 2.0], 0), (4, [1.0, 2.0], 0), (4, [3.0, 2.0], 0)], VECTORS)
    got = cluster_vectors(some, clusters=5, dimensions=2)
    assert sorted((str(r.vec_id), r.distance) for r in got.collect()) == [("4", 0), ("4", 0), ("None", 0)]
    assert cluster_vectors(some.limit(0), dimensions=2).schema["distance"].dataType == got.schema["distance"].dataType
    assert cluster_vectors(some.limit(0), dimensions=2).count() == 0


@pytest.mark.parametrize("tables", ["sf_dir", "odd_dir"])
def test_embeddings(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    got = {r[0]: tuple(r)[1:] for r in embedding_clusters(spark, folder).collect()}
    assert got == plain(rows, 40, 5, 64)
