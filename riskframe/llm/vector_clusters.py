"""k-means clusters of vectors over a vector-approximation file.

Every component of a vector is noted as the cell of a grid that it falls in, in
``CELL_BITS`` bits. Cells are a fifth of the size of the vectors and are read in every
round. Lookup tables turn them into an interval of distances to every centroid; a vector
itself is read only where intervals overlap or where it changes its cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.files import new_file, open_store
from riskframe.llm.shared import corpus_table, saved
from riskframe.session import work_path

CELL_BITS = 6
# Vectors of one row of the approximation table.
BLOCK = 4096
# Scaled components are cut off here, so that squared distances of 64 components fit in 64 bits.
LARGEST = 1 << 27
# Reading on over so many unneeded vectors is cheaper than another request.
GAP = 256
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


@dataclass(frozen=True)
class Grid:
    """Cell ``i`` holds the whole numbers from ``edges[i]`` to ``edges[i + 1] - 1``."""
    edges: np.ndarray

    @staticmethod
    def over(low: int, usual_low: int, usual_high: int, high: int) -> Grid:
        """Equal cells over the usual values; the outer two reach to the extremes."""
        inner = np.linspace(usual_low, usual_high + 1, (1 << CELL_BITS) - 1).astype(np.int64)
        return Grid(np.unique(np.concatenate([[low], inner, [high + 1]])))

    def pack(self, x: np.ndarray) -> np.ndarray:
        """The cells of each vector as a row of bytes."""
        cells = np.searchsorted(self.edges, x, side="right") - 1
        bits = (cells[:, :, None] >> np.arange(CELL_BITS)) & 1
        return np.packbits(bits.astype(np.uint8).reshape(len(x), -1), axis=1)

    def unpack(self, packed: np.ndarray, dimensions: int) -> np.ndarray:
        bits = np.unpackbits(packed, axis=1, count=dimensions * CELL_BITS).reshape(len(packed), dimensions, CELL_BITS)
        return bits @ (1 << np.arange(CELL_BITS))

    def nearest(self, cells: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """For every vector, which centroids can be the nearest one.

        The squared length of the vector is part of every distance, so it is left out. What
        remains changes evenly along a cell: its value in the middle, and how far it
        can be from that, are looked up per cell and summed over the components."""
        c = centroids.astype(np.float64)
        middle, half = (self.edges[:-1] + self.edges[1:] - 1) / 2, (self.edges[1:] - 1 - self.edges[:-1]) / 2
        square, size = (c * c).sum(axis=1), np.abs(c)
        value = square - 2 * middle[cells] @ c.T
        rounding = 1e-12 * (square + 2 * np.abs(self.edges).max() * size.sum(axis=1))
        reach = 2 * half[cells] @ size.T + rounding
        return value - reach <= (value + reach).min(axis=1, keepdims=True)


def assign(x: np.ndarray, centroids: np.ndarray, possible: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of each vector's possible centroids (of equal ones the first) and its
    squared distance."""
    cluster = np.zeros(len(x), dtype=np.int64)
    least = np.full(len(x), np.iinfo(np.int64).max)
    for k, c in enumerate(centroids):
        rows = np.flatnonzero(possible[:, k])
        distance = ((x[rows] - c) ** 2).sum(axis=1)
        closer = distance < least[rows]
        cluster[rows[closer]], least[rows[closer]] = k, distance[closer]
    return cluster, least


def _write(folder: str, grid: Grid, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Write a partition's vectors as 32-bit numbers; returns a row per block with ids and cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, at = f"{folder}/vectors-{uuid4().hex}.bin", 0
        with new_file(path) as out:
            for batch in batches:
                for first in range(0, batch.num_rows, BLOCK):
                    block = batch.slice(first, BLOCK)
                    values = block.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                    x = np.clip(np.floor(scale * values), -LARGEST, LARGEST).astype(np.int64).reshape(block.num_rows, -1)
                    yield pa.record_batch({
                        "path": pa.array([path]), "at": pa.array([at], pa.int64()),
                        "ids": pa.array([block.column("id")], pa.list_(pa.int64())),
                        "cells": pa.array([grid.pack(x).tobytes()], pa.binary())})
                    at += out.write(x.astype("<i4").tobytes())

    return run


def _blocks(batches: Iterator[pa.RecordBatch], grid: Grid, dimensions: int
            ) -> Iterator[tuple[pa.Array, np.ndarray, Callable[[np.ndarray], np.ndarray]]]:
    """Ids and cells of each block, and a function that reads the vectors at ascending positions."""
    path, file = None, None
    for batch in batches:
        for i in range(batch.num_rows):
            ids = batch.column("ids")[i].values
            packed = np.frombuffer(batch.column("cells")[i].as_py(), dtype=np.uint8).reshape(len(ids), -1)
            if path != batch.column("path")[i].as_py():
                path = batch.column("path")[i].as_py()
                store, inner = open_store(path)
                file = store.open_input_file(inner)

            def read(rows: np.ndarray, at=batch.column("at")[i].as_py(), file=file) -> np.ndarray:
                found = [np.zeros((0, dimensions), dtype=np.int64)]
                for run in np.split(rows, np.flatnonzero(np.diff(rows) > GAP) + 1) if len(rows) else []:
                    file.seek(at + 4 * dimensions * int(run[0]))
                    data = np.frombuffer(file.read(4 * dimensions * int(run[-1] - run[0] + 1)), dtype="<i4")
                    found.append(data.reshape(-1, dimensions)[run - run[0]].astype(np.int64))
                return np.concatenate(found)

            yield ids, grid.unpack(packed, dimensions), read


def _changes(grid: Grid, before: np.ndarray | None, now: np.ndarray
             ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """What a partition adds to each cluster's sums when its centroids move: a row per
    cluster and component; the place after the last component counts vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, dimensions = now.shape
        totals = np.zeros((k, dimensions + 1), dtype=np.int64)
        for _, cells, read in _blocks(batches, grid, dimensions):
            new = grid.nearest(cells, now)
            if before is None:
                rows = np.arange(len(cells))
            else:
                old = grid.nearest(cells, before)
                stays = (old.sum(axis=1) == 1) & (new.sum(axis=1) == 1) & (old.argmax(axis=1) == new.argmax(axis=1))
                rows = np.flatnonzero(~stays)
            x = read(rows)
            counted = np.column_stack([x, np.ones(len(x), dtype=np.int64)])
            to = assign(x, now, new[rows])[0]
            if before is None:
                np.add.at(totals, to, counted)
            else:
                came = assign(x, before, old[rows])[0]
                moved = came != to
                np.add.at(totals, to[moved], counted[moved])
                np.subtract.at(totals, came[moved], counted[moved])
        cluster, place = np.nonzero(totals)
        yield pa.record_batch({"cluster": pa.array(cluster, pa.int64()), "place": pa.array(place, pa.int64()),
                               "total": pa.array(totals[cluster, place], pa.int64())})

    return run


def _final(grid: Grid, centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, cells, read in _blocks(batches, grid, centroids.shape[1]):
            cluster, distance = assign(read(np.arange(len(cells))), centroids, grid.nearest(cells, centroids))
            yield pa.record_batch({"vec_id": ids, "cluster": pa.array(cluster, pa.int32()), "distance": pa.array(distance)})

    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256,
                    seed: int = 2, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """k-means in whole numbers: per vector its cluster, squared distance, the distances
    summed over the cluster and over all, and the SHA-256 of the cluster's centroid.

    A component x counts as ``floor(scale * x)``. Vectors that are null, have a null or
    non-finite component or not exactly ``dimensions`` of them are left out. The centroids
    start as the vectors with the smallest SHA-256 of ``<seed>:<id>``. Each round assigns
    every vector to the nearest centroid (of equal ones the first) and moves every centroid
    to the mean of its vectors, rounded down; one without vectors stays.

    Results do not depend on the grid or on how the rows are spread. Rows that repeat an id
    or a vector are clustered like others; those without an id start no cluster unless there
    are too few others. Fewer vectors than ``clusters`` start as many. Components
    beyond ``LARGEST`` after scaling count as that. Other columns are not read.

    A round gathers one number per cluster and component. Sums are carried on from round to
    round, by the vectors that moved.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(
        (F.size("vector") == dimensions) & finite)
    one = F.get("vector", F.pmod(F.xxhash64("id", "vector"), F.lit(dimensions)).cast("int"))
    seen = kept.agg(F.min(F.array_min("vector")), F.percentile_approx(one, [0.001, 0.999], 10_000), F.max(F.array_max("vector"))).collect()[0]
    if seen[0] is None:
        return spark.createDataFrame([], RESULT)
    grid = Grid.over(*(int(max(-LARGEST, min(LARGEST, scale * v // 1))) for v in (seen[0], *seen[1], seen[2])))
    first = kept.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last(), "vector").limit(clusters)
    start = np.array([r["vector"] for r in first.collect()], dtype=np.float64)
    centroids = np.clip(np.floor(scale * start), -LARGEST, LARGEST).astype(np.int64)

    folder = work_path(spark, "corpus", f"vectors-{uuid4().hex}")
    cells = saved(kept.mapInArrow(_write(folder, grid, scale), "path string, at long, ids array<long>, cells binary"), "cells")
    before, totals = None, np.zeros((len(centroids), dimensions + 1), dtype=object)
    for _ in range(rounds):
        changes = cells.mapInArrow(_changes(grid, before, centroids), "cluster long, place long, total long")
        for r in changes.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
            totals[r["cluster"], r["place"]] += int(r["total"])
        before = centroids
        centroids = np.array([t[:-1] // t[-1] if t[-1] else c for t, c in zip(totals, before)], dtype=np.int64)
    found = saved(cells.mapInArrow(_final(grid, centroids), "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["d"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    facts = spark.createDataFrame([(k, d, sum(inertia.values()), digest[k]) for k, d in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(
        F.col("vec_id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``embeddings`` in 40 clusters."""
    return cluster_vectors(corpus_table(spark, tables_dir, "embeddings"))
