"""Nearest neighbours among rows with hundreds of features.

Grids narrow a search on few features only. Here random projection trees sort the rows
into leaves of about ``LEAF_ROWS``, so that rows close to each other mostly share one, and
each leaf is searched exactly in a task of its own. Neighbours that a cut separates in one
tree are found in another. Rows that fit one leaf need no tree, and their result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREES = 4
LEAF_ROWS = 20_000
# The trees' cuts are medians of about this many rows; each cut needs some of them.
SAMPLE_ROWS, ROWS_A_CUT = 50_000, 32
# Rows compared with their leaf at a time: few, as each is measured against all others.
BLOCK_ROWS = 64


def matrix_of(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long arrays as the rows of a matrix."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in chunks]).reshape(len(column), -1)


def _project(directions: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Where each row lies along every direction. Single precision makes equal rows equal here too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                places = (matrix_of(batch.column("v")) @ directions).astype(np.float32)
                ends = np.arange(0, places.size + 1, places.shape[1], dtype=np.int32)
                yield pa.record_batch({"id": batch.column("id"), "v": batch.column("v"),
                                       "places": pa.ListArray.from_arrays(pa.array(ends), pa.array(places.reshape(-1)))})

    return run


def _descend(places: np.ndarray, ids: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """The leaf of each row. Rows that lie on a cut are shared between both sides, so that
    a large group of equal rows doesn't fill one leaf."""
    node = np.zeros(len(places), dtype=np.int64)
    for level, cut in enumerate(cuts):
        at, coin = places[:, level], (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(63 - level)) & np.uint64(1)
        node = 2 * node + ((at > cut[node]) | ((at == cut[node]) & (coin == 1)))
    return node


def _grow(places: np.ndarray, ids: np.ndarray, depth: int) -> list[np.ndarray]:
    """The cuts of a tree, level by level: the median of the rows in each node."""
    cuts: list[np.ndarray] = []
    for level in range(depth):
        node = _descend(places, ids, cuts)
        inside = [np.sort(places[node == i, level]) for i in range(1 << level)]
        cuts.append(np.array([s[(len(s) - 1) // 2] if len(s) else 0 for s in inside], dtype=np.float32))
    return cuts


def _route(trees: list[list[np.ndarray]], depth: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each row with its leaf in every tree, leaves being numbered through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                places, ids = matrix_of(batch.column("places")), batch.column("id").to_numpy()
                leaves = np.stack([(t << depth) + _descend(places[:, t * depth:(t + 1) * depth], ids, cuts)
                                   for t, cuts in enumerate(trees)], axis=1)
                ends = np.arange(0, leaves.size + 1, len(trees), dtype=np.int32)
                yield pa.record_batch({"id": batch.column("id"), "v": batch.column("v"),
                                       "leaves": pa.ListArray.from_arrays(pa.array(ends), pa.array(leaves.reshape(-1)))})

    return run


def _search(k: int) -> Callable[[pa.Table], pa.Table]:
    """The ``k`` nearest others of each row of a leaf."""

    def run(leaf: pa.Table) -> pa.Table:
        ids = leaf["id"].to_numpy()
        order = np.argsort(ids)
        # One copy of the leaf in order of id, one centred.
        ids, x = ids[order], np.empty((len(ids), len(leaf["v"][0])))
        place, at = np.argsort(order), 0
        for chunk in leaf["v"].chunks:
            x[place[at:at + len(chunk)]] = matrix_of(chunk)
            at += len(chunk)
        n, found = len(ids), [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))]
        # Products of centred rows rank the others quickly; the best few are measured exactly.
        centred = x - x.mean(axis=0)
        norms = np.einsum("ij,ij->i", centred, centred)
        few, kept = min(4 * k, n - 1), min(k, n - 1)
        for lo in range(0, n if few else 0, BLOCK_ROWS):
            rows = np.arange(lo, min(lo + BLOCK_ROWS, n))
            rough = norms - 2 * (centred[rows] @ centred.T)
            rough[rows - lo, rows] = np.inf
            near = np.sort(np.argpartition(rough, few - 1, axis=1)[:, :few], axis=1)
            distance = np.sqrt(((x[rows, None] - x[near]) ** 2).sum(axis=2))
            best = np.argsort(distance, axis=1, kind="stable")[:, :kept]
            found.append((np.repeat(ids[rows], kept), ids[np.take_along_axis(near, best, axis=1)].reshape(-1),
                          np.take_along_axis(distance, best, axis=1).reshape(-1)))
        a, b, distance = (np.concatenate(part) for part in zip(*found))
        return pa.table({"id": a, "other": b, "distance": distance})

    return run


def near_points(points: DataFrame, n_points: int, k: int = 5, leaf_rows: int = LEAF_ROWS, trees: int = TREES,
                seed: int = 12) -> DataFrame:
    """The ``k`` nearest others of each of ``points`` (``id`` long and unique, ``v`` an array of
    doubles without nulls, equally long everywhere), by Euclidean distance: ``(id, near)``, ``near``
    being an array of ``(distance, other)`` in that order.

    Exact up to ``leaf_rows`` points (``n_points`` says how many there are); beyond, some
    neighbours are replaced by slightly farther ones. More trees or larger leaves find more of
    the true ones. With fewer than ``k`` others, ``near`` holds them all; a single point has no row.
    """
    depth = max(0, min(math.ceil(math.log2(max(n_points, 1) / leaf_rows)), int(math.log2(SAMPLE_ROWS / ROWS_A_CUT))))
    if depth:
        width = points.select(F.size("v")).first()[0]
        directions = np.random.default_rng(seed).standard_normal((width, trees * depth))
        placed = points.mapInArrow(_project(directions), "id long, v array<double>, places array<float>")
        # Which rows are sampled depends on their ids only, so a rerun grows the same trees.
        share = int(min(1.0, SAMPLE_ROWS / n_points) * (1 << 30))
        sample = placed.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share).select("id", "places").toArrow().sort_by("id")
        places, ids = matrix_of(sample["places"]), sample["id"].to_numpy()
        grown = [_grow(places[:, t * depth:(t + 1) * depth], ids, depth) for t in range(trees)]
        leaves = placed.mapInArrow(_route(grown, depth), "id long, v array<double>, leaves array<long>").select(
            "id", "v", F.explode("leaves").alias("leaf"))
    else:
        leaves = points.select("id", "v", F.lit(0).cast("long").alias("leaf"))
    found = leaves.groupBy("leaf").applyInArrow(_search(k), "id long, other long, distance double")
    once = found.groupBy("id", "other").agg(F.min("distance").alias("distance"))
    return once.groupBy("id").agg(F.slice(F.sort_array(F.collect_list(F.struct("distance", "other"))), 1, k).alias("near"))
