"""Pearson correlations between all columns of a wide table, in one pass over its rows.

Each partition sums up its rows as moments of every column pair, cut into square tiles
of ``TILE`` by ``TILE`` pairs. Partial tiles are merged in two rounds, so neither the width of the
table nor the number of its partitions fills one task. Moments are kept around their own
means and merged as such, which needs no earlier pass for a common centre.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions import col
from riskframe.operators.aggregate import numeric_columns
from riskframe.operators.near_points import matrix_of

TILE = 32
# Groups of partial tiles that the first round makes for each tile.
FIRST_ROUND = 256


def tile_moments(x: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """For each tile ``(first column a, first column b)`` with a <= b, over the rows that hold
    both columns: their number, the summed product of deviations, and then for a and for b each
    the mean, the summed squared deviations, the smallest and the largest value."""
    k = x.shape[1]
    there = np.isfinite(x)
    centre = np.where(there, x, 0.0).sum(axis=0) / np.maximum(there.sum(axis=0), 1)
    off, known = np.where(there, x, centre) - centre, there.astype("float64")
    squares = off * off
    # Columns of one source miss in the same rows, so there are few patterns of missing values.
    patterns: dict[bytes, int] = {}
    pattern = np.array([patterns.setdefault(there[:, c].tobytes(), len(patterns)) for c in range(k)])
    low, high = np.where(there, x, np.inf), np.where(there, x, -np.inf)
    rows = [np.frombuffer(p, dtype=bool) for p in patterns]
    least = np.stack([low[r].min(axis=0, initial=np.inf) for r in rows], axis=1)
    most = np.stack([high[r].max(axis=0, initial=-np.inf) for r in rows], axis=1)
    for i in range(0, k, TILE):
        for j in range(i, k, TILE):
            a, b = slice(i, i + TILE), slice(j, j + TILE)
            n = known[:, a].T @ known[:, b]
            some = np.maximum(n, 1)
            sum_a, sum_b = off[:, a].T @ known[:, b], known[:, a].T @ off[:, b]
            yield i, j, np.stack([
                n, off[:, a].T @ off[:, b] - sum_a * sum_b / some,
                np.where(n > 0, centre[a, None] + sum_a / some, 0.0), squares[:, a].T @ known[:, b] - sum_a * sum_a / some,
                least[a][:, pattern[b]], most[a][:, pattern[b]],
                np.where(n > 0, centre[b] + sum_b / some, 0.0), known[:, a].T @ squares[:, b] - sum_b * sum_b / some,
                least[b][:, pattern[a]].T, most[b][:, pattern[a]].T])


def merged(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The moments of two sets of rows taken together."""
    n = p[0] + q[0]
    share = q[0] / np.maximum(n, 1)
    weight = p[0] * share
    gap_a, gap_b = q[2] - p[2], q[6] - p[6]
    return np.stack([
        n, p[1] + q[1] + gap_a * gap_b * weight,
        p[2] + gap_a * share, p[3] + q[3] + gap_a * gap_a * weight, np.minimum(p[4], q[4]), np.maximum(p[5], q[5]),
        p[6] + gap_b * share, p[7] + q[7] + gap_b * gap_b * weight, np.minimum(p[8], q[8]), np.maximum(p[9], q[9])])


def _partial_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tiles: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        if batch.num_rows:
            for i, j, found in tile_moments(matrix_of(batch.column("v"))):
                tiles[i, j] = merged(tiles[i, j], found) if (i, j) in tiles else found
    for (i, j), found in tiles.items():
        yield pa.record_batch({"i": pa.array([i], pa.int32()), "j": pa.array([j], pa.int32()),
                               "moments": pa.array([found.reshape(-1)], pa.list_(pa.float64()))})


def _whole(group: pa.Table, k: int) -> tuple[int, int, np.ndarray]:
    """The partial tiles of a group as one."""
    i, j = group["i"][0].as_py(), group["j"][0].as_py()
    parts = matrix_of(group["moments"]).reshape(group.num_rows, 10, min(TILE, k - i), min(TILE, k - j))
    total = parts[0]
    for part in parts[1:]:
        total = merged(total, part)
    return i, j, total


def _merge_some(k: int) -> Callable[[pa.Table], pa.Table]:
    def run(group: pa.Table) -> pa.Table:
        i, j, total = _whole(group, k)
        return pa.table({"i": pa.array([i], pa.int32()), "j": pa.array([j], pa.int32()),
                         "moments": pa.array([total.reshape(-1)], pa.list_(pa.float64()))})

    return run


def _correlate(k: int) -> Callable[[pa.Table], pa.Table]:
    """The correlations of a tile's pairs, in both orders."""

    def run(group: pa.Table) -> pa.Table:
        i, j, m = _whole(group, k)
        spread = np.sqrt(np.maximum(m[3], 0.0)) * np.sqrt(np.maximum(m[7], 0.0))
        defined = (m[0] >= 2) & (m[4] < m[5]) & (m[8] < m[9]) & (spread > 0)
        r = np.clip(np.divide(m[1], spread, out=np.full_like(spread, np.nan), where=defined), -1.0, 1.0).reshape(-1)
        a, b = (at.reshape(-1).astype("int32") for at in np.indices(m[0].shape))
        a, b = a + np.int32(i), b + np.int32(j)
        if i != j:
            a, b, r = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([r, r])
        return pa.table({"a": a, "b": b, "r": pa.array(r, from_pandas=True)})

    return run


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(a, b, r)`` for every ordered pair of ``columns``, by their positions and with the diagonal.

    Each r is taken over the rows that hold finite numbers in both columns. It is NULL with
    fewer than two such rows or when either column is constant over them. A table without
    rows has no pairs."""
    k = len(columns)
    rows = df.select(F.array(*[col(c).cast("double") for c in columns]).alias("v"))
    tile = "i int, j int, moments array<double>"
    parts = rows.mapInArrow(_partial_tiles, tile).withColumn("part", F.pmod(F.spark_partition_id(), F.lit(FIRST_ROUND)))
    fewer = parts.groupBy("i", "j", "part").applyInArrow(_merge_some(k), tile)
    return fewer.groupBy("i", "j").applyInArrow(_correlate(k), "a int, b int, r double")


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """:func:`correlations` with column names: ``(col_a, col_b, r)``."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    names = F.array(*[F.lit(c) for c in columns])
    return correlations(df, columns).select(names[F.col("a")].alias("col_a"), names[F.col("b")].alias("col_b"), "r")
