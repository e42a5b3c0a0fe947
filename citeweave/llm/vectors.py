"""Shared steps of the vector operators: usable rows, samples, k-means and blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and one that is not zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    if not len(vectors):
        return np.empty((0, 0))
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def sample_rows(table: DataFrame, id_col: str, vector_col: str, rows: int, count: int) -> np.ndarray:
    """About ``rows`` unit vectors (twice that at most) of ``count``, chosen by a hash of their id."""
    share = min(1.0, rows / max(count, 1))
    chosen = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit(7)), F.lit(1_000_000)) < F.lit(share * 1_000_000)
    return unit_rows(table.where(chosen).select(vector_col).limit(2 * rows).toArrow().column(0))


def square_distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    found = (rows * rows).sum(1)[:, None] - 2 * rows @ centres.T + (centres * centres).sum(1)
    return np.maximum(found, 0)


def k_means(rows: np.ndarray, k: int, rounds: int = 10, seed: int = 0) -> np.ndarray:
    """Centres of at most ``k`` clusters; an empty cluster keeps its centre."""
    random = np.random.default_rng(seed)
    centres = rows[random.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = square_distances(rows, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def row_blocks(total: int, size: int) -> Iterator[slice]:
    for first in range(0, total, size):
        yield slice(first, min(first + size, total))
