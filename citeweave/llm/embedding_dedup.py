"""Near-duplicate embeddings by an inverted multi-index.

Each half of a vector has its own codebook, and a vector lives in the cell of the
product grid that its two nearest codewords name. To find its near duplicates, a
multi-sequence traversal visits cells in the order of their distance, the sum of one
distance for each half, until the target recall is reached; the vectors met there are
verified by their cosine. The distance at which to stop is calibrated by moving
sampled vectors exactly as far as the threshold allows and noting which cell they
end up in.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.llm.vectors import is_usable, k_means, row_blocks, sample_rows, square_distances, unit_rows
from citeweave.operators.components import star_edges
from citeweave.session import fresh_path


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks over the halves of unit vectors and the distance at which a search stops."""

    left: np.ndarray = field(repr=False)
    right: np.ndarray = field(repr=False)
    stop: float = 0.0

    @staticmethod
    def _borders(halves: np.ndarray, codebook: np.ndarray) -> np.ndarray:
        """Squared distances to the region of every codeword, across the border with the nearest one."""
        square = square_distances(halves, codebook)
        nearest = square.argmin(axis=1)
        apart = np.sqrt(square_distances(codebook, codebook))[nearest]
        gap = square - np.take_along_axis(square, nearest[:, None], axis=1)
        return np.where(apart > 0, gap / np.maximum(2 * apart, 1e-300), 0) ** 2

    def distances(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = rows.shape[1] // 2
        return self._borders(rows[:, :cut], self.left), self._borders(rows[:, cut:], self.right)

    def homes(self, rows: np.ndarray) -> np.ndarray:
        left, right = self.distances(rows)
        return left.argmin(axis=1) * len(self.right) + right.argmin(axis=1)

    def visits(self, left: np.ndarray, right: np.ndarray) -> Iterator[int]:
        """Cells for one vector, nearest first, until the stopping distance."""
        by_left, by_right = left.argsort(kind="stable"), right.argsort(kind="stable")
        queue, seen = [(left[by_left[0]] + right[by_right[0]], 0, 0)], {(0, 0)}
        while queue:
            distance, i, j = heapq.heappop(queue)
            if distance > self.stop:
                return
            yield int(by_left[i]) * len(self.right) + int(by_right[j])
            for step in ((i + 1, j), (i, j + 1)):
                if step[0] < len(by_left) and step[1] < len(by_right) and step not in seen:
                    seen.add(step)
                    heapq.heappush(queue, (left[by_left[step[0]]] + right[by_right[step[1]]], *step))


def fit_index(sample: np.ndarray, codewords: int, min_cosine: float, recall: float) -> MultiIndex:
    """Fit the codebooks, then stop where ``recall`` of vectors at the threshold are still met."""
    cut = sample.shape[1] // 2
    index = MultiIndex(k_means(sample[:, :cut], codewords, seed=1), k_means(sample[:, cut:], codewords, seed=2))
    random = np.random.default_rng(3)
    aside = random.standard_normal(sample.shape)
    aside -= (aside * sample).sum(1, keepdims=True) * sample
    aside /= np.maximum(np.sqrt((aside * aside).sum(1, keepdims=True)), 1e-300)
    moved = min_cosine * sample + (1 - min_cosine**2) ** 0.5 * aside
    left, right = index.distances(sample)
    homes = index.homes(moved)
    needed = left[np.arange(len(sample)), homes // len(index.right)] + right[np.arange(len(sample)), homes % len(index.right)]
    return MultiIndex(index.left, index.right, float(np.quantile(needed, recall, method="higher")))


def _place(index: MultiIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows at their home cell, and as visitors at those later cells that they must look into."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch.num_rows, 2000):
                rows = batch.slice(part.start, part.stop - part.start)
                left, right = index.distances(unit_rows(rows.column("vector")))
                take, cells, lives = [], [], []
                for i in range(rows.num_rows):
                    home = int(left[i].argmin()) * len(index.right) + int(right[i].argmin())
                    # of two cells, the vector of the lower one visits the higher one
                    met = [home, *(c for c in index.visits(left[i], right[i]) if c > home)]
                    take += [i] * len(met)
                    cells += met
                    lives += [c == home for c in met]
                placed = rows.take(pa.array(take, pa.int64()))
                yield placed.append_column("cell", pa.array(cells, pa.int32())).append_column("lives", pa.array(lives))

    return place


def _compare(min_cosine: float) -> Callable[[pa.Table], pa.Table]:
    def compare(table: pa.Table) -> pa.Table:
        ids, lives = table.column("id").to_pylist(), table.column("lives").to_numpy()
        units = unit_rows(table.column("vector"))
        blocks, low, high = table.column("block").to_numpy(), table["low"][0].as_py(), table["high"][0].as_py()
        number, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
        links = []
        for part in row_blocks(len(ids), 1000):
            near = units[part] @ units.T >= min_cosine
            near &= lives[part, None] | lives
            if low == high:
                near &= np.arange(len(ids)) > np.arange(part.start, part.stop)[:, None]
            else:
                near &= (blocks[part, None] == low) & (blocks == high)
            number[part] += near.sum(axis=1)
            number += near.sum(axis=0)
            for i in np.flatnonzero(near.any(axis=1)):
                for j in np.flatnonzero(near[i]):
                    if group[j] != group[part.start + i]:
                        links.append((part.start + i, j))
                        group[group == group[j]] = group[part.start + i]
        linked = np.flatnonzero(number)
        kind = table.schema.field("id").type
        return pa.table({
            "id": pa.array([ids[i] for i in linked] + [ids[i] for i, _ in links], kind),
            "other": pa.array([None] * len(linked) + [ids[j] for _, j in links], kind),
            "n": pa.array([*number[linked].tolist(), *[0] * len(links)], pa.int64()),
        })

    return compare


def find_near_duplicates(
    table: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = 0.98,
    recall: float = 0.999,
    sample: int = 20_000,
    cell_rows: int = 500,
    block_rows: int = 2000,
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``min_cosine``: one row per row of ``table``.

    Returns the id, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (whether that is its
    own id). Rows whose label is null, or whose vector is null, zero, holds a null or
    non-finite component or has another length than most, link with nothing. Ids must be
    unique; a null id links with nothing, has no component and is kept.

    The index is fitted on about ``sample`` vectors and holds all of them. Cells that get
    more than ``block_rows`` vectors are compared block by block in separate tasks.
    """
    spark = table.sparkSession
    id_type = table.schema[id_col].dataType.simpleString()
    vector_type = table.schema[vector_col].dataType.simpleString()
    label_type = table.schema[label_col].dataType.simpleString()
    usable = table.where(is_usable(F.col(vector_col)) & F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")
    )
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").head(1)
    ids = table.select(F.col(id_col).alias("id"))
    if not lengths:
        return ids.select(
            F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
            F.lit(True).alias("kept"),
        )
    usable = usable.where(F.size("vector") == lengths[0]["length"])
    codewords = max(1, round((lengths[0]["count"] / cell_rows) ** 0.5))
    index = fit_index(sample_rows(usable, "id", "vector", sample, lengths[0]["count"]), min(codewords, 256), min_cosine, recall)

    path = fresh_path(spark, "indexed-vectors")
    schema = f"id {id_type}, label {label_type}, vector {vector_type}, cell int, lives boolean"
    usable.mapInArrow(_place(index), schema).write.parquet(path)
    placed = spark.read.schema(schema).parquet(path)
    blocks = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    members = placed.join(blocks, ["label", "cell"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    paired = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "label", "vector", "cell", "lives", "block",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    # one key for each pair of blocks: rows dealt by cell would leave all blocks of a cell in one task
    task = F.struct("label", "cell", "low", "high")
    path = fresh_path(spark, "vector-links")
    schema = f"id {id_type}, other {id_type}, n long"
    paired.withColumn("task", task).groupBy("task").applyInArrow(_compare(min_cosine), schema).write.parquet(path)
    found = spark.read.schema(schema).parquet(path)

    numbers = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    stars = star_edges(found.where("other IS NOT NULL").select(F.col("id").alias("src"), F.col("other").alias("dst")))
    components = stars.select(F.col("b").alias("id"), F.col("a").alias("component_id"))
    return (
        ids.join(numbers, "id", "left").join(components, "id", "left")
        .select(
            F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )
