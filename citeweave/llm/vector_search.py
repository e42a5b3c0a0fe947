"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a sample and every row descends to a leaf. A query keeps a
priority queue of branches and always follows the nearest one (best bin first), so it
reaches leaves in the order of their promise. How many leaves it visits is calibrated:
visits widen until sampled queries find the wanted share of their true neighbours.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from citeweave.llm.vectors import is_usable, k_means, row_blocks, sample_rows, square_distances, unit_rows
from citeweave.session import fresh_path


@dataclass
class Node:
    centres: np.ndarray | None = field(default=None, repr=False)
    children: list["Node"] = field(default_factory=list, repr=False)
    leaf: int = -1


@dataclass
class KMeansTree:
    """A tree over unit vectors; ``leaves`` counts its leaves, ``visits`` how many a query looks into."""

    root: Node
    leaves: int
    visits: int

    def homes(self, rows: np.ndarray) -> np.ndarray:
        found = np.zeros(len(rows), np.int64)
        todo = [(self.root, np.arange(len(rows)))]
        while todo:
            node, members = todo.pop()
            if node.centres is None:
                found[members] = node.leaf
                continue
            nearest = square_distances(rows[members], node.centres).argmin(axis=1)
            todo += [(child, members[nearest == i]) for i, child in enumerate(node.children) if (nearest == i).any()]
        return found

    def best_bins(self, row: np.ndarray) -> Iterator[int]:
        """Leaves for one query, the most promising first."""
        queue, order = [(0.0, 0, self.root)], 0
        while queue:
            _, _, node = heapq.heappop(queue)
            if node.centres is None:
                yield node.leaf
                continue
            for distance, child in zip(square_distances(row[None], node.centres)[0], node.children):
                order += 1
                heapq.heappush(queue, (float(distance), order, child))


def fit_tree(sample: np.ndarray, leaf_size: int, branches: int, neighbours: int, recall: float, trials: int = 300) -> KMeansTree:
    """Split the sample into leaves of about ``leaf_size`` rows, then widen visits until ``recall`` is met.

    The trial queries are sampled rows, whose true neighbours within the sample are found
    by comparing all. Neighbours in the full table are nearer and so easier to reach.
    """
    leaves = 0

    def grow(members: np.ndarray, depth: int) -> Node:
        nonlocal leaves
        if len(members) > leaf_size and depth < 32:
            k = min(branches, math.ceil(len(members) / leaf_size))
            centres = k_means(sample[members], k, seed=depth)
            nearest = square_distances(sample[members], centres).argmin(axis=1)
            sides = [members[nearest == i] for i in range(len(centres))]
            if max(map(len, sides)) < len(members):
                full = [i for i, side in enumerate(sides) if len(side)]
                return Node(centres[full], [grow(sides[i], depth + 1) for i in full])
        leaves += 1
        return Node(leaf=leaves - 1)

    tree = KMeansTree(grow(np.arange(len(sample)), 0), 0, 1)
    tree.leaves = leaves
    homes, needed = tree.homes(sample), []
    for i in range(min(trials, len(sample))):
        near = sample @ sample[i]
        near[i] = -2
        true = np.argsort(-near, kind="stable")[: min(neighbours, len(sample) - 1)]
        place = {leaf: at for at, leaf in enumerate(tree.best_bins(sample[i]))}
        needed += [place[leaf] + 1 for leaf in homes[true]]
    if needed:
        tree.visits = int(np.quantile(needed, recall, method="higher"))
    return tree


def _to_leaves(tree: KMeansTree) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                homes = tree.homes(unit_rows(batch.column("vector")))
                yield batch.append_column("leaf", pa.array(homes, pa.int32()))

    return place


def _to_bins(tree: KMeansTree) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch.num_rows, 500):
                rows = batch.slice(part.start, part.stop - part.start)
                bins = [
                    [leaf for leaf, _ in zip(tree.best_bins(unit), range(tree.visits))]
                    for unit in unit_rows(rows.column("vector"))
                ]
                yield rows.append_column("leaves", pa.array(bins, pa.list_(pa.int32())))

    return place


def _nearest(neighbours: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best neighbours of each query among the rows of one block of a leaf."""

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        asked, offered = queries.column("id").to_numpy(), rows.column("id").to_numpy()
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(asked) and len(offered):
            units, others = unit_rows(queries.column("vector")), unit_rows(rows.column("vector"))
            for part in row_blocks(len(asked), 500):
                rough = units[part] @ others.T
                rough[asked[part, None] == offered] = -2
                k = min(neighbours, len(offered))
                # rounding must not part ties: rows as good as the k-th are summed in one fixed order
                least = np.partition(rough, -k, axis=1)[:, -k] - 1e-9
                for i in range(len(rough)):
                    near = np.flatnonzero((rough[i] >= least[i]) & (rough[i] > -1.5))
                    exact = (others[near] * units[part.start + i]).sum(axis=1)
                    best = np.lexsort((offered[near], -exact))[:neighbours]
                    found.append((np.full(len(best), asked[part.start + i]), offered[near][best], exact[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[], [], []]
        kinds = (queries.schema.field("id").type, rows.schema.field("id").type, pa.float64())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["query_id", "id", "score"])

    return search


def nearest_neighbours(
    table: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    neighbours: int = 5,
    recall: float = 0.97,
    sample: int = 20_000,
    leaf_rows: int = 1000,
    branches: int = 8,
    block_rows: int = 4000,
) -> DataFrame:
    """The rows most like each row of ``table`` for which ``is_query`` holds, by cosine.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, its cosine in
    double precision; ties go to the smaller id. A query is no neighbour of itself and gets
    fewer rows only if there are fewer others. Vectors that are null, zero, hold null or
    non-finite components or have another length than most take no part. Ids are unique
    integers, not null. The tree is fitted on about ``sample`` rows and indexes all of them;
    leaves are searched in blocks of about ``block_rows`` rows.
    """
    spark = table.sparkSession
    id_type = table.schema[id_col].dataType.simpleString()
    vector_type = table.schema[vector_col].dataType.simpleString()
    usable = table.where(is_usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    result = f"query_id {id_type}, rank int, {id_col} {id_type}, score double"
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").head(1)
    if not lengths:
        return spark.createDataFrame([], result)
    usable = usable.where(F.size("vector") == lengths[0]["length"])
    drawn = sample_rows(usable, "id", "vector", sample, lengths[0]["count"])
    leaf_size = max(2, round(leaf_rows * len(drawn) / lengths[0]["count"]))
    tree = fit_tree(drawn, leaf_size, branches, neighbours, recall)

    path = fresh_path(spark, "vector-leaves")
    schema = f"id {id_type}, vector {vector_type}, leaf int"
    usable.select("id", "vector").mapInArrow(_to_leaves(tree), schema).write.parquet(path)
    rows = spark.read.schema(schema).parquet(path)
    blocks = rows.groupBy("leaf").agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    # one key for each block: rows dealt by leaf would leave all blocks of a leaf in one task
    task = F.struct("leaf", "block")
    queries = (
        usable.where("asks").select("id", "vector")
        .mapInArrow(_to_bins(tree), f"id {id_type}, vector {vector_type}, leaves array<int>")
        .select("id", "vector", F.explode("leaves").alias("leaf"))
        .join(blocks, "leaf")
        .select("id", "vector", "leaf", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
        .select("id", "vector", task.alias("task"))
    )
    offered = rows.join(blocks, "leaf").select(
        "id", "vector", "leaf", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block")
    ).select("id", "vector", task.alias("task"))
    found = (
        queries.groupBy("task").cogroup(offered.groupBy("task"))
        .applyInArrow(_nearest(neighbours), f"query_id {id_type}, id {id_type}, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", F.col("id").alias(id_col), "score"
    )
