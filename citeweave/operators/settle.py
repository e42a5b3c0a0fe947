"""Values that papers take from their neighbours, settled block by block.

Some figures of a network are fixpoints: every paper's value follows from those of its
neighbours, and repeating the rule only ever lowers values. The order doesn't matter then,
so a task settles a whole block of the network by itself before blocks exchange the values
at their borders. Blocks follow the network's clusters; a chain of thousands of papers
takes a few exchanges instead of one for every link.

Papers with very many neighbours are kept out of the blocks. Spark aggregates over their
neighbours once in every exchange, so no task holds all their links.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.operators.components import joined_by_shuffle, write_once
from citeweave.operators.network import Network, limited_clusters
from citeweave.session import fresh_path

BLOCK_NODES, HUB_LINKS = 20_000, 50_000
VALUES = "node long, value long, via long, changed boolean"

#: For each node of a block its neighbours with the number of links between the two.
Neighbours = dict[int, list[tuple[int, int]]]
#: Settles a block in place: neighbours, and known values of its nodes and their neighbours.
Rule = Callable[[Neighbours, dict[int, tuple[int, int | None]]], None]


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder, for loops that join their own results.

    A checkpoint keeps the size that its plan was estimated to have. Joins multiply these
    estimates, so in a loop they grow until planning runs out of memory. A table has its true size.
    """
    path = fresh_path(df.sparkSession, "settled")
    df.write.parquet(path)
    return joined_by_shuffle(df.sparkSession.read.schema(df.schema).parquet(path))


def _settled(rule: Rule) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def settle(links: pa.Table, known: pa.Table) -> pa.Table:
        neighbours: Neighbours = defaultdict(list)
        for u, v, n in zip(*(links.column(c).to_pylist() for c in ("u", "v", "n"))):
            neighbours[u].append((v, n))
        before = dict(zip(known.column("node").to_pylist(), zip(*(known.column(c).to_pylist() for c in ("value", "via")))))
        values = dict(before)
        rule(neighbours, values)
        rows = [(u, *values[u], values[u] != before.get(u)) for u in neighbours if u in values]
        columns = list(zip(*rows)) or [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=["node", "value", "via", "changed"])

    return settle


def _hubs(pairs: DataFrame, hub_links: int) -> DataFrame:
    # few, as each has more than hub_links pairs
    return F.broadcast(stored(pairs.groupBy("u").count().where(F.col("count") > hub_links).select("u")))


def node_blocks(network: Network, pairs: DataFrame, block_nodes: int = BLOCK_NODES, hub_links: int = HUB_LINKS) -> DataFrame:
    """``u, block``: nodes laid into blocks of about ``block_nodes`` such that linked nodes lie together."""
    links, hubs = pairs.where("u < v").select(F.col("u").alias("a"), F.col("v").alias("b")), _hubs(pairs, hub_links)
    if not hubs.isEmpty():  # a hub would draw its whole surroundings into one block
        links = links.join(hubs, F.col("a") == F.col("u"), "left_anti").join(hubs, F.col("b") == F.col("u"), "left_anti")
    blocks = -(-network.nodes.count() // block_nodes)
    clusters = limited_clusters(network.nodes, links, block_nodes)
    return stored(clusters.select(F.col("node").alias("u"), F.pmod(F.xxhash64("cluster"), F.lit(blocks)).alias("block")))


def settle_values(
    network: Network,
    pairs: DataFrame,
    start: DataFrame,
    rule: Rule,
    hub_rule: Callable[[DataFrame], DataFrame],
    block_nodes: int = BLOCK_NODES,
    hub_links: int = HUB_LINKS,
    blocks: DataFrame | None = None,
) -> DataFrame:
    """The fixpoint ``node, value, via`` that ``rule`` reaches from the values ``start``.

    ``pairs`` holds ``u, v, n``: ``v`` is a neighbour of ``u`` over ``n`` links. ``hub_rule``
    takes the neighbours' values of hubs, ``u, own, v, n, value``, and returns ``u, value, via``.
    ``blocks`` are those of ``node_blocks``, for callers that settle several values.
    """
    pairs = stored(pairs)
    hubs = _hubs(pairs, hub_links)
    has_hubs = not hubs.isEmpty()
    home = blocks if blocks is not None else node_blocks(network, pairs, block_nodes, hub_links)
    own = pairs.join(hubs, "u", "left_anti") if has_hubs else pairs
    laid = stored(own.join(home, "u").select("block", "u", "v", "n"))
    read_by = stored(laid.select("block", F.explode(F.array("u", "v")).alias("node")).distinct())

    values = stored(start.select("node", "value", "via", F.lit(True).alias("changed")))
    while True:
        # only blocks that read a changed value have anything to do
        active = F.broadcast(stored(read_by.join(values.where("changed"), "node").select("block").distinct()))
        known = read_by.join(active, "block", "left_semi").join(values, "node").select(F.col("block").alias("reader"), "node", "value", "via")
        around_nodes = laid.join(active, "block", "left_semi").select(F.col("block").alias("home"), "u", "v", "n")
        now = around_nodes.groupBy("home").cogroup(known.groupBy("reader")).applyInArrow(_settled(rule), VALUES)
        if has_hubs:
            around = pairs.join(hubs, "u").join(values.select(F.col("node").alias("v"), "value"), "v")
            held = values.select(F.col("node").alias("u"), F.col("value").alias("own"), F.col("via").alias("own_via"))
            held = F.broadcast(held.join(hubs, "u", "left_semi"))
            found = hub_rule(around.join(held.drop("own_via"), "u", "left")).join(held, "u", "left")
            lower = F.col("own").isNull() | (F.col("value") < F.col("own"))
            now = now.unionByName(found.where(lower).select(F.col("u").alias("node"), "value", "via", F.lit(True).alias("changed")))
        now = stored(now.where("changed"))
        if now.isEmpty():
            return values.select("node", "value", "via")
        kept = values.join(now, "node", "left_anti").withColumn("changed", F.lit(False))
        values = stored(kept.unionByName(now))


def _lowest_threshold(around: Iterable[tuple[int, int]], own: int) -> int:
    """The highest k up to ``own`` for which links to neighbours with values of at least k number k."""
    reached, best = 0, 0
    for value, n in sorted(around, reverse=True):
        reached += n
        best = max(best, min(value, reached))
    return min(best, own)


def _lower_cores(neighbours: Neighbours, values: dict[int, tuple[int, int | None]]) -> None:
    waiting = set(neighbours)
    while waiting:
        u = waiting.pop()
        own = values[u][0]
        now = _lowest_threshold(((values[v][0], n) for v, n in neighbours[u]), own)
        if now < own:
            values[u] = (now, None)
            waiting.update(v for v, _ in neighbours[u] if v in neighbours and values[v][0] > now)


def _hub_cores(around: DataFrame) -> DataFrame:
    levels = around.groupBy("u", "own", "value").agg(F.sum("n").alias("n"))
    downwards = Window.partitionBy("u").orderBy(F.desc("value"))
    reached = levels.withColumn("h", F.least("value", "own", F.sum("n").over(downwards)))
    return reached.groupBy("u").agg(F.max("h").alias("value")).withColumn("via", F.lit(None).cast("long"))


def core_numbers(network: Network, **sizes: int) -> DataFrame:
    """``node, core``: the highest k such that the node lies in a set whose members all have degree k in it.

    Every citation counts at both ends, repeats and self-citations included. A node's core is
    at most its degree, and at most the highest k for which k of its links lead to nodes with
    core k or more; lowering all estimates to that bound until none changes gives the cores.
    """
    ends = F.explode(F.array(F.struct(F.col("src").alias("u"), F.col("dst").alias("v")), F.struct(F.col("dst").alias("u"), F.col("src").alias("v"))))
    pairs = write_once(network.cites.select(ends.alias("e")).groupBy("e.u", "e.v").agg(F.count("*").alias("n")))
    degrees = pairs.groupBy(F.col("u").alias("node")).agg(F.sum("n").alias("value")).withColumn("via", F.lit(None).cast("long"))
    cores = settle_values(network, pairs, degrees, _lower_cores, _hub_cores, **sizes)
    return network.nodes.select("node").join(cores, "node", "left").select("node", F.coalesce("value", F.lit(0)).alias("core"))


def _shorten_paths(neighbours: Neighbours, values: dict[int, tuple[int, int | None]]) -> None:
    into = defaultdict(list)
    for u, around in neighbours.items():
        for v, _ in around:
            into[v].append(u)
    reached = [(value, v) for v, (value, _) in values.items()]
    heapify(reached)
    while reached:
        distance, v = heappop(reached)
        if distance == values[v][0]:
            for u in into[v]:
                if u not in values or values[u][0] > distance + 1:
                    values[u] = (distance + 1, v)
                    heappush(reached, (distance + 1, u))


def _hub_paths(around: DataFrame) -> DataFrame:
    nearest = F.min(F.struct("value", "v"))
    return around.groupBy("u").agg(nearest.alias("m")).select("u", (F.col("m.value") + 1).alias("value"), F.col("m.v").alias("via"))


def shortest_paths(network: Network, sources: DataFrame, **sizes: int) -> DataFrame:
    """``node, distance, next``: the fewest links to any of ``sources`` (``node``), and the next node on the way.

    Links have no direction. Sources have distance 0 and no next node; nodes that reach no
    source have no row.
    """
    links = network.links()
    pairs = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(links.select(F.col("b").alias("u"), F.col("a").alias("v")))
    start = sources.select("node").distinct().select("node", F.lit(0).cast("long").alias("value"), F.lit(None).cast("long").alias("via"))
    found = settle_values(network, pairs.withColumn("n", F.lit(1).cast("long")), start, _shorten_paths, _hub_paths, **sizes)
    return found.select("node", F.col("value").alias("distance"), F.col("via").alias("next"))
