"""Circles of citation: papers that lead to each other when citations are followed.

Most papers are in no circle. They go first: a paper stays only while it cites and is cited
by papers that stay. Each remaining paper then takes the lowest paper that leads to it, and
among papers with the same one, the lowest that it leads to. Where both are the same paper,
that paper's circle is complete. The others go on among those that agree in both. As papers
are numbered regardless of the citations, the undecided stretches shrink quickly.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Callable
from heapq import heapify, heappop, heappush

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.network import Network
from citeweave.operators.settle import BLOCK_NODES, HUB_LINKS, Neighbours, Rule, node_blocks, settle_values, stored

#: How a neighbour is linked, as bits of ``n``: it cites the paper, or the paper cites it.
CITING, CITED = 1, 2


def _drop_dead_ends(neighbours: Neighbours, values: dict[int, tuple[int, int | None]]) -> None:
    waiting = deque(neighbours)
    while waiting:
        u = waiting.popleft()
        if values[u][0]:
            sides = 0
            for v, n in neighbours[u]:
                sides |= n * values[v][0]
            if sides != CITING | CITED:
                values[u] = (0, None)
                waiting.extend(v for v, _ in neighbours[u] if v in neighbours)


def _hub_dead_ends(around: DataFrame) -> DataFrame:
    sides = F.bit_or(F.col("n") * F.col("value"))
    return around.groupBy("u").agg((sides == CITING | CITED).cast("long").alias("value")).withColumn("via", F.lit(None).cast("long"))


def _take_lowest(side: int) -> Rule:
    def settle(neighbours: Neighbours, values: dict[int, tuple[int, int | None]]) -> None:
        takers = defaultdict(list)
        for u, around in neighbours.items():
            for v, n in around:
                if n & side:
                    takers[v].append(u)
        lowest = [(value, v) for v, (value, _) in values.items()]
        heapify(lowest)
        while lowest:
            value, v = heappop(lowest)
            if value == values[v][0]:
                for u in takers[v]:
                    if values[u][0] > value:
                        values[u] = (value, None)
                        heappush(lowest, (value, u))

    return settle


def _hub_lowest(side: int) -> Callable[[DataFrame], DataFrame]:
    def lowest(around: DataFrame) -> DataFrame:
        taken = around.where(F.col("n").bitwiseAND(F.lit(side)) != 0)
        return taken.groupBy("u").agg(F.min("value").alias("value")).withColumn("via", F.lit(None).cast("long"))

    return lowest


def _agreeing(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Pairs whose two papers have the same value."""
    for end in ("u", "v"):
        pairs = pairs.join(values.select(F.col("node").alias(end), F.col("value").alias(f"{end}_value")), end)
    return pairs.where("u_value = v_value").select("u", "v", "n")


def citation_circles(network: Network, block_nodes: int = BLOCK_NODES, hub_links: int = HUB_LINKS) -> DataFrame:
    """``node, circle, size`` of every node that citations lead away from and back to over other nodes.

    ``circle`` is the lowest node of the circle and ``size`` its number of nodes. Self-citations
    alone make no circle.
    """
    cites = network.cites.where("src != dst").distinct()
    both = F.explode(
        F.array(
            F.struct(F.col("src").alias("u"), F.col("dst").alias("v"), F.lit(CITED).cast("long").alias("n")),
            F.struct(F.col("dst").alias("u"), F.col("src").alias("v"), F.lit(CITING).cast("long").alias("n")),
        )
    )
    pairs = stored(cites.select(both.alias("e")).groupBy("e.u", "e.v").agg(F.bit_or("e.n").alias("n")))
    blocks = node_blocks(network, pairs, block_nodes, hub_links)

    def settled(pairs: DataFrame, first: DataFrame, rule: Rule, hub_rule: Callable[[DataFrame], DataFrame]) -> DataFrame:
        start = pairs.select(F.col("u").alias("node")).distinct().select("node", first.alias("value"), F.lit(None).cast("long").alias("via"))
        return settle_values(network, pairs, start, rule, hub_rule, hub_links=hub_links, blocks=blocks)

    staying = settled(pairs, F.lit(1).cast("long"), _drop_dead_ends, _hub_dead_ends).where("value = 1")
    open_pairs = stored(_agreeing(pairs, staying))
    circles = network.nodes.select("node", F.col("node").alias("circle")).where(F.lit(False))
    while not open_pairs.isEmpty():
        source = settled(open_pairs, F.col("node"), _take_lowest(CITING), _hub_lowest(CITING))
        alike = stored(_agreeing(open_pairs, source))
        target = settled(alike, F.col("node"), _take_lowest(CITED), _hub_lowest(CITED))
        closed = F.col("value") == F.col("source")
        ends = stored(target.join(source.select("node", F.col("value").alias("source")), "node").withColumn("closed", closed))
        circles = circles.unionByName(ends.where("closed").select("node", F.col("value").alias("circle")))
        open_pairs = stored(_agreeing(alike, ends.where("NOT closed")))
    circles = stored(circles)
    sizes = circles.groupBy("circle").agg(F.count("*").alias("size")).where("size > 1")
    return circles.join(sizes, "circle").select("node", "circle", "size")
