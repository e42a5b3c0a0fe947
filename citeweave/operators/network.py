"""The citation network on exact paper ids, and its split into clusters of limited size.

Papers are numbered in the byte order of their ids, so the lowest number of a group belongs
to its lowest id, no two papers share a number, and long iterations handle numbers only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.operators.components import star_edges, write_once
from citeweave.operators.skew import lookup_join

#: Links of a component that one task may hold.
TASK_LINKS = 1_000_000


@dataclass(frozen=True)
class Network:
    """``nodes``: ``node, paper_id``; ``cites``: ``src, dst``, one row per citation, repeats included."""

    nodes: DataFrame
    cites: DataFrame

    def links(self) -> DataFrame:
        """Distinct pairs ``a < b`` of papers of which either cites the other."""
        ends = self.cites.where("src != dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        return write_once(ends.distinct())

    def named(self, table: DataFrame, node: str = "node", name: str = "paper_id") -> DataFrame:
        """``table`` with the paper id of its column ``node`` in place of the number; nulls stay null."""
        ids = self.nodes.select(F.col("node").alias("named_node"), F.col("paper_id").alias("named_id"))
        joined = table.join(ids, F.col(node) == F.col("named_node"), "left")
        return joined.select(*[F.col("named_id").alias(name) if c == node else c for c in table.columns])


def paper_network(papers: DataFrame) -> Network:
    """All distinct non-null paper ids, and every reference that equals one of them."""
    rows = papers.where(F.col("id").isNotNull())
    ids = rows.select(F.col("id").alias("paper_id")).distinct().orderBy("paper_id")
    nodes = write_once(ids.select(F.monotonically_increasing_id().alias("node"), "paper_id"))
    refs = rows.select("id", F.explode("references").alias("ref")).where(F.col("ref").isNotNull())
    cited = lookup_join(refs, nodes.select(F.col("node").alias("dst"), "paper_id"), "ref", "paper_id")
    cites = cited.join(nodes.select(F.col("node").alias("src"), F.col("paper_id").alias("id")), "id")
    return Network(nodes, write_once(cites.select("src", "dst")))


def component_labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node, component``: the lowest node that links ``a, b`` reach, for every node."""
    stars = star_edges(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    members = stars.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return nodes.select("node").join(members, "node", "left").withColumn("component", F.coalesce("component", "node"))


def limited_clusters(nodes: DataFrame, links: DataFrame, max_size: int = 100, task_links: int = TASK_LINKS) -> DataFrame:
    """Split the network into connected clusters: ``node, component, cluster, size``.

    A cluster holds at most ``max_size`` nodes, and no two linked clusters would fit into
    one. Components that fit are clusters as they are. Larger ones with up to ``task_links``
    links are split in a task each: clusters at the ends of a link join if they fit, link by
    link. Since clusters only grow, a link that was once too large stays so.

    In components with more links, clusters first join in rounds: half of them, drawn anew
    each round, ask a linked cluster of the other half to take them in, and each of those takes
    as many as fit, the smallest first. This goes on until few enough links are left.
    """
    labels = write_once(component_labels(nodes, links))
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    large = write_once(labels.join(sizes.where(F.col("size") > max_size), "component", "left_semi"))
    # both ends of a link lie in one component
    inside = links.join(large, F.col("a") == F.col("node")).select("component", "a", "b")
    state = large.select(F.col("node").alias("cluster"), F.lit(1).cast("long").alias("size"))
    open_links, joins, number = write_once(_fitting(inside, state, max_size)), [], 0
    while not open_links.groupBy("component").count().where(F.col("count") > task_links).isEmpty():
        number += 1
        joined = write_once(_joining(open_links, max_size, number))
        joins.append(joined)
        into = joined.select(F.col("guest").alias("cluster"), "host")
        state = write_once(
            state.join(into, "cluster", "left").groupBy(F.coalesce("host", "cluster").alias("cluster")).agg(F.sum("size").alias("size"))
        )
        open_links = write_once(_fitting(_moved(open_links, into), state, max_size))
    joined = open_links.groupBy("component").applyInArrow(_join_all(max_size), "guest long, host long")
    for more in joins:
        joined = joined.unionByName(more)
    found = component_labels(large, write_once(joined).toDF("a", "b")).withColumnRenamed("component", "cluster")
    whole = labels.join(large, "node", "left_anti").select("node", "component", F.col("component").alias("cluster"))
    clusters = write_once(whole.unionByName(large.join(found, "node").select("node", "component", "cluster")))
    return clusters.join(clusters.groupBy("cluster").agg(F.count("*").alias("size")), "cluster").select(
        "node", "component", "cluster", "size"
    )


def _join_all(max_size: int) -> Callable[[pa.Table], pa.Table]:
    def join(links: pa.Table) -> pa.Table:
        host, size, joined = {}, {}, []

        def cluster(node: int) -> int:
            while node in host:
                host[node] = node = host.get(host[node], host[node])
            return node

        for a, b, a_size, b_size in zip(*(links.column(c).to_pylist() for c in ("a", "b", "a_size", "b_size"))):
            size.setdefault(a, a_size)
            size.setdefault(b, b_size)
            a, b = cluster(a), cluster(b)
            if a != b and size[a] + size[b] <= max_size:
                host[b] = a
                size[a] += size[b]
                joined.append((b, a))
        guests, hosts = zip(*joined) if joined else ([], [])
        return pa.table({"guest": pa.array(guests, pa.int64()), "host": pa.array(hosts, pa.int64())})

    return join


def _fitting(links: DataFrame, state: DataFrame, max_size: int) -> DataFrame:
    """Links ``a, b`` whose clusters fit together, with their sizes."""
    for end in ("a", "b"):
        links = links.join(state.select(F.col("cluster").alias(end), F.col("size").alias(f"{end}_size")), end)
    return links.where(F.col("a_size") + F.col("b_size") <= max_size)


def _joining(links: DataFrame, max_size: int, number: int) -> DataFrame:
    """``guest, host`` pairs of one round: hosts take in guests until they are full."""
    asks = lambda end: F.xxhash64(end, F.lit(number)) % 2 == 0
    sized = links.where(asks("a") != asks("b"))
    side = lambda guest, host: F.struct(
        F.col(guest).alias("guest"), F.col(f"{guest}_size").alias("guest_size"),
        F.col(host).alias("host"), F.col(f"{host}_size").alias("host_size"),
    )
    pairs = sized.select(F.when(asks("a"), side("a", "b")).otherwise(side("b", "a")).alias("p")).select("p.*")
    choice = F.min(F.struct(F.xxhash64("host", "guest", F.lit(number)).alias("draw"), "host", "guest_size", "host_size"))
    chosen = pairs.groupBy("guest").agg(choice.alias("c")).select("guest", "c.*")
    in_turn = Window.partitionBy("host").orderBy("guest_size", "guest")
    # a host has room for fewer than max_size guests, so the others need no running sum
    near = chosen.withColumn("turn", F.row_number().over(in_turn)).where(F.col("turn") < max_size)
    room = F.col("host_size") + F.sum("guest_size").over(in_turn.rowsBetween(Window.unboundedPreceding, 0))
    return near.withColumn("total", room).where(F.col("total") <= max_size).select("guest", "host")


def _moved(links: DataFrame, into: DataFrame) -> DataFrame:
    """Links between clusters after guests have moved in with their hosts."""
    for end in ("a", "b"):
        moved = into.select(F.col("cluster").alias("from"), F.col("host").alias("to"))
        links = links.join(moved, F.col(end) == F.col("from"), "left").select(
            *[F.coalesce("to", c).alias(c) if c == end else c for c in ("component", "a", "b")]
        )
    return links.where("a != b").select("component", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
