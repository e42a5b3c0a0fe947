"""Weakly connected components and the reports built on them.

Labels are the lowest signed vertex id of each component; an isolated vertex
labels itself. Components are found with alternating large-star and small-star
rounds (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC
2014): each round is a few aggregates and joins over the undirected edge set and
ends as a forest of stars centred on each component's minimum. Rounds grow as
O(log^2 n), so a chain of thousands of vertices needs tens of rounds, not
thousands. Each round's edges are checkpointed to cut the lineage. Rounds go on as
long as they change anything.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from citeweave.graph import Graph
from citeweave.operators.graph import HOT_DEGREE
from citeweave.operators.skew import DEFAULT_MAX_HOT_KEYS, hot_key_list, lookup_join
from citeweave.session import checkpoint_root

#: Rounds between two looks at whether the edges still change.
PROGRESS_ROUNDS = 50


def write_once(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder, for plans that read it several times."""
    checkpoint_root(df.sparkSession)
    return joined_by_shuffle(df.checkpoint(eager=True))


def joined_by_shuffle(df: DataFrame) -> DataFrame:
    """``df``, whose joins are to shuffle both sides unless the other side asks for a broadcast.

    A broadcast passes a table through the driver. Loops join tables with a row for every
    vertex again and again, and numbers are stored in so little space that Spark takes
    millions of rows for small.
    """
    return df.hint("merge")


def _undirected(edges: DataFrame) -> DataFrame:
    """Distinct undirected edges ``a < b``; direction, repeats and loops dropped."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(
            F.least("src", "dst").alias("a"),
            F.greatest("src", "dst").alias("b"),
        )
        .distinct()
    )


def _large_star(und: DataFrame, hubs: list) -> DataFrame:
    # Each vertex u links every larger neighbour to the minimum of u and its
    # neighbours. Ordinary vertices get that minimum from one windowed pass
    # (a single shuffle); hubs, whose neighbourhoods would make one window
    # group huge, get it from an aggregate joined map-side by broadcast.
    both = und.select(F.col("a").alias("u"), F.col("b").alias("w")).unionByName(
        und.select(F.col("b").alias("u"), F.col("a").alias("w"))
    )
    by_u = Window.partitionBy("u")
    cold = _split(both, "u", hubs, hot=False)
    out = (
        cold.withColumn("m", F.least(F.min("w").over(by_u), F.col("u")))
        .where(F.col("w") > F.col("u"))
        .select(F.col("m").alias("a"), F.col("w").alias("b"))
    )
    if hubs:
        hot = _split(both, "u", hubs, hot=True)
        mins = hot.groupBy("u").agg(F.least(F.min("w"), F.col("u")).alias("m"))
        linked = hot.where(F.col("w") > F.col("u")).join(F.broadcast(mins), "u")
        out = out.unionByName(linked.select(F.col("m").alias("a"), F.col("w").alias("b")))
    # Repeated pairs are left in: small-star's minimum ignores them and its
    # output is deduplicated.
    return out


def _small_star(und: DataFrame, hubs: list) -> DataFrame:
    # Each vertex b links itself and its smaller neighbours to the least of them.
    by_b = Window.partitionBy("b")
    cold = _split(und, "b", hubs, hot=False).withColumn("m", F.min("a").over(by_b))
    parts = [cold]
    if hubs:
        hot = _split(und, "b", hubs, hot=True)
        mins = hot.groupBy("b").agg(F.min("a").alias("m"))
        parts.append(hot.join(F.broadcast(mins), "b").select("a", "b", "m"))
    linked = parts[0].select("a", "b", "m")
    for p in parts[1:]:
        linked = linked.unionByName(p)
    pairs = F.explode(
        F.array(
            F.struct(F.col("m").alias("x"), F.col("a").alias("y")),
            F.struct(F.col("m").alias("x"), F.col("b").alias("y")),
        )
    )
    out = linked.select(pairs.alias("p")).select(F.col("p.x").alias("a"), F.col("p.y").alias("b"))
    return out.where(F.col("a") != F.col("b")).distinct()


def _split(df: DataFrame, key: str, hubs: list, hot: bool) -> DataFrame:
    if not hubs:
        return df
    is_hub = F.col(key).isin(list(hubs))
    return df.where(is_hub) if hot else df.where(~is_hub)


def _round_state(und: DataFrame, hub_degree: int, max_hubs: int) -> tuple[bool, list]:
    """One job per round: is ``und`` a star forest, and which vertices are hubs.

    A star forest has every edge join a centre to a leaf with one neighbour;
    each leaf's only neighbour is then smaller than it, so the centre is the
    component minimum and the edges give the labels directly. Hubs (at most
    ``max_hubs`` vertices of degree ``hub_degree`` or more) take the broadcast
    path of the next round's joins.
    """
    ends = und.select(
        F.col("a").alias("v"), F.lit(1).alias("is_a"), F.lit(0).alias("is_b")
    ).unionByName(und.select(F.col("b").alias("v"), F.lit(0).alias("is_a"), F.lit(1).alias("is_b")))
    per_vertex = ends.groupBy("v").agg(
        F.max("is_a").alias("has_a"), F.sum("is_b").alias("nb"), F.count(F.lit(1)).alias("deg")
    )
    bad = (F.col("nb") > 1) | ((F.col("nb") >= 1) & (F.col("has_a") == 1))
    hub = F.col("deg") >= hub_degree
    rows = (
        per_vertex.where(bad | hub)
        .select("v", "deg", bad.alias("bad"), hub.alias("hub"))
        .orderBy(F.col("hub").desc(), F.col("deg").desc(), F.col("v"))
        .limit(max_hubs + 1)
        .collect()
    )
    hubs = [r.v for r in rows if r.hub][:max_hubs]
    if any(r.bad for r in rows):
        return False, hubs
    if len(rows) > max_hubs:
        # Every returned row was a hub; look past them for a non-star vertex.
        return per_vertex.where(bad).isEmpty(), hubs
    return True, hubs


def star_edges(
    edges: DataFrame,
    hub_degree: int = HOT_DEGREE,
    max_hubs: int = DEFAULT_MAX_HOT_KEYS,
) -> DataFrame:
    """Converge ``edges`` to stars: ``a`` (component minimum) to each other member ``b``."""
    checkpoint_root(edges.sparkSession)
    und = _undirected(edges).checkpoint(eager=True)
    seen = None
    for number in count(1):
        done, hubs = _round_state(und, hub_degree, max_hubs)
        if done:
            return und
        und = _small_star(_large_star(und, hubs), hubs).checkpoint(eager=True)
        if number % PROGRESS_ROUNDS == 0:
            now = und.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
            if now == seen:
                raise RuntimeError(f"connected components stopped changing after {number} rounds without converging")
            seen = now


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    hub_degree: int = HOT_DEGREE,
) -> DataFrame:
    """Label each vertex (``vertices.id``, distinct) with its component.

    Edges are read as undirected; ends outside ``vertices`` still connect.
    Vertices with ``hub_degree`` or more neighbours in a round take the
    broadcast path. Output: ``id, component`` for every id of ``vertices``.
    """
    stars = star_edges(edges, hub_degree)
    labels = stars.select(F.col("b").alias("id"), F.col("a").alias("component")).unionByName(
        stars.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
    )
    return (
        vertices.select("id")
        .join(labels, "id", "left")
        .select("id", F.coalesce(F.col("component"), F.col("id")).alias("component"))
    )


def graph_components(graph: Graph, materialize: bool = False) -> DataFrame:
    """Component labels of every vertex of ``graph``.

    With ``materialize`` the labels are checkpointed, for callers that read
    them several times (sizes, members, reports) instead of rebuilding them.
    """
    labels = connected_components(graph.vertices, graph.edges)
    return write_once(labels) if materialize else labels


def component_sizes(labels: DataFrame) -> DataFrame:
    """Vertices per component, singletons included: ``component, size``."""
    return labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))


def top_components(sizes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest components, ties to the lower label: ``rank, component, size``."""
    top = sizes.orderBy(F.col("size").desc(), F.col("component")).limit(k)
    # At most k rows remain, so numbering them in one window is bounded.
    rank = F.row_number().over(Window.orderBy(F.col("size").desc(), F.col("component")))
    return top.select(rank.cast("int").alias("rank"), "component", "size")


def large_components(sizes: DataFrame, min_size: int = 1) -> DataFrame:
    """Components with ``size >= min_size`` (inclusive)."""
    return sizes.where(F.col("size") >= min_size)


def count_components(sizes: DataFrame, min_size: int = 1) -> DataFrame:
    """One row: ``n_components``, the number of components reaching ``min_size``."""
    return sizes.agg(F.count_if(F.col("size") >= min_size).cast("bigint").alias("n_components"))


def component_members(
    graph: Graph, labels: DataFrame, sizes: DataFrame, min_size: int = 1
) -> DataFrame:
    """Vertices with degree above 0 that lie in a component of ``min_size`` or more."""
    hot = _hot_components(sizes)
    kept = large_components(sizes, max(min_size, 2)).select("component")
    members = lookup_join(labels, kept, "component", "component", "left_semi", hot=hot).select("id", "component")
    if min_size > 1:
        return members
    # alone in its component, a vertex is linked only if it cites itself
    loops = graph.edges.where(F.col("src") == F.col("dst")).select(F.col("src").alias("id")).distinct()
    single = labels.join(sizes.where(F.col("size") == 1).select("component"), "component", "left_semi")
    return members.unionByName(single.join(loops, "id", "left_semi").select("id", "component"))


def _hot_components(sizes: DataFrame) -> list:
    return hot_key_list(sizes, "component", "size", HOT_DEGREE, DEFAULT_MAX_HOT_KEYS)


def component_paper_rows(members: DataFrame, paper_ids: DataFrame) -> DataFrame:
    """One row per (component, paper id) of the members: the flat, scalable form.

    ``members`` is ``id, component``; ``paper_ids`` is ``paper_id, vertex_id``;
    both hold one row per key, so the join has no hot key.
    """
    rows = paper_ids.join(members, paper_ids.vertex_id == members.id, "inner")
    return rows.select("component", "paper_id")


def component_papers(members: DataFrame, paper_ids: DataFrame) -> DataFrame:
    """Paper ids per component: the distinct ids hashing to its members, sorted.

    The giant component's list is one large array by nature; the groups file
    is written from ``component_paper_rows`` without building it.
    """
    return papers_by_component(component_paper_rows(members, paper_ids))


def papers_by_component(rows: DataFrame) -> DataFrame:
    """``component, papers``: the sorted distinct ``paper_id`` of each component.

    Repeats are dropped by a shuffle on both columns, spread over all tasks,
    before the lists are gathered; no task keeps a per-component hash set.
    """
    distinct_rows = rows.select("component", "paper_id").where(F.col("paper_id").isNotNull()).distinct()
    return distinct_rows.groupBy("component").agg(F.sort_array(F.collect_list("paper_id")).alias("papers"))


def labels_with_sizes(labels: DataFrame, sizes: DataFrame) -> DataFrame:
    """Attach each vertex's component size: ``id, component, size``."""
    return lookup_join(
        labels, sizes, "component", "component", "inner", hot=_hot_components(sizes)
    )
