"""Building the citation graph from paper rows.

Papers are vertices keyed by the 32-bit hash of their id; references are
directed edges from the citing to the cited paper. Two edge sets exist:

* the *open* edges (``all_edges``): one per non-null reference, whether or not
  the cited paper is in the dump;
* the *closed* edges (``citation_edges``): only references whose string equals
  some paper id of the dump, matched before hashing.

Repeated rows, repeated references and self-citations all give their own edge:
the graph is a multigraph.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.functions.ids import JAVA32, vertex_key
from citeweave.graph import Graph
from citeweave.operators.skew import (
    DEFAULT_MAX_HOT_KEYS,
    hot_key_list,
    lookup_join,
    sampled_hot_key_list,
)

CITES = "cites"
# A vertex is handled as hot in edge joins from this many edge ends on.
HOT_DEGREE = 20000

VERTEX_COLUMNS = ["id", "paper_id", "title", "year"]


def _attrs_key(*extra: Column) -> Column:
    # Lowest paper id first; among its rows, a present title and year win, then
    # the lowest of them, so every vertex's attributes come from one row.
    return F.struct(
        F.col("id").alias("paper_id"),
        F.col("title").isNull().alias("no_title"),
        F.col("title").alias("title"),
        F.col("year").isNull().alias("no_year"),
        F.col("year").alias("year"),
        *extra,
    )


def paper_vertices(papers: DataFrame, id_scheme: str = JAVA32) -> DataFrame:
    """One vertex row per paper row with a non-null id; repeats stay."""
    return papers.where(F.col("id").isNotNull()).select(
        vertex_key("id", id_scheme).alias("id"),
        F.col("id").alias("paper_id"),
        "title",
        "year",
    )


def paper_ids(papers: DataFrame, id_scheme: str = JAVA32) -> DataFrame:
    """One row per distinct non-null paper id: ``paper_id, vertex_id``."""
    return (
        papers.where(F.col("id").isNotNull())
        .select(F.col("id").alias("paper_id"))
        .distinct()
        .withColumn("vertex_id", vertex_key("paper_id", id_scheme))
    )


def vertex_attributes(papers: DataFrame, columns: dict, id_scheme: str = JAVA32) -> DataFrame:
    """Like ``vertex_table`` with more attributes taken from the same chosen row.

    ``columns`` maps output names to column expressions of ``papers``; they
    only break ties between rows the vertex rule already ranks equal.
    """
    k = _attrs_key(*[expr.alias(name) for name, expr in columns.items()])
    return (
        papers.where(F.col("id").isNotNull())
        .select(vertex_key("id", id_scheme).alias("id"), k.alias("k"))
        .groupBy("id")
        .agg(F.min("k").alias("k"))
        .select("id", "k.paper_id", "k.title", "k.year", *[f"k.{n}" for n in columns])
    )


def vertex_table(papers: DataFrame, id_scheme: str = JAVA32) -> DataFrame:
    """One row per vertex of the dump: ``id, paper_id, title, year``.

    When several rows or colliding paper ids share a vertex, ``paper_id`` is the
    lowest id (byte order) and title and year come from one row of that id.
    The min aggregate combines map-side, so repeated ids never gather in one task.
    """
    return (
        papers.where(F.col("id").isNotNull())
        .select(vertex_key("id", id_scheme).alias("id"), _attrs_key().alias("k"))
        .groupBy("id")
        .agg(F.min("k").alias("k"))
        .select("id", "k.paper_id", "k.title", "k.year")
    )


def cited_references(papers: DataFrame, id_scheme: str = JAVA32) -> DataFrame:
    """One row per non-null reference of a row with non-null id: ``src, ref``."""
    return (
        papers.where(F.col("id").isNotNull() & F.col("references").isNotNull())
        .select(vertex_key("id", id_scheme).alias("src"), "references")  # one hash per paper, not per reference
        .select("src", F.explode("references").alias("ref"))
        .where(F.col("ref").isNotNull())
    )


def all_edges(papers: DataFrame, id_scheme: str = JAVA32) -> DataFrame:
    """Open edges: one ``cites`` edge per reference, absent papers included."""
    return cited_references(papers, id_scheme).select(
        "src", vertex_key("ref", id_scheme).alias("dst"), F.lit(CITES).alias("relationship")
    )


def citation_edges(papers: DataFrame, hot: list | None = None, id_scheme: str = JAVA32) -> DataFrame:
    """Closed edges: references equal to some paper id of the dump.

    Matching is on the exact string before hashing, so a reference whose hash
    collides with a present paper's is still dropped. The cited side of the join
    is skewed (one paper can be cited by a tenth of all rows), so it runs as a
    ``lookup_join`` that broadcasts only the hottest cited ids.
    """
    refs = cited_references(papers, id_scheme)
    ids = paper_ids(papers, id_scheme)
    joined = lookup_join(refs, ids, "ref", "paper_id", "inner", hot=hot)
    return joined.select(
        "src", F.col("vertex_id").alias("dst"), F.lit(CITES).alias("relationship")
    )


def closed_graph(papers: DataFrame, id_scheme: str = JAVA32) -> Graph:
    """The whole closed citation graph of a paper table."""
    return Graph(vertex_table(papers, id_scheme), lambda: citation_edges(papers, id_scheme=id_scheme))


def degrees(edges: DataFrame) -> DataFrame:
    """In plus out degree per vertex that ends an edge: ``id, degree``.

    Repeats count and a self-loop counts twice; vertices with no edge get no
    row. The count combines map-side, so a hub vertex costs no more than others.
    """
    return (
        edges.select(F.explode(F.array("src", "dst")).alias("id"))
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def hot_vertices(
    degree_table: DataFrame, min_degree: int = HOT_DEGREE, max_keys: int = DEFAULT_MAX_HOT_KEYS
) -> list:
    """The bounded list of hub vertex ids, for ``lookup_join(hot=...)``."""
    return hot_key_list(degree_table, "id", "degree", min_degree, max_keys)


def hot_cited(papers: DataFrame, id_scheme: str = JAVA32) -> list:
    """The bounded list of much-cited vertex ids, from a sample of the bare references."""
    return sampled_hot_key_list(all_edges(papers, id_scheme), "dst")


def restrict_edges(
    edges: DataFrame, vertex_ids: DataFrame, hot: list | None = None, ends: tuple[str, ...] = ("src", "dst")
) -> DataFrame:
    """Edges whose ``ends``, by default both, are in ``vertex_ids`` (column ``id``, distinct)."""
    ids = vertex_ids.select("id")
    if hot is None:
        hot = sampled_hot_key_list(edges.select(F.explode(F.array(*ends)).alias("end")), "end")
    for end in ends:
        edges = lookup_join(edges, ids, end, "id", "left_semi", hot=hot)
    return edges


def dedup_edges(edges: DataFrame) -> DataFrame:
    """One row per distinct ``(src, dst, relationship)``; self-loops stay."""
    return edges.dropDuplicates(["src", "dst", "relationship"])


def graph_from_edges(edges: DataFrame) -> DataFrame:
    """The vertices implied by an edge list: each distinct end, null attributes."""
    return (
        edges.select(F.explode(F.array("src", "dst")).alias("id"))
        .distinct()
        .select(
            "id",
            F.lit(None).cast("string").alias("paper_id"),
            F.lit(None).cast("string").alias("title"),
            F.lit(None).cast("bigint").alias("year"),
        )
    )


def assemble_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One vertex per id of ``vertices`` or an edge end; ends without a paper row
    become placeholders with null attributes.

    The distinct ids come from a hash aggregate over the bare ids (combined
    map-side, so a much-cited end costs nothing extra); attributes are then
    joined on, one row per id on both sides.
    """
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    ids = ends.unionByName(vertices.select("id")).distinct()
    return ids.join(vertices, "id", "left").select(*VERTEX_COLUMNS)


def open_graph(papers: DataFrame, id_scheme: str = JAVA32) -> Graph:
    """The open graph: closed vertices plus placeholders for absent cited papers."""
    edges = all_edges(papers, id_scheme)
    return Graph(assemble_vertices(vertex_table(papers, id_scheme), edges), edges)


def min_degree_subgraph(graph: Graph, min_degree: int = 0) -> tuple[Graph, DataFrame]:
    """Subgraph induced by vertices whose degree in ``graph`` reaches ``min_degree``.

    One pass, not a k-core: degrees are computed once on the unfiltered graph, so
    survivors can end up below the threshold. With ``min_degree <= 0`` every
    vertex, isolated ones included, is kept with its degree (0 if isolated).
    Returns the filtered graph, whose vertices carry ``degree``, and the degree
    table of the full graph.
    """
    deg = degrees(graph.edges)
    if min_degree <= 0:
        vertices = graph.vertices.join(deg, "id", "left").withColumn(
            "degree", F.coalesce(F.col("degree"), F.lit(0).cast("bigint"))
        )
        return Graph(vertices, graph.edges), deg
    kept = graph.vertices.join(deg.where(F.col("degree") >= min_degree), "id", "inner")
    return Graph(kept, lambda: restrict_edges(graph.edges, kept.select("id"), hot=hot_vertices(deg))), deg


def contract_edges(edges: DataFrame, labels: DataFrame, hot: list | None = None) -> DataFrame:
    """Map both ends of each edge to a group label; keep edges between groups.

    ``labels`` is ``id, label`` with one row per vertex. Ends without a label or
    with a null label are dropped, as are edges inside one group. Repeats stay.
    Output: ``src_group, dst_group, relationship`` ('inter-component').
    """
    lab = labels.select("id", "label").where(F.col("label").isNotNull())
    if hot is None:
        ends = edges.select(F.explode(F.array("src", "dst")).alias("end"))
        hot = sampled_hot_key_list(ends, "end")
    with_src = lookup_join(edges, lab, "src", "id", "inner", hot=hot).withColumnRenamed(
        "label", "src_group"
    )
    both = lookup_join(with_src, lab, "dst", "id", "inner", hot=hot).withColumnRenamed(
        "label", "dst_group"
    )
    return both.where(F.col("src_group") != F.col("dst_group")).select(
        "src_group", "dst_group", F.lit("inter-component").alias("relationship")
    )
