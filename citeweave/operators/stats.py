"""Counts, histograms and data-quality reports over papers and the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.functions.ids import vertex_key
from citeweave.operators.skew import lookup_join


def one_row(**scalars: DataFrame) -> DataFrame:
    """Combine one-row, one-column DataFrames into a single row, by name.

    The values are unioned as ``(name, value)`` pairs and pivoted by one global
    aggregate, so no cross join is needed.
    """
    names = list(scalars)
    parts = [
        df.select(F.lit(name).alias("name"), F.col(df.columns[0]).cast("bigint").alias("value"))
        for name, df in scalars.items()
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy().agg(
        *[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in names]
    )


def row_count(df: DataFrame) -> DataFrame:
    """One row, one column ``n``: the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def graph_summary(papers: DataFrame, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """One row: input papers (all rows), vertices and edges."""
    return one_row(papers=row_count(papers), vertices=row_count(vertices), edges=row_count(edges))


def valid_ids(paper_ids: DataFrame) -> DataFrame:
    """Per vertex id, the sorted distinct paper ids hashing to it."""
    return paper_ids.groupBy("vertex_id").agg(F.sort_array(F.collect_list("paper_id")).alias("paper_ids"))


def id_collisions(paper_ids: DataFrame) -> DataFrame:
    """Vertex ids shared by two or more distinct paper ids."""
    return valid_ids(paper_ids).where(F.size("paper_ids") >= 2)


def self_citations(edges: DataFrame) -> DataFrame:
    """Vertices with self-loops and how many: ``id, n_loops``."""
    return (
        edges.where(F.col("src") == F.col("dst"))
        .groupBy(F.col("src").alias("id"))
        .agg(F.count(F.lit(1)).alias("n_loops"))
    )


def isolated_vertices(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertices that end no edge (a self-loop counts as an edge)."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return vertices.join(ends, "id", "left_anti")


def degree_histogram(vertices: DataFrame, degree_table: DataFrame) -> DataFrame:
    """How many vertices have each degree, isolated ones at 0."""
    full = vertices.select("id").join(degree_table, "id", "left")
    return (
        full.select(F.coalesce(F.col("degree"), F.lit(0)).cast("bigint").alias("degree"))
        .groupBy("degree")
        .agg(F.count(F.lit(1)).alias("n_vertices"))
    )


def size_histogram(sizes: DataFrame) -> DataFrame:
    """How many components have each size."""
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("n_components"))


def duplicate_records(papers: DataFrame) -> DataFrame:
    """Paper ids in two or more rows: row count, distinct row count and max n_citation.

    Ids are counted first (a small aggregate that combines map-side); only the
    rows of repeated ids are then compared on every column, nested values
    included, with nulls equal. So the full rows of the table never shuffle,
    just those of repeated ids.
    """
    with_id = papers.where(F.col("id").isNotNull())
    repeated = (
        with_id.groupBy("id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max("n_citation").alias("max_n_citation"))
        .where(F.col("n_rows") >= 2)
    )
    rows = lookup_join(with_id, repeated.select("id"), "id", "id", "left_semi")
    distinct_rows = rows.groupBy(*papers.columns).agg(F.count(F.lit(1)).alias("copies"))
    n_distinct = distinct_rows.groupBy("id").agg(F.count(F.lit(1)).alias("n_distinct"))
    return repeated.join(n_distinct, "id").select("id", "n_rows", "n_distinct", "max_n_citation")


def null_id_rows(papers: DataFrame) -> DataFrame:
    """One row: ``null_id_rows``, the number of rows with a null id."""
    return papers.agg(F.count_if(F.col("id").isNull()).cast("bigint").alias("null_id_rows"))


def reference_resolution(papers: DataFrame, paper_ids: DataFrame, row_key: str = "row_key") -> DataFrame:
    """Per paper row with a non-null id, how its references resolve.

    ``papers`` must carry a unique ``row_key`` column (materialised, so it is
    stable across recomputation). Output: ``id, n_refs, n_distinct, n_present,
    n_self, null_list``.
    """
    rows = papers.where(F.col("id").isNotNull())
    non_null = F.filter("references", lambda x: x.isNotNull())
    per_row = rows.select(
        row_key,
        "id",
        F.coalesce(F.array_size(non_null), F.lit(0)).cast("bigint").alias("n_refs"),
        F.coalesce(F.array_size(F.array_distinct(non_null)), F.lit(0)).cast("bigint").alias("n_distinct"),
        F.coalesce(F.array_size(F.filter("references", lambda x: x == F.col("id"))), F.lit(0))
        .cast("bigint")
        .alias("n_self"),
        F.col("references").isNull().alias("null_list"),
    )
    refs = rows.select(row_key, F.explode("references").alias("ref")).where(F.col("ref").isNotNull())
    present = lookup_join(refs, paper_ids.select("paper_id"), "ref", "paper_id", "left_semi")
    counts = present.groupBy(row_key).agg(F.count(F.lit(1)).alias("n_present"))
    return per_row.join(counts, row_key, "left").select(
        "id",
        "n_refs",
        "n_distinct",
        F.coalesce(F.col("n_present"), F.lit(0)).cast("bigint").alias("n_present"),
        "n_self",
        "null_list",
    )


def component_summary(labels: DataFrame, vertices: DataFrame, edges: DataFrame, hot: list | None = None) -> DataFrame:
    """Per component: ``component, size, n_edges, first_year, last_year``.

    Sizes and years come from the labels joined to the vertices (one row per
    vertex on both sides); edges are counted at their citing end's label, so
    a component's edges are counted where they lie. Both counts combine
    map-side, so the giant component costs no more than the others.
    """
    with_years = labels.join(vertices.select("id", "year"), "id")
    per_vertex = with_years.groupBy("component").agg(
        F.count(F.lit(1)).alias("size"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    edge_labels = lookup_join(edges.select("src"), labels, "src", "id", "inner", hot=hot)
    per_edge = edge_labels.groupBy("component").agg(F.count(F.lit(1)).alias("n_edges"))
    return per_vertex.join(per_edge, "component", "left").select(
        "component",
        "size",
        F.coalesce(F.col("n_edges"), F.lit(0)).cast("bigint").alias("n_edges"),
        "first_year",
        "last_year",
    )


def group_citation_counts(group_edges: DataFrame) -> DataFrame:
    """Citations between groups: ``src_group, dst_group, n_citations``."""
    return group_edges.groupBy("src_group", "dst_group").agg(F.count(F.lit(1)).alias("n_citations"))


def vertex_citations(papers: DataFrame, id_scheme: str = "java32") -> DataFrame:
    """Reported citations per vertex: the highest ``n_citation`` among its rows.

    Revised records carry higher counts, so the maximum is the latest figure.
    Output: ``id, citations`` (null when no row reports a count).
    """
    return (
        papers.where(F.col("id").isNotNull())
        .groupBy(vertex_key("id", id_scheme).alias("id"))
        .agg(F.max("n_citation").alias("citations"))
    )


def component_citation_ranking(labels: DataFrame, citations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` components with the most reported citations.

    Output: ``rank, component, size, total_citations, most_cited`` where the
    total sums the vertices' citations (missing counts as 0) and ties go to the
    larger, then the lower-labelled component. The per-component sums combine
    map-side; only ``k`` rows are ranked.
    """
    per_component = (
        labels.join(citations, "id", "left")
        .groupBy("component")
        .agg(
            F.count(F.lit(1)).alias("size"),
            F.coalesce(F.sum("citations"), F.lit(0)).cast("bigint").alias("total_citations"),
            F.max("citations").alias("most_cited"),
        )
    )
    order = [F.col("total_citations").desc(), F.col("size").desc(), F.col("component")]
    top = per_component.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "component", "size", "total_citations", "most_cited")
