"""The two graph builds and the export of their file sets.

* Whole mode: the closed citation graph, optionally filtered to vertices whose
  degree in the full graph reaches ``min_degree`` (one pass, not a k-core).
* Component mode: components of the closed graph, the ten largest reported,
  those of at least ``min_size`` vertices kept; the result graph has one vertex
  per kept component and no edges, since no edge joins two components.

Each mode ignores the other's threshold; to use both, filter by degree first
and find components of the filtered graph (``degree_then_components``).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.ids import JAVA32
from citeweave.graph import Graph
from citeweave.operators import components as C
from citeweave.operators import graph as G
from citeweave.operators.stats import one_row, row_count
from citeweave.sinks import export as X
from citeweave.sinks.files import count_csv_records

log = logging.getLogger("citeweave")


@dataclass(frozen=True)
class WholeBuild:
    """Result of the whole-graph build."""

    graph: Graph  # vertices carry ``degree`` (in the full graph)
    valid_ids: DataFrame  # ``id``: vertex ids of the dump, kept for export
    degrees: DataFrame
    summary: DataFrame  # one row: min_degree, papers, vertices, edges


def build_whole(papers: DataFrame, min_degree: int = 0, id_scheme: str = JAVA32) -> WholeBuild:
    """Closed graph of ``papers``, filtered to ``degree >= min_degree`` when positive."""
    whole = G.closed_graph(papers, id_scheme)
    # degrees, filter, counts and exports all read the graph
    full = Graph(C.write_once(whole.vertices), C.write_once(whole.edges))
    kept, deg = G.min_degree_subgraph(full, min_degree)
    filtered = Graph(C.write_once(kept.vertices), C.write_once(kept.edges)) if min_degree > 0 else kept
    counts = one_row(
        papers=row_count(papers),
        vertices=row_count(filtered.vertices),
        edges=row_count(filtered.edges),
    )
    summary = counts.select(
        F.lit(min_degree).cast("int").alias("min_degree"), "papers", "vertices", "edges"
    )
    return WholeBuild(filtered, full.vertices.select("id"), deg, summary)


@dataclass(frozen=True)
class ComponentBuild:
    """Result of the component-mode build."""

    closed: Graph
    labels: DataFrame  # id, component
    sizes: DataFrame  # component, size
    top: DataFrame  # rank, component, size (ten largest)
    kept: DataFrame  # component, size with size >= min_size
    members: DataFrame  # id, component: linked vertices of kept components
    paper_rows: DataFrame  # component, paper_id: flat form of the groups
    groups: DataFrame  # component, papers
    graph: Graph  # one vertex per kept component, no edges
    min_size: int


def build_components(
    papers: DataFrame, min_size: int = 50, top_k: int = 10, id_scheme: str = JAVA32
) -> ComponentBuild:
    """Find components of the closed graph and keep those of ``min_size`` or more."""
    whole = G.closed_graph(papers, id_scheme)
    # labels, members and the report all read the edges
    closed = Graph(whole.vertices, C.write_once(whole.edges))
    labels = C.graph_components(closed, materialize=True)
    sizes = C.component_sizes(labels)
    kept = C.large_components(sizes, min_size)
    members = C.component_members(closed, labels, sizes, min_size)
    paper_rows = C.component_paper_rows(members, G.paper_ids(papers, id_scheme))
    groups = C.papers_by_component(paper_rows)
    vertices = kept.select(
        F.col("component").alias("id"),
        F.lit(None).cast("string").alias("paper_id"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("bigint").alias("year"),
    )
    # Contracting the closed edges by component label leaves no edge, since an
    # edge's two ends always share a component, so the edge set is empty.
    no_edges = papers.sparkSession.createDataFrame([], closed.edges.schema)
    return ComponentBuild(
        closed,
        labels,
        sizes,
        C.top_components(sizes, top_k),
        kept,
        members,
        paper_rows,
        groups,
        Graph(vertices, no_edges),
        min_size,
    )


def component_report(papers: DataFrame, build: ComponentBuild) -> DataFrame:
    """The printed figures of a component build, as one row.

    papers, vertices, edges, components, top_sizes (ten largest, descending),
    kept_components, exported_vertices (one per kept component) and
    exported_edges (0).
    """
    counts = one_row(
        papers=row_count(papers),
        vertices=row_count(build.closed.vertices),
        edges=row_count(build.closed.edges),
        components=row_count(build.sizes),
        kept_components=row_count(build.kept),
    )
    # At most ten sizes come back to the driver.
    top_row = [r["size"] for r in build.top.orderBy("rank").collect()]
    return counts.select(
        "papers",
        "vertices",
        "edges",
        "components",
        F.array(*[F.lit(int(s)).cast("bigint") for s in top_row]).cast("array<bigint>").alias("top_sizes"),
        "kept_components",
        F.col("kept_components").alias("exported_vertices"),
        F.lit(0).cast("bigint").alias("exported_edges"),
    )


def log_component_report(report: DataFrame) -> dict:
    """Log the figures a component build reports, and return them."""
    row = report.first().asDict()
    log.info("papers %s, vertices %s, edges %s", row["papers"], row["vertices"], row["edges"])
    log.info("ten largest components: %s", row["top_sizes"])
    log.info("components of the minimum size: %s", row["kept_components"])
    return row


def export_graph(
    spark: SparkSession,
    papers: DataFrame,
    out: str,
    fmt: str = "json",
    mode: str = "whole",
    min_degree: int = 0,
    min_size: int = 50,
    id_scheme: str = JAVA32,
) -> DataFrame:
    """Write the file set of a format and mode; one row per file: ``file_suffix, records``.

    whole json: _vertices.json, _edges.json; whole csv: _edges.csv, _metadata.csv;
    components json: _vertices.json, _edges.json, _components.json;
    components csv: _cc_edges.csv, _cc_metadata.csv, _components.json.
    Component-mode edge files are empty. The groups file is written in both formats.
    With ``id_scheme`` ``natural`` the files name vertices by paper id, and no papers merge.
    """
    if fmt not in ("json", "csv") or mode not in ("whole", "components"):
        raise ValueError(f"unknown format/mode {fmt}/{mode}")
    written: list[tuple[str, int]] = []
    if mode == "whole":
        whole = build_whole(papers, min_degree, id_scheme)
        g = whole.graph
        hot = G.hot_vertices(whole.degrees)
        if fmt == "json":
            written.append((X.SUFFIX_VERTICES_JSON, X.write_vertices_json(spark, g.vertices, out).count()))
            written.append(
                (X.SUFFIX_EDGES_JSON, X.write_edges_json(spark, g.edges, out).count())
            )
        else:
            X.write_edges_csv(spark, g.edges, g.vertices, out, hot=hot)
            written.append((X.SUFFIX_EDGES_CSV, count_csv_records(spark, out + X.SUFFIX_EDGES_CSV, 2)))
            X.write_metadata_csv(spark, g.vertices, out)
            written.append((X.SUFFIX_METADATA_CSV, count_csv_records(spark, out + X.SUFFIX_METADATA_CSV, 3)))
    else:
        comp = build_components(papers, min_size, id_scheme=id_scheme)
        log_component_report(component_report(papers, comp))
        g = comp.graph
        if fmt == "json":
            written.append(
                (X.SUFFIX_VERTICES_JSON, X.write_vertices_json(spark, g.vertices, out, ids_only=True).count())
            )
            written.append((X.SUFFIX_EDGES_JSON, X.write_edges_json(spark, g.edges, out).count()))
        else:
            groups_edges = g.edges.select(F.col("src").alias("src_group"), F.col("dst").alias("dst_group"))
            X.write_component_edges_csv(spark, groups_edges, out)
            written.append((X.SUFFIX_CC_EDGES_CSV, count_csv_records(spark, out + X.SUFFIX_CC_EDGES_CSV, 2)))
            X.write_component_metadata_csv(spark, g.vertices, out)
            written.append(
                (X.SUFFIX_CC_METADATA_CSV, count_csv_records(spark, out + X.SUFFIX_CC_METADATA_CSV, 3))
            )
        written.append(
            (X.SUFFIX_COMPONENTS_JSON, X.write_component_groups(spark, comp.paper_rows, out, comp.sizes).count())
        )
    return spark.createDataFrame(written, "file_suffix string, records bigint")
