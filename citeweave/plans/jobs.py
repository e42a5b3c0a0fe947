"""Entry points over a folder of tables: each takes ``(spark, data_dir)``.

``data_dir`` holds ``papers.parquet``, ``dump_files.parquet`` and
``json_fragments.parquet``. Every job reads whole tables and returns a
DataFrame; exporting jobs write under a fresh folder of the session's shared
checkpoint root and return the records read back. Thresholds default to the
values the citation-graph runs use (degree 3, component size 50).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.ids import java_string_hash
from citeweave.operators import authors as A
from citeweave.operators import components as C
from citeweave.operators import cycles as Y
from citeweave.operators import graph as G
from citeweave.operators import influence as I
from citeweave.operators import network as N
from citeweave.operators import projections as P
from citeweave.operators import settle as T
from citeweave.operators import stats as S
from citeweave.operators import views as V
from citeweave.operators.skew import lookup_join
from citeweave.plans import build as B
from citeweave.schema import CORE_COLUMNS, DUMP_FILE_SCHEMA, PAPER_COLUMNS, PAPER_SCHEMA
from citeweave.session import fresh_path
from citeweave.sinks import export as X
from citeweave.sinks.files import read_document_section
from citeweave.sources import dumps as D
from citeweave.sources import repair as R

log = logging.getLogger("citeweave")

WELL_LINKED_DEGREE = 3
MIN_COMPONENT_SIZE = 50
FILTER_THEN_COMPONENT_SIZE = 5
PREVIEW_ROWS = 10


_SCHEMAS = {"papers": PAPER_SCHEMA, "dump_files": DUMP_FILE_SCHEMA}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``, under its fixed schema when it has one."""
    reader = spark.read.schema(_SCHEMAS[name]) if name in _SCHEMAS else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def papers_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "papers").select(*PAPER_COLUMNS)


def graph_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the columns graph jobs read, so the scan prunes the rest."""
    return load(spark, data_dir, "papers").select(*CORE_COLUMNS)


# Projections and vertices -------------------------------------------------


def paper_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep id, title, year and references of every row."""
    return P.paper_core(load(spark, data_dir, "papers"))


def paper_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep fourteen descriptive fields of every row, nested ones intact."""
    return P.paper_metadata(load(spark, data_dir, "papers"))


def preview(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows of the core columns in (id, title, year) order, nulls last."""
    return P.preview(graph_papers(spark, data_dir), n, ["id", "title", "year"])


def vertex_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct paper id with its vertex id."""
    return G.paper_ids(graph_papers(spark, data_dir))


def paper_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One vertex row per paper row with an id."""
    return G.paper_vertices(graph_papers(spark, data_dir))


def valid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vertex id, the distinct paper ids hashing to it."""
    return S.valid_ids(G.paper_ids(graph_papers(spark, data_dir)))


def id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex ids shared by several distinct paper ids."""
    return S.id_collisions(G.paper_ids(graph_papers(spark, data_dir)))


def labelled_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices with a paper id and a title."""
    return V.labelled(G.vertex_table(graph_papers(spark, data_dir)))


def sanitized_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titled vertices with their clean titles."""
    return V.with_clean_title(G.vertex_table(graph_papers(spark, data_dir)))


def styled_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titled vertices with the viewer style."""
    return V.with_style(G.vertex_table(graph_papers(spark, data_dir)))


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titled vertices as compact JSON records."""
    return V.json_records(G.vertex_table(graph_papers(spark, data_dir)))


def random_layout(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """A seeded layout point per paper vertex."""
    return V.random_layout(G.vertex_table(graph_papers(spark, data_dir)).select("id"), seed=seed)


# Edges ---------------------------------------------------------------------


def all_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One edge per reference, absent papers included."""
    return G.all_edges(graph_papers(spark, data_dir))


def citation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges to papers present in the dump, matched on the string id."""
    return G.citation_edges(graph_papers(spark, data_dir))


def restrict_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open edges whose two ends are vertex ids of the dump."""
    papers = graph_papers(spark, data_dir)
    ids = G.paper_ids(papers).select(F.col("vertex_id").alias("id")).distinct()
    # every edge starts at a paper of the dump
    return G.restrict_edges(G.all_edges(papers), ids, hot=G.hot_cited(papers), ends=("dst",))


def dedup_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct closed edges."""
    return G.dedup_edges(G.citation_edges(graph_papers(spark, data_dir)))


def number_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges between paper vertices numbered e0, e1, ... in (source, target) order."""
    return V.number_edges(restrict_edges(spark, data_dir))


def titled_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed edges shown as clean titles of both ends."""
    papers = graph_papers(spark, data_dir)
    g = G.closed_graph(papers)
    return V.titled_edges(g.edges, g.vertices, hot=G.hot_cited(papers))


def self_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices with self-loops in the closed graph."""
    return S.self_citations(G.citation_edges(graph_papers(spark, data_dir)))


def contract_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed edges between different publication years, as year pairs."""
    papers = graph_papers(spark, data_dir)
    g = G.closed_graph(papers)
    years = g.vertices.select("id", F.col("year").alias("label"))
    return G.contract_edges(g.edges, years, hot=G.hot_cited(papers))


def graph_from_year_contraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct years at either end of a cross-year edge."""
    crossing = contract_edges(spark, data_dir)
    return crossing.select(F.explode(F.array("src_group", "dst_group")).alias("id")).distinct()


def graph_from_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vertices implied by the closed edges alone."""
    return G.graph_from_edges(G.citation_edges(graph_papers(spark, data_dir)))


def assemble_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices of the open graph, with placeholders for absent cited papers."""
    return G.open_graph(graph_papers(spark, data_dir)).vertices


# Degrees and counts ----------------------------------------------------------


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree of each vertex with a closed edge."""
    return G.degrees(G.citation_edges(graph_papers(spark, data_dir)))


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices per degree, isolated vertices at 0."""
    g = G.closed_graph(graph_papers(spark, data_dir))
    return S.degree_histogram(g.vertices, G.degrees(g.edges))


def isolated_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paper vertices with no closed edge."""
    g = G.closed_graph(graph_papers(spark, data_dir))
    return S.isolated_vertices(g.vertices, g.edges)


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input rows, vertices and closed edges, in one row."""
    papers = graph_papers(spark, data_dir)
    g = G.closed_graph(papers)
    return S.graph_summary(papers, g.vertices, g.edges)


def min_degree_subgraph(spark: SparkSession, data_dir: str, min_degree: int = 0) -> DataFrame:
    """Vertices whose full-graph degree reaches ``min_degree``, with the degree."""
    g, _ = G.min_degree_subgraph(G.closed_graph(graph_papers(spark, data_dir)), min_degree)
    return g.vertices.select("id", "paper_id", "title", "year", "degree")


def well_linked_papers(spark: SparkSession, data_dir: str, k: int = WELL_LINKED_DEGREE) -> DataFrame:
    """Paper vertices with at least ``k`` closed citation links."""
    return min_degree_subgraph(spark, data_dir, k)


def build_whole(spark: SparkSession, data_dir: str, min_degree: int = 0) -> DataFrame:
    """The whole-graph build's counts: min_degree, papers, vertices, edges."""
    return B.build_whole(graph_papers(spark, data_dir), min_degree).summary


def reference_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per paper row, how its references resolve within the dump."""
    papers = graph_papers(spark, data_dir)
    keyed = papers.where(F.col("id").isNotNull()).select(
        F.monotonically_increasing_id().alias("row_key"), "id", "references"
    )
    # Materialise so each row keeps one key however often the plan reruns.
    keyed = keyed.checkpoint(eager=True)
    return S.reference_resolution(keyed, G.paper_ids(papers))


def duplicate_paper_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paper ids in several rows, with copy and revision counts."""
    papers = papers_table(spark, data_dir)
    log.info("rows with a null id: %s", S.null_id_rows(papers).first()["null_id_rows"])
    return S.duplicate_records(papers)


def approx_distinct_ids(spark: SparkSession, data_dir: str, log_entries: int = 16) -> DataFrame:
    """Estimated distinct paper ids, vertex ids and cited ids.

    Theta sketches of ``2 ** log_entries`` hashes: exact for fewer distinct values,
    and within about one part in ``2 ** (log_entries / 2)`` beyond. A sketch skips empty
    strings, so ids get a character in front.
    """
    papers = graph_papers(spark, data_dir)

    def estimate(value: Column) -> Column:
        return F.round(F.theta_sketch_estimate(F.theta_sketch_agg(value, log_entries))).cast("bigint")

    ids = papers.agg(estimate(F.concat(F.lit("-"), "id")).alias("paper_ids"), estimate(java_string_hash("id")).alias("vertex_ids"))
    cited = papers.select(F.explode("references").alias("r")).agg(estimate(F.concat(F.lit("-"), "r")).alias("cited_ids"))
    return spark.createDataFrame([(*ids.first(), *cited.first())], "paper_ids bigint, vertex_ids bigint, cited_ids bigint")


def approx_degree_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate degree quantiles 0.5, 0.9 and 0.99, and the exact maximum."""
    deg = degrees(spark, data_dir)
    qs = [0.5, 0.9, 0.99]
    agg = deg.agg(
        F.percentile_approx("degree", qs, accuracy).alias("p"), F.max("degree").alias("mx")
    )
    rows = agg.select(
        F.explode(
            F.arrays_zip(
                F.array(*[F.lit(q) for q in qs + [1.0]]).alias("q"),
                F.concat(F.col("p"), F.array(F.col("mx"))).alias("degree"),
            )
        ).alias("r")
    )
    return rows.select(F.col("r.q").cast("double").alias("q"), F.col("r.degree").cast("bigint").alias("degree")).where(
        F.col("degree").isNotNull()
    )


# Components ------------------------------------------------------------------


def _closed_labels(spark: SparkSession, data_dir: str, materialize: bool = False):
    papers = graph_papers(spark, data_dir)
    g = G.closed_graph(papers)
    return papers, g, C.graph_components(g, materialize=materialize)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component label of every closed-graph vertex."""
    return _closed_labels(spark, data_dir)[2]


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices per component."""
    return C.component_sizes(connected_components(spark, data_dir))


def component_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components per size."""
    return S.size_histogram(component_sizes(spark, data_dir))


def top_components(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest components."""
    return C.top_components(component_sizes(spark, data_dir), k)


def large_components(spark: SparkSession, data_dir: str, min_size: int = MIN_COMPONENT_SIZE) -> DataFrame:
    """Components of at least ``min_size`` vertices."""
    return C.large_components(component_sizes(spark, data_dir), min_size)


def large_component_count(
    spark: SparkSession, data_dir: str, min_size: int = MIN_COMPONENT_SIZE
) -> DataFrame:
    """How many components reach ``min_size``."""
    return C.count_components(component_sizes(spark, data_dir), min_size)


def component_members(spark: SparkSession, data_dir: str, min_size: int = MIN_COMPONENT_SIZE) -> DataFrame:
    """Linked vertices of components of at least ``min_size`` vertices."""
    _, g, labels = _closed_labels(spark, data_dir, materialize=True)
    return C.component_members(g, labels, C.component_sizes(labels), min_size)


def component_papers(spark: SparkSession, data_dir: str, min_size: int = MIN_COMPONENT_SIZE) -> DataFrame:
    """Paper ids of each component of at least ``min_size`` vertices."""
    papers, g, labels = _closed_labels(spark, data_dir, materialize=True)
    members = C.component_members(g, labels, C.component_sizes(labels), min_size)
    return C.component_papers(members, G.paper_ids(papers))


def build_components(spark: SparkSession, data_dir: str, min_size: int = MIN_COMPONENT_SIZE) -> DataFrame:
    """Component-mode build: kept components with size and papers."""
    papers = graph_papers(spark, data_dir)
    comp = B.build_components(papers, min_size)
    B.log_component_report(B.component_report(papers, comp))
    return comp.kept.join(comp.groups, "component", "left").select(
        "component", "size", F.coalesce(F.col("papers"), F.array().cast("array<string>")).alias("papers")
    )


def largest_component_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The papers of the largest component (ties to the lower label)."""
    _, g, labels = _closed_labels(spark, data_dir, materialize=True)
    top = C.top_components(C.component_sizes(labels), 1).first()
    if top is None:
        return g.vertices.select(F.col("id").alias("component"), "id", "paper_id", "title", "year").limit(0)
    members = labels.where(F.col("component") == F.lit(top["component"]))
    return members.join(g.vertices, "id").select("component", "id", "paper_id", "title", "year")


def degree_then_components(
    spark: SparkSession,
    data_dir: str,
    min_degree: int = WELL_LINKED_DEGREE,
    min_size: int = FILTER_THEN_COMPONENT_SIZE,
) -> DataFrame:
    """Components of the degree-filtered graph with at least ``min_size`` vertices."""
    g, _ = G.min_degree_subgraph(G.closed_graph(graph_papers(spark, data_dir)), min_degree)
    labels = C.graph_components(g)
    sizes = C.component_sizes(labels)
    return C.labels_with_sizes(labels, C.large_components(sizes, min_size)).select("id", "component", "size")


def _open_labels(spark: SparkSession, data_dir: str, materialize: bool = False):
    papers = graph_papers(spark, data_dir)
    g = G.open_graph(papers)
    return papers, g, C.graph_components(g, materialize=materialize)


def open_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-graph components, with placeholders flagged."""
    _, g, labels = _open_labels(spark, data_dir)
    flags = g.vertices.select("id", F.col("paper_id").isNull().alias("placeholder"))
    return labels.join(flags, "id").select("id", "component", "placeholder")


def papers_with_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each paper row with its open-graph component."""
    papers, _, labels = _open_labels(spark, data_dir)
    rows = G.paper_vertices(papers)
    # Rows of one paper id repeat, so the join is skew-safe on the vertex id.
    return lookup_join(rows, labels, "id", "id", "inner").select("component", "paper_id", "title", "year")


def titled_component_preview(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` papers with open-graph component, in a fixed order."""
    rows = papers_with_component(spark, data_dir)
    return rows.orderBy(
        "component", "paper_id", F.col("title").asc_nulls_last(), F.col("year").asc_nulls_last()
    ).limit(n)


# Exports ---------------------------------------------------------------------


def _out(spark: SparkSession) -> str:
    return fresh_path(spark, "export") + "/graph"


def export_vertices_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write titled vertices as a JSON array of {id, label}."""
    g = G.closed_graph(graph_papers(spark, data_dir))
    return X.write_vertices_json(spark, g.vertices, _out(spark))


def export_edges_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write closed edges with valid ends as a JSON array of {source, target}."""
    whole = B.build_whole(graph_papers(spark, data_dir))
    return X.write_edges_json(spark, whole.graph.edges, _out(spark))


def export_edges_csv(spark: SparkSession, data_dir: str, min_degree: int = 0) -> DataFrame:
    """Write closed edges as source;target clean-title pairs."""
    whole = B.build_whole(graph_papers(spark, data_dir), min_degree)
    return X.write_edges_csv(
        spark, whole.graph.edges, whole.graph.vertices, _out(spark), hot=G.hot_vertices(whole.degrees)
    )


def export_metadata_csv(spark: SparkSession, data_dir: str, min_degree: int = 0) -> DataFrame:
    """Write per-vertex style metadata as id;color;size."""
    whole = B.build_whole(graph_papers(spark, data_dir), min_degree)
    return X.write_metadata_csv(spark, whole.graph.vertices, _out(spark))


def export_component_vertices_json(
    spark: SparkSession, data_dir: str, min_size: int = MIN_COMPONENT_SIZE
) -> DataFrame:
    """Write one {id} record per kept component."""
    comp = B.build_components(graph_papers(spark, data_dir), min_size)
    return X.write_vertices_json(spark, comp.graph.vertices, _out(spark), ids_only=True)


def export_component_edges_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the year-contracted graph's edges as numeric source;target pairs."""
    return X.write_component_edges_csv(spark, contract_edges(spark, data_dir), _out(spark))


def export_component_metadata_csv(
    spark: SparkSession, data_dir: str, min_size: int = MIN_COMPONENT_SIZE
) -> DataFrame:
    """Write id;color;size per kept component."""
    comp = B.build_components(graph_papers(spark, data_dir), min_size)
    return X.write_component_metadata_csv(spark, comp.graph.vertices, _out(spark))


def export_component_groups(spark: SparkSession, data_dir: str, min_size: int = MIN_COMPONENT_SIZE) -> DataFrame:
    """Write each kept component with its paper ids."""
    comp = B.build_components(graph_papers(spark, data_dir), min_size)
    return X.write_component_groups(spark, comp.paper_rows, _out(spark), comp.sizes)


def export_sigma(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Write the laid-out viewer document of papers and numbered edges."""
    papers = graph_papers(spark, data_dir)
    vertices = G.vertex_table(papers)
    return X.write_sigma(spark, vertices, G.all_edges(papers), _out(spark) + "_sigma.json", seed)


def export_node_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the node-link document of paper nodes and citation links."""
    g = G.closed_graph(graph_papers(spark, data_dir))
    return X.write_node_link(spark, g.vertices, g.edges, _out(spark) + "_node_link.json")


def export_graph(
    spark: SparkSession,
    data_dir: str,
    fmt: str = "json",
    mode: str = "whole",
    min_degree: int = 0,
    min_size: int = MIN_COMPONENT_SIZE,
) -> DataFrame:
    """Write the file set of a format and mode; list files with record counts."""
    return B.export_graph(spark, graph_papers(spark, data_dir), _out(spark), fmt, mode, min_degree, min_size)


def whole_graph_export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole closed graph to vertex and edge JSON; counts of what was written."""
    papers = graph_papers(spark, data_dir)
    whole = B.build_whole(papers)
    out = _out(spark)
    v = X.write_vertices_json(spark, whole.graph.vertices, out).count()
    e = X.write_edges_json(spark, whole.graph.edges, out).count()
    counts = whole.summary.first()
    return spark.createDataFrame(
        [(counts["vertices"], counts["edges"], v, e)],
        "vertices bigint, edges bigint, vertex_records bigint, edge_records bigint",
    )


def degree_filter_export_csv(spark: SparkSession, data_dir: str, min_degree: int = WELL_LINKED_DEGREE) -> DataFrame:
    """Degree-filtered graph to edge and metadata CSV; counts of what was written."""
    whole = B.build_whole(graph_papers(spark, data_dir), min_degree)
    out = _out(spark)
    hot = G.hot_vertices(whole.degrees)
    e = X.write_edges_csv(spark, whole.graph.edges, whole.graph.vertices, out, hot=hot).count()
    m = X.write_metadata_csv(spark, whole.graph.vertices, out).count()
    counts = whole.summary.first()
    return spark.createDataFrame(
        [(counts["vertices"], counts["edges"], e, m)],
        "vertices bigint, edges bigint, edge_records bigint, metadata_records bigint",
    )


def components_export_json(spark: SparkSession, data_dir: str, min_size: int = MIN_COMPONENT_SIZE) -> DataFrame:
    """The default run: components to JSON files, with the printed figures."""
    papers = graph_papers(spark, data_dir)
    comp = B.build_components(papers, min_size)
    report = B.component_report(papers, comp)
    figures = B.log_component_report(report)
    out = _out(spark)
    X.write_vertices_json(spark, comp.graph.vertices, out, ids_only=True)
    X.write_edges_json(spark, comp.graph.edges, out)
    X.write_component_groups(spark, comp.paper_rows, out, comp.sizes)
    return spark.createDataFrame([tuple(figures.values())], report.schema)


def notebook_sigma_export(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """The notebook run: open graph, titled component preview, viewer document."""
    papers, g, labels = _open_labels(spark, data_dir, materialize=True)
    log.info("paper schema: %s", papers_table(spark, data_dir).schema.simpleString())
    rows = lookup_join(G.paper_vertices(papers), labels, "id", "id", "inner").select(
        "component", "paper_id", "title", "year"
    )
    order = [F.col("component"), F.col("paper_id"), F.col("title").asc_nulls_last(), F.col("year").asc_nulls_last()]
    for r in rows.orderBy(*order).limit(PREVIEW_ROWS).collect():
        log.info("%s", r)
    vertices = G.vertex_table(papers)
    path = _out(spark) + "_sigma.json"
    nodes = X.write_sigma(spark, vertices, g.edges, path, seed)
    # The document's edges are the open edges between paper vertices; count
    # them from what was written, and the open vertices from the labels.
    doc_edges = read_document_section(spark, path, X.SIGMA_EDGE, ',"edges":[', "]}")
    return S.one_row(
        papers=S.row_count(papers),
        open_vertices=S.row_count(labels),
        open_edges=S.row_count(g.edges),
        open_components=S.row_count(labels.select("component").distinct()),
        nodes=S.row_count(nodes),
        doc_edges=S.row_count(doc_edges),
    )


# Sources ---------------------------------------------------------------------


def read_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly read every dump file; rejected files are counted in the log and named in a table."""
    papers, rejected = D.read_papers(load(spark, data_dir, "dump_files"))
    report = fresh_path(spark, "rejected-dumps")
    rejected.write.parquet(report)
    names = spark.read.schema("file_name string").parquet(report)
    log.info("%s rejected dump files, all named in %s; first: %s", names.count(), report, [r[0] for r in names.take(20)])
    return papers


def salvage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete records of every dump file and the broken pieces."""
    return D.salvage_records(load(spark, data_dir, "dump_files"))


def ingest_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all dump files into papers and quarantine tables; per-file counts."""
    base = fresh_path(spark, "ingest")
    return D.ingest_dumps(load(spark, data_dir, "dump_files"), f"{base}/papers", f"{base}/quarantine")


def repair_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the cut-JSON fixer rule to each loose JSON text."""
    return R.repair_json(load(spark, data_dir, "json_fragments"))


def reshard_papers(spark: SparkSession, data_dir: str, n: int = 64) -> DataFrame:
    """Split the papers table into at most ``n`` files, ids kept together."""
    return D.reshard(papers_table(spark, data_dir), fresh_path(spark, "reshard"), n)


def merge_dump_into_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers after merging the salvaged records of the dump files."""
    arrived = D.dump_elements(load(spark, data_dir, "dump_files")).where(F.col("status") == "ok")
    records = arrived.select(*[F.col(f"record.{c}").alias(c) for c in PAPER_COLUMNS])
    return D.merge_into_papers(papers_table(spark, data_dir), records)


# Streams ---------------------------------------------------------------------


def _table_files(data_dir: str, name: str) -> str:
    # A glob naming just the table's file(s), as a stream source wants a folder
    # or a pattern rather than a single file.
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def stream_ingest_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dump files as a stream; the per-file report once all are in."""
    from citeweave.streaming.ingest import stream_ingest

    base = fresh_path(spark, "stream-ingest")
    return stream_ingest(
        spark,
        _table_files(data_dir, "dump_files"),
        f"{base}/papers",
        f"{base}/quarantine",
        f"{base}/report",
        f"{base}/checkpoint",
    )


def stream_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degrees maintained by the paper stream, once all papers are in."""
    from citeweave.streaming.graph import stream_degrees as run

    base = fresh_path(spark, "stream-degrees")
    return run(spark, _table_files(data_dir, "papers"), f"{base}/state", f"{base}/checkpoint")


def stream_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component sizes maintained by the paper stream, once all papers are in."""
    from citeweave.streaming.graph import stream_component_sizes as run

    base = fresh_path(spark, "stream-components")
    return run(spark, _table_files(data_dir, "papers"), f"{base}/state", f"{base}/checkpoint")


# Further reports ---------------------------------------------------------------


def component_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per closed-graph component: size, internal edges and year span."""
    papers, g, labels = _closed_labels(spark, data_dir, materialize=True)
    return S.component_summary(labels, g.vertices, g.edges)


def venue_citation_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations between venues: closed edges mapped to the venues of both ends.

    A vertex's venue is ``venue.raw`` of the row its title and year come from;
    edges with a missing or empty venue at either end, or within one venue,
    are dropped. One row per (citing venue, cited venue) with its count.
    """
    papers = load(spark, data_dir, "papers").select(*CORE_COLUMNS, "venue")
    venues = G.vertex_attributes(papers, {"venue": F.col("venue.raw")})
    labels = venues.select("id", F.when(F.col("venue") != "", F.col("venue")).alias("label"))
    crossing = G.contract_edges(G.citation_edges(papers), labels)
    return S.group_citation_counts(crossing).select(
        F.col("src_group").alias("src_venue"), F.col("dst_group").alias("dst_venue"), "n_citations"
    )


def component_rank_by_citations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten closed-graph components whose papers report the most citations."""
    papers = load(spark, data_dir, "papers").select(*CORE_COLUMNS, "n_citation")
    g = G.closed_graph(papers)
    labels = C.graph_components(g)
    return S.component_citation_ranking(labels, S.vertex_citations(papers), k)


def author_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers, citations and h-index of every author."""
    return A.author_impact(load(spark, data_dir, "papers").select("id", "n_citation", "authors"))


def venue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers, citations and h-index of every venue and year."""
    return A.venue_impact(load(spark, data_dir, "papers").select("id", "n_citation", "venue", "year"))


def author_collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Research communities: who is linked by writing together, however indirectly."""
    return A.collaboration_components(load(spark, data_dir, "bylines"))


def missing_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cited works that the dump lacks, with what each would join, to choose what to fetch next."""
    return A.missing_works(load(spark, data_dir, "papers").select("id", "references"))


# The network on exact ids --------------------------------------------------------


def _network(spark: SparkSession, data_dir: str) -> N.Network:
    return N.paper_network(load(spark, data_dir, "papers").select("id", "references"))


def citation_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How deep each paper lies in the core: the highest degree filter it survives when repeated to the end."""
    network = _network(spark, data_dir)
    return network.named(T.core_numbers(network))


def paper_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each paper's share of influence, where a citation from an influential paper counts for more."""
    network = _network(spark, data_dir)
    return network.named(I.influence(network))


def shortest_citation_paths(spark: SparkSession, data_dir: str, sources: DataFrame | None = None) -> DataFrame:
    """The fewest citation links from each paper to the ``sources`` (``paper_id``), and the next paper on the way.

    Without ``sources``, they are the papers of the author with the most papers.
    """
    network = _network(spark, data_dir)
    if sources is None:
        sources = A.papers_of_top_author(load(spark, data_dir, "papers").select("id", "authors"))
    found = T.shortest_paths(network, network.nodes.join(sources, "paper_id", "left_semi"))
    return network.named(network.named(found), "next", "next_id")


def size_limited_clusters(spark: SparkSession, data_dir: str, max_size: int = 100) -> DataFrame:
    """Connected groups of at most ``max_size`` papers, so that large components can be shown in parts."""
    network = _network(spark, data_dir)
    clusters = N.limited_clusters(network.nodes, network.links(), max_size)
    for column in ("component", "cluster"):
        clusters = network.named(clusters, column, column)
    return network.named(clusters)


def related_papers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each paper, the ``k`` papers most often cited together with it."""
    network = _network(spark, data_dir)
    return network.named(network.named(I.cited_together(network, k)), "related", "related_id")


def citation_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the papers linked to each paper are linked to each other."""
    network = _network(spark, data_dir)
    return network.named(I.triangles(network))


def citation_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Papers that cite each other in a circle, directly or through others: often a sign of faulty references."""
    network = _network(spark, data_dir)
    return network.named(network.named(Y.citation_circles(network)), "circle", "circle")
