"""Viewer exports of a citation graph.

``<out>`` is a path prefix; each writer adds its suffix. JSON outputs are JSON
arrays or documents and CSV outputs ';'-separated with one header, each laid out
as ordered part files (see ``citeweave.sinks.files``). Every writer returns the
records read back from what it wrote.

Rules carried over from the viewers' needs:

* JSON vertex files hold titled vertices only, but edge files keep the edges of
  untitled vertices; CSV drops both, since CSV identity is the clean title.
* Edge files keep only edges whose two ends are valid vertex ids.
* Vertex ids are written as the graph has them: hashes as numbers, paper ids as strings.
* Nothing is deduplicated: papers can share a clean title and edges repeat.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeweave.functions.text import clean_title
from citeweave.operators.graph import HOT_DEGREE, restrict_edges
from citeweave.operators.skew import hot_key_list
from citeweave.operators.views import (
    STYLE_COLOR,
    STYLE_SIZE,
    labelled,
    number_edges,
    random_layout,
    titled_edges,
)
from citeweave.sinks.groups import read_groups, write_groups
from citeweave.sinks.files import (
    Section,
    read_csv,
    read_document_section,
    write_csv,
    write_document,
    write_json_array,
)

# Record layouts of the exported files, with the field names viewers read.
VERTEX_RECORD = T.StructType([T.StructField("id", T.LongType()), T.StructField("label", T.StringType())])
ID_RECORD = T.StructType([T.StructField("id", T.LongType())])
EDGE_RECORD = T.StructType([T.StructField("source", T.LongType()), T.StructField("target", T.LongType())])
TITLE_EDGE_RECORD = T.StructType(
    [T.StructField("source", T.StringType()), T.StructField("target", T.StringType())]
)
METADATA_RECORD = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("color", T.StringType()), T.StructField("size", T.IntegerType())]
)
COMPONENT_METADATA_RECORD = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("color", T.StringType()), T.StructField("size", T.IntegerType())]
)
SIGMA_NODE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("size", T.IntegerType()),
    ]
)
SIGMA_EDGE = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("source", T.LongType()), T.StructField("target", T.LongType())]
)
NODE_LINK_NODE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("paperId", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("year", T.LongType()),
    ]
)
NODE_LINK_LINK = T.StructType(
    [
        T.StructField("source", T.LongType()),
        T.StructField("target", T.LongType()),
        T.StructField("relationship", T.StringType()),
    ]
)


def _with_ids_of(record: T.StructType, table: DataFrame, column: str = "id") -> T.StructType:
    """``record`` with its vertex ids typed as ``column`` of ``table``: hashes, or paper ids as strings."""
    kind = table.schema[column].dataType
    ids = ("id", "source", "target")
    return T.StructType([T.StructField(f.name, kind if f.name in ids else f.dataType) for f in record.fields])


# File names of the viewer exports, each appended to the output prefix.
SUFFIX_VERTICES_JSON = "_vertices.json"
SUFFIX_EDGES_JSON = "_edges.json"
SUFFIX_COMPONENTS_JSON = "_components.json"
SUFFIX_EDGES_CSV = "_edges.csv"
SUFFIX_METADATA_CSV = "_metadata.csv"
SUFFIX_CC_EDGES_CSV = "_cc_edges.csv"
SUFFIX_CC_METADATA_CSV = "_cc_metadata.csv"


def write_vertices_json(
    spark: SparkSession, vertices: DataFrame, out: str, ids_only: bool = False
) -> DataFrame:
    """``<out>_vertices.json``: ``{id, label}`` per titled vertex, or ``{id}`` for
    every vertex with ``ids_only`` (component mode)."""
    path = out + SUFFIX_VERTICES_JSON
    if ids_only:
        recs = vertices.select("id", F.to_json(F.struct("id")).alias("json"))
        write_json_array(spark, recs, ("id",), path)
        return read_document_section(spark, path, _with_ids_of(ID_RECORD, vertices))
    recs = labelled(vertices).select(
        "id", F.to_json(F.struct(F.col("id"), F.col("title").alias("label"))).alias("json")
    )
    write_json_array(spark, recs, ("id",), path)
    return read_document_section(spark, path, _with_ids_of(VERTEX_RECORD, vertices))


def _edge_pairs(edges: DataFrame) -> DataFrame:
    pairs = edges.groupBy(F.col("src").alias("source"), F.col("dst").alias("target")).agg(
        F.count(F.lit(1)).alias("mult")
    )
    return pairs.withColumn("json", F.to_json(F.struct("source", "target")))


def write_edges_json(
    spark: SparkSession,
    edges: DataFrame,
    out: str,
    valid_ids: DataFrame | None = None,
    hot: list | None = None,
) -> DataFrame:
    """``<out>_edges.json``: ``{source, target}`` per edge with both ends valid."""
    kept = restrict_edges(edges, valid_ids, hot=hot) if valid_ids is not None else edges
    path = out + SUFFIX_EDGES_JSON
    write_json_array(spark, _edge_pairs(kept), ("source", "target"), path, mult="mult")
    return read_document_section(spark, path, _with_ids_of(EDGE_RECORD, edges, "src"))


def write_edges_csv(
    spark: SparkSession,
    edges: DataFrame,
    vertices: DataFrame,
    out: str,
    valid_ids: DataFrame | None = None,
    hot: list | None = None,
) -> DataFrame:
    """``<out>_edges.csv``: ``source;target`` clean titles per edge with both ends titled."""
    kept = restrict_edges(edges, valid_ids, hot=hot) if valid_ids is not None else edges
    path = out + SUFFIX_EDGES_CSV
    write_csv(spark, titled_edges(kept, vertices, hot=hot), path)
    return read_csv(spark, path, TITLE_EDGE_RECORD)


def write_component_edges_csv(spark: SparkSession, group_edges: DataFrame, out: str) -> DataFrame:
    """``<out>_cc_edges.csv``: ``source;target`` group labels per edge of a contracted graph.

    ``group_edges`` has ``src_group, dst_group``.
    """
    path = out + SUFFIX_CC_EDGES_CSV
    write_csv(
        spark,
        group_edges.select(F.col("src_group").alias("source"), F.col("dst_group").alias("target")),
        path,
    )
    return read_csv(spark, path, _with_ids_of(EDGE_RECORD, group_edges, "src_group"))


def write_metadata_csv(spark: SparkSession, vertices: DataFrame, out: str) -> DataFrame:
    """``<out>_metadata.csv``: ``id;color;size`` per titled vertex, id its clean title."""
    path = out + SUFFIX_METADATA_CSV
    recs = labelled(vertices).select(
        clean_title("title").alias("id"),
        F.lit(STYLE_COLOR).alias("color"),
        F.lit(STYLE_SIZE).alias("size"),
    )
    write_csv(spark, recs, path)
    return read_csv(spark, path, METADATA_RECORD)


def write_component_metadata_csv(spark: SparkSession, vertices: DataFrame, out: str) -> DataFrame:
    """``<out>_cc_metadata.csv``: ``id;color;size`` per vertex, id its vertex id."""
    path = out + SUFFIX_CC_METADATA_CSV
    recs = vertices.select("id", F.lit(STYLE_COLOR).alias("color"), F.lit(STYLE_SIZE).alias("size"))
    write_csv(spark, recs, path)
    return read_csv(spark, path, _with_ids_of(COMPONENT_METADATA_RECORD, vertices))


def write_component_groups(
    spark: SparkSession, paper_rows: DataFrame, out: str, sizes: DataFrame | None = None
) -> DataFrame:
    """``<out>_components.json``: ``{componentId, papers}`` per kept component.

    ``paper_rows`` is the flat ``component, paper_id`` table; no component's
    list is gathered to write it. ``sizes`` (``component, size``) names the
    largest components for the skew-safe join.
    """
    path = out + SUFFIX_COMPONENTS_JSON
    hot = hot_key_list(sizes, "component", "size", HOT_DEGREE) if sizes is not None else None
    write_groups(spark, paper_rows, path, hot)
    return read_groups(spark, path, paper_rows.schema["component"].dataType.simpleString())


def write_sigma(
    spark: SparkSession,
    vertices: DataFrame,
    edges: DataFrame,
    path: str,
    seed: int = 0,
    hot: list | None = None,
) -> DataFrame:
    """One laid-out viewer document ``{nodes: [...], edges: [...]}``.

    Nodes are the paper vertices, untitled ones included, never placeholders,
    with a seeded layout; edges are those between paper vertices, numbered
    ``e0, e1, ...`` in (source, target) order. Returns the node records.
    """
    layout = random_layout(vertices.select("id"), seed=seed)
    nodes = vertices.select("id", F.col("title").alias("label")).join(layout, "id").select(
        "id", F.to_json(F.struct("id", "label", "x", "y", "size")).alias("json")
    )
    numbered = number_edges(restrict_edges(edges, vertices.select("id"), hot=hot))
    edge_recs = numbered.select(
        "edge_id",
        F.to_json(F.struct(F.col("edge_id").alias("id"), "source", "target")).alias("json"),
    )
    write_document(
        spark,
        [
            Section('{"nodes":[', nodes, ("id",), "]"),
            Section(',"edges":[', edge_recs, ("edge_id",), "]}"),
        ],
        path,
    )
    return read_document_section(spark, path, _with_ids_of(SIGMA_NODE, vertices), '{"nodes":[', "]")


def write_node_link(spark: SparkSession, vertices: DataFrame, edges: DataFrame, path: str) -> DataFrame:
    """One node-link document ``{nodes: [...], links: [...]}``. Returns the link records."""
    nodes = vertices.select(
        "id",
        F.to_json(F.struct("id", F.col("paper_id").alias("paperId"), "title", "year")).alias("json"),
    )
    links = (
        edges.groupBy(F.col("src").alias("source"), F.col("dst").alias("target"), "relationship")
        .agg(F.count(F.lit(1)).alias("mult"))
        .withColumn("json", F.to_json(F.struct("source", "target", "relationship")))
    )
    write_document(
        spark,
        [
            Section('{"nodes":[', nodes, ("id",), "]"),
            Section(',"links":[', links, ("source", "target", "relationship"), "]}", mult="mult"),
        ],
        path,
    )
    return read_document_section(spark, path, _with_ids_of(NODE_LINK_LINK, edges, "src"), ',"links":[', "]}")
