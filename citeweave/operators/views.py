"""Vertex and edge views for graph viewers: labels, styles, layout, numbering."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.functions.text import clean_title, layout_coordinate
from citeweave.operators.skew import lookup_join, sampled_hot_key_list
from citeweave.session import fresh_path
from citeweave.sinks.files import part_index

# Viewer style constants: every titled vertex is drawn red at size 10.
STYLE_COLOR = "red"
STYLE_SIZE = 10
# Canvas of the laid-out viewer document and its node size.
CANVAS_WIDTH = 800
CANVAS_HEIGHT = 600
NODE_SIZE = 3


def labelled(vertices: DataFrame) -> DataFrame:
    """Vertices with both a paper id and a title ("" counts as a title)."""
    return vertices.where(F.col("paper_id").isNotNull() & F.col("title").isNotNull())


def with_clean_title(vertices: DataFrame) -> DataFrame:
    """Titled vertices with ``clean_title``: ``id, title, clean_title``."""
    return vertices.where(F.col("title").isNotNull()).select(
        "id", "title", clean_title("title").alias("clean_title")
    )


def with_style(vertices: DataFrame, color: str = STYLE_COLOR, size: int = STYLE_SIZE) -> DataFrame:
    """Titled vertices with the constant viewer style: ``id, color, size``."""
    return labelled(vertices).select("id", F.lit(color).alias("color"), F.lit(size).cast("int").alias("size"))


def json_records(vertices: DataFrame) -> DataFrame:
    """Each titled vertex as compact JSON ``{"id": .., "label": ..}``: ``id, json``."""
    return labelled(vertices).select(
        "id", F.to_json(F.struct(F.col("id"), F.col("title").alias("label"))).alias("json")
    )


def random_layout(
    vertices: DataFrame,
    width: float = CANVAS_WIDTH,
    height: float = CANVAS_HEIGHT,
    size: int = NODE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """A deterministic pseudo-random point per vertex: ``id, x, y, size``."""
    return vertices.select(
        "id",
        layout_coordinate("id", seed, "x", width).alias("x"),
        layout_coordinate("id", seed, "y", height).alias("y"),
        F.lit(size).cast("int").alias("size"),
    )


def titled_edges(edges: DataFrame, vertices: DataFrame, hot: list | None = None) -> DataFrame:
    """Edges with both ends replaced by clean titles; untitled ends drop the edge."""
    titles = vertices.where(F.col("title").isNotNull()).select(
        "id", clean_title("title").alias("t")
    )
    if hot is None:
        ends = edges.select(F.explode(F.array("src", "dst")).alias("end"))
        hot = sampled_hot_key_list(ends, "end")
    with_src = lookup_join(edges, titles, "src", "id", "inner", hot=hot).withColumnRenamed("t", "source")
    both = lookup_join(with_src, titles, "dst", "id", "inner", hot=hot).withColumnRenamed("t", "target")
    return both.select("source", "target")


def number_edges(edges: DataFrame, ranges: int | None = None, copies_per_row: int = 100) -> DataFrame:
    """Gap-free edge ids ``e0, e1, ...`` in (src, dst) order: ``edge_id, source, target``.

    Edges are written once, sorted, with one range of them in each part file. An edge's
    number is its row in the file plus the rows of all earlier files, so nothing but one
    count per file is brought together. Spark chooses the number of ranges unless ``ranges``
    states it. Repeated edges are counted per pair and spread again in rows of at most
    ``copies_per_row`` copies, so that a much repeated pair spans several ranges.
    """
    spark = edges.sparkSession
    step = F.lit(copies_per_row).cast("bigint")
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("mult"))
    rows = pairs.select("src", "dst", "mult", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("mult") - 1, step)).alias("k"))
    order = ["src", "dst", "k"]
    ranged = rows.repartitionByRange(ranges, *order) if ranges else rows.repartitionByRange(*order)
    copies = F.explode(F.array_repeat(F.lit(1), F.least(step, F.col("mult") - F.col("k")).cast("int")))
    ordered = ranged.sortWithinPartitions(*order).select("src", "dst", copies.alias("copy")).select("src", "dst")
    path = fresh_path(spark, "ordered-edges")
    ordered.write.option("maxRecordsPerFile", 0).parquet(path)

    written = spark.read.schema(ordered.schema).parquet(path)
    placed = written.select("src", "dst", part_index().alias("part"), F.col("_metadata.row_index").alias("row"))
    counts = sorted(map(tuple, placed.groupBy("part").count().collect()))
    starts = accumulate((n for _, n in counts), initial=0)
    firsts = spark.createDataFrame([(part, first) for (part, _), first in zip(counts, starts)], "part int, first bigint")
    # one row per file
    return placed.join(F.broadcast(firsts), "part").select(
        F.concat(F.lit("e"), (F.col("first") + F.col("row")).cast("string")).alias("edge_id"),
        F.col("src").alias("source"),
        F.col("dst").alias("target"),
    )
