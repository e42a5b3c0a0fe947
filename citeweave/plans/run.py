"""One entry point for a full run: read a dump, build the graph, export it.

    python -m citeweave.plans.run INPUT OUT_PREFIX [--mode components|whole]
        [--format json|csv] [--min-degree N] [--min-size N] [--input-format json|parquet]
        [--viewers] [--ids java32|natural]

JSON input is a file or folder of dumps, each an array of paper records. Large dumps
are read in several splits, and damaged ones give their complete records; what is
broken is set aside in ``OUT_PREFIX_rejected`` with its file name. Parquet input is a
papers table. The file set written is that of ``citeweave.plans.build.export_graph``,
with ``--viewers`` also the laid-out and the node-link document of the whole graph; the
records per file are printed. ``--ids natural`` keeps paper ids as vertex ids, so that none merge.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.ids import JAVA32, NATURAL
from citeweave.operators.components import write_once
from citeweave.operators.graph import all_edges, closed_graph
from citeweave.plans.build import build_components, component_report, export_graph
from citeweave.schema import CORE_COLUMNS
from citeweave.session import checkpoint_root
from citeweave.sinks.export import (
    write_component_groups,
    write_edges_json,
    write_node_link,
    write_sigma,
    write_vertices_json,
)
from citeweave.sources.raw_dumps import salvage_files


SUFFIX_REJECTED = "_rejected"
SUFFIX_SIGMA = "_sigma.json"
SUFFIX_NODE_LINK = "_node_link.json"


def read_dump(spark: SparkSession, path: str, out: str, input_format: str = "json") -> DataFrame:
    """The graph's columns of every complete record of JSON dumps, or of a Parquet table.

    Broken pieces of JSON dumps are written to ``<out>_rejected``.
    """
    if input_format == "json":
        pieces = write_once(salvage_files(spark, path))
        pieces.where("status = 'rejected'").select("file_name", "element_no", "raw").write.parquet(out + SUFFIX_REJECTED)
        return pieces.where("status = 'ok'").select(*CORE_COLUMNS)
    if input_format == "parquet":
        return spark.read.parquet(path).select(*CORE_COLUMNS)
    raise ValueError(f"unknown input format {input_format}")


def run(
    spark: SparkSession,
    input_path: str,
    out: str,
    mode: str = "components",
    fmt: str = "json",
    min_degree: int = 0,
    min_size: int = 50,
    input_format: str = "json",
    viewers: bool = False,
    id_scheme: str = JAVA32,
) -> DataFrame:
    """Read, build and export; returns ``file_suffix, records`` per file written.

    The records of a viewer document are its nodes (laid-out) or links (node-link).
    """
    checkpoint_root(spark)
    papers = read_dump(spark, input_path, out, input_format)
    files = export_graph(spark, papers, out, fmt, mode, min_degree, min_size, id_scheme)
    if not viewers:
        return files
    graph = closed_graph(papers, id_scheme)
    nodes = write_sigma(spark, graph.vertices, all_edges(papers, id_scheme), out + SUFFIX_SIGMA)
    links = write_node_link(spark, graph.vertices, graph.edges, out + SUFFIX_NODE_LINK)
    written = [(SUFFIX_SIGMA, nodes.count()), (SUFFIX_NODE_LINK, links.count())]
    return files.unionByName(spark.createDataFrame(written, files.schema))


def dumps_to_viewers(
    spark: SparkSession, input_path: str, out: str, min_size: int = 50, id_scheme: str = JAVA32
) -> DataFrame:
    """From raw dumps to everything a viewer needs, with the counts of the run in one row.

    Writes the component files, the laid-out document and the node-link document under
    ``out``, and broken pieces to ``<out>_rejected``. Returns ``records`` (repeats and null ids
    counted), ``rejected``, ``vertices``, ``edges``, ``components`` and ``kept_components``
    (those of at least ``min_size`` vertices).
    """
    checkpoint_root(spark)
    papers = read_dump(spark, input_path, out)
    build = build_components(papers, min_size, id_scheme=id_scheme)
    write_vertices_json(spark, build.graph.vertices, out, ids_only=True)
    write_edges_json(spark, build.graph.edges, out)
    write_component_groups(spark, build.paper_rows, out, build.sizes)
    write_sigma(spark, build.closed.vertices, all_edges(papers, id_scheme), out + SUFFIX_SIGMA)
    write_node_link(spark, build.closed.vertices, build.closed.edges, out + SUFFIX_NODE_LINK)
    rejected = spark.read.parquet(out + SUFFIX_REJECTED).count()
    return component_report(papers, build).select(
        F.col("papers").alias("records"), F.lit(rejected).cast("bigint").alias("rejected"),
        "vertices", "edges", "components", "kept_components",
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Build and export a citation graph.")
    parser.add_argument("input")
    parser.add_argument("out")
    parser.add_argument("--mode", default="components", choices=["components", "whole"])
    parser.add_argument("--format", default="json", choices=["json", "csv"])
    parser.add_argument("--min-degree", type=int, default=0)
    parser.add_argument("--min-size", type=int, default=50)
    parser.add_argument("--input-format", default="json", choices=["json", "parquet"])
    parser.add_argument("--viewers", action="store_true")
    parser.add_argument("--ids", default=JAVA32, choices=[JAVA32, NATURAL])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("citeweave").getOrCreate()
    files = run(
        spark, args.input, args.out, args.mode, args.format, args.min_degree, args.min_size, args.input_format, args.viewers,
        args.ids,
    )
    for row in files.collect():
        print(f"{args.out}{row.file_suffix}: {row.records} records")


if __name__ == "__main__":
    main()
