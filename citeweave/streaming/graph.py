"""Keep degrees and component sizes of the closed graph current as papers arrive.

Papers arrive in any order; a reference becomes an edge once the cited paper
has arrived, whichever came first. Each micro-batch:

1. stores the batch's distinct paper ids and its references;
2. finds the closed edges the batch adds: its references to any paper seen so
   far, plus earlier references to papers first seen in this batch;
3. for degrees, stores those edges (degrees are their ends counted);
4. for components, merges the labels of the components the new edges join:
   the new edges are mapped to their ends' current labels, components of that
   small label graph are found, and relabelled vertices take the minimum.

All state lives in batch-partitioned tables (``citeweave.streaming.state``), so
a restart from the stream's checkpoint gives the same final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeweave.operators import components as C
from citeweave.operators import graph as G
from citeweave.operators.skew import lookup_join
from citeweave.schema import PAPER_SCHEMA
from citeweave.streaming.state import file_stream, latest_batch, read_batches, run_available, write_batch

IDS = T.StructType([T.StructField("paper_id", T.StringType()), T.StructField("vertex_id", T.LongType())])
REFS = T.StructType([T.StructField("src", T.LongType()), T.StructField("ref", T.StringType())])
EDGES = T.StructType([T.StructField("src", T.LongType()), T.StructField("dst", T.LongType())])
LABELS = T.StructType([T.StructField("id", T.LongType()), T.StructField("component", T.LongType())])


def _new_edges(spark: SparkSession, batch: DataFrame, state: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Store the batch's ids and references; return (new edges, first-seen ids)."""
    ids_path, refs_path = f"{state}/ids", f"{state}/refs"
    write_batch(G.paper_ids(batch), ids_path, batch_id)
    write_batch(G.cited_references(batch), refs_path, batch_id)
    prior_ids = read_batches(spark, ids_path, IDS, before=batch_id).select("paper_id").distinct()
    first_seen = read_batches(spark, ids_path, IDS, only=batch_id).join(prior_ids, "paper_id", "left_anti")
    known = read_batches(spark, ids_path, IDS, upto=batch_id).distinct()
    batch_refs = read_batches(spark, refs_path, REFS, only=batch_id)
    prior_refs = read_batches(spark, refs_path, REFS, before=batch_id)
    from_batch = lookup_join(batch_refs, known, "ref", "paper_id", "inner")
    to_first_seen = lookup_join(prior_refs, first_seen, "ref", "paper_id", "inner")
    edges = from_batch.unionByName(to_first_seen).select("src", F.col("vertex_id").alias("dst"))
    return edges, first_seen


def degrees_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state: str) -> None:
    """One micro-batch of the degree stream."""
    edges, _ = _new_edges(spark, batch, state, batch_id)
    write_batch(edges, f"{state}/edges", batch_id)


def current_degrees(spark: SparkSession, state: str) -> DataFrame:
    """Degrees of the closed graph of all papers so far: ``id, degree``."""
    edges = read_batches(spark, f"{state}/edges", EDGES)
    return G.degrees(edges)


def components_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state: str) -> None:
    """One micro-batch of the component stream."""
    edges, first_seen = _new_edges(spark, batch, state, batch_id)
    edges = edges.checkpoint(eager=True)
    labels_path = f"{state}/labels"
    prev = latest_batch(spark, labels_path, LABELS, before=batch_id)
    fresh = first_seen.select(F.col("vertex_id").alias("id")).distinct().join(prev, "id", "left_anti")
    current = prev.unionByName(fresh.select("id", F.col("id").alias("component")))
    ends = current.select("id", "component")
    with_src = lookup_join(edges, ends, "src", "id", "inner").withColumnRenamed("component", "a")
    both = lookup_join(with_src, ends, "dst", "id", "inner").withColumnRenamed("component", "b")
    joins = both.where(F.col("a") != F.col("b")).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    groups = joins.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    merged = C.connected_components(groups, joins).select(
        F.col("id").alias("old"), F.col("component").alias("new")
    )
    relabelled = lookup_join(current, merged, "component", "old", "left").select(
        "id", F.coalesce(F.col("new"), F.col("component")).alias("component")
    )
    write_batch(relabelled, labels_path, batch_id)


def current_component_sizes(spark: SparkSession, state: str) -> DataFrame:
    """Component sizes of the closed graph of all papers so far."""
    labels = latest_batch(spark, f"{state}/labels", LABELS, before=2**62)
    return C.component_sizes(labels)


def stream_degrees(
    spark: SparkSession, source: str, state: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the degree stream over papers available under ``source``; return degrees."""
    stream = file_stream(spark, source, PAPER_SCHEMA, max_files_per_trigger)
    run_available(stream, lambda df, bid: degrees_batch(spark, df, bid, state), checkpoint)
    return current_degrees(spark, state)


def stream_component_sizes(
    spark: SparkSession, source: str, state: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the component stream over papers available under ``source``; return sizes."""
    stream = file_stream(spark, source, PAPER_SCHEMA, max_files_per_trigger)
    run_available(stream, lambda df, bid: components_batch(spark, df, bid, state), checkpoint)
    return current_component_sizes(spark, state)

