"""Streams over papers arriving in several files, with a stop and restart."""

import os

from citeweave.operators import components as C
from citeweave.operators import graph as G
from citeweave.sources.dumps import ingest_dumps
from citeweave.streaming.graph import stream_component_sizes, stream_degrees
from citeweave.streaming.ingest import stream_ingest


def split_into_files(df, folder, n):
    """Write ``df`` as ``n`` separate arrival files, one folder write each."""
    parts = df.randomSplit([1.0] * n, seed=5)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{folder}/arrival-{i}")
    return len(parts)


def test_degree_and_component_streams_match_batch(spark, data_root, scratch):
    papers = spark.read.parquet(os.path.join(data_root, "sf0.001", "papers.parquet"))
    landing = f"{scratch}/landing"
    split_into_files(papers, landing, 4)
    # Run on the first two arrivals, stop, then restart on all four.
    early = f"{landing}/arrival-[01]/*.parquet"
    every = f"{landing}/arrival-*/*.parquet"
    stream_degrees(spark, early, f"{scratch}/deg", f"{scratch}/deg-ck", max_files_per_trigger=1)
    got = stream_degrees(spark, every, f"{scratch}/deg", f"{scratch}/deg-ck", max_files_per_trigger=1)
    want = G.degrees(G.citation_edges(papers))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))

    stream_component_sizes(spark, early, f"{scratch}/cc", f"{scratch}/cc-ck", max_files_per_trigger=1)
    got = stream_component_sizes(spark, every, f"{scratch}/cc", f"{scratch}/cc-ck", max_files_per_trigger=1)
    want = C.component_sizes(C.graph_components(G.closed_graph(papers)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_ingest_stream_matches_batch(spark, data_root, scratch):
    dumps = spark.read.parquet(os.path.join(data_root, "sf0.1", "dump_files.parquet"))
    landing = f"{scratch}/landing"
    for row in dumps.select("file_name").collect():
        dumps.where(dumps.file_name == row.file_name).coalesce(1).write.parquet(f"{landing}/{row.file_name}")
    args = (f"{scratch}/p", f"{scratch}/q", f"{scratch}/r", f"{scratch}/ck")
    stream_ingest(spark, f"{landing}/*/*.parquet", *args, max_files_per_trigger=1)
    got = stream_ingest(spark, f"{landing}/*/*.parquet", *args, max_files_per_trigger=1)
    want = ingest_dumps(dumps, f"{scratch}/bp", f"{scratch}/bq")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert spark.read.parquet(f"{scratch}/p").count() == spark.read.parquet(f"{scratch}/bp").count()


def test_degree_stream_survives_a_failed_batch(spark, data_root, scratch):
    from citeweave.schema import PAPER_SCHEMA
    from citeweave.streaming.graph import degrees_batch
    from citeweave.streaming.state import file_stream, run_available

    papers = spark.read.parquet(os.path.join(data_root, "sf0.001", "papers.parquet"))
    landing = f"{scratch}/landing"
    split_into_files(papers, landing, 3)
    source = f"{landing}/arrival-*/*.parquet"
    state, ck = f"{scratch}/state", f"{scratch}/ck"

    def crash_after_writing(df, batch_id):
        # A made-up failure: the batch's state is written, its commit is not.
        degrees_batch(spark, df, batch_id, state)
        if batch_id == 1:
            raise RuntimeError("simulated executor loss")

    try:
        run_available(file_stream(spark, source, PAPER_SCHEMA, 1), crash_after_writing, ck)
    except Exception:
        pass
    got = stream_degrees(spark, source, state, ck, max_files_per_trigger=1)
    want = G.degrees(G.citation_edges(papers))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_ingest_stream_survives_a_failed_batch(spark, data_root, scratch):
    from citeweave.schema import DUMP_FILE_SCHEMA
    from citeweave.streaming.ingest import ingest_batch
    from citeweave.streaming.state import file_stream, run_available

    dumps = spark.read.parquet(os.path.join(data_root, "sf0.1", "dump_files.parquet"))
    landing = f"{scratch}/landing"
    for row in dumps.select("file_name").collect():
        dumps.where(dumps.file_name == row.file_name).coalesce(1).write.parquet(f"{landing}/{row.file_name}")
    source = f"{landing}/*/*.parquet"
    tables = (f"{scratch}/p", f"{scratch}/q", f"{scratch}/r")

    def crash_after_writing(df, batch_id):
        # A made-up failure: the batch's tables are written, its commit is not.
        ingest_batch(df, *tables)
        if batch_id == 1:
            raise RuntimeError("simulated executor loss")

    try:
        run_available(file_stream(spark, source, DUMP_FILE_SCHEMA, 1), crash_after_writing, f"{scratch}/ck")
    except Exception:
        pass
    got = stream_ingest(spark, source, *tables, f"{scratch}/ck", max_files_per_trigger=1)
    want = ingest_dumps(dumps, f"{scratch}/bp", f"{scratch}/bq")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert spark.read.parquet(f"{scratch}/p").count() == spark.read.parquet(f"{scratch}/bp").count()
    assert spark.read.parquet(f"{scratch}/q").count() == spark.read.parquet(f"{scratch}/bq").count()


def test_file_names_that_look_like_numbers_stay_text(spark, scratch):
    spark.createDataFrame([("007", "[{}]"), ("010", "[]")], "file_name string, body string").write.parquet(f"{scratch}/in")
    got = stream_ingest(spark, f"{scratch}/in/*.parquet", *(f"{scratch}/{x}" for x in ("p", "q", "r", "ck")))
    assert sorted(map(tuple, got.collect())) == [("007", 1, 0), ("010", 0, 0)]
