"""Ingest dump files as they arrive into the papers and quarantine tables.

Each micro-batch salvages its dump files exactly as the batch ingest does and
writes the papers, quarantine and report tables partitioned by ``file_name``
with dynamic partition overwrite. A replayed batch rewrites the same file
partitions, and the stream's checkpoint records which files were taken, so
every file is processed exactly once however often the job stops and restarts.
There is no time window: late files are processed like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.schema import DUMP_FILE_SCHEMA, PAPER_COLUMNS
from citeweave.sources.dumps import dump_elements, ingest_report
from citeweave.streaming.state import file_stream, run_available


def _write_by_file(df: DataFrame, path: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .parquet(path)
    )


def ingest_batch(batch: DataFrame, papers_path: str, quarantine_path: str, report_path: str) -> None:
    """Salvage one batch of dump files into the three tables."""
    batch = batch.persist()
    els = dump_elements(batch).persist()
    ok = els.where(F.col("status") == "ok").select(
        *[F.col(f"record.{c}").alias(c) for c in PAPER_COLUMNS], "element_no", "file_name"
    )
    bad = els.where(F.col("status") == "rejected").select("element_no", F.col("text").alias("raw"), "file_name")
    _write_by_file(ok, papers_path)
    _write_by_file(bad, quarantine_path)
    _write_by_file(ingest_report(batch, els), report_path)
    els.unpersist()
    batch.unpersist()


def stream_ingest(
    spark: SparkSession,
    source: str,
    papers_path: str,
    quarantine_path: str,
    report_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest every dump file available under ``source``; return the report table.

    Report rows: ``file_name, records_ok, records_rejected``.
    """
    stream = file_stream(spark, source, DUMP_FILE_SCHEMA, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, papers_path, quarantine_path, report_path)

    run_available(stream, process, checkpoint)
    # file names are partition values, which would be read as numbers where they look like some
    report = spark.read.schema("records_ok long, records_rejected long, file_name string").parquet(report_path)
    return report.select("file_name", "records_ok", "records_rejected")
