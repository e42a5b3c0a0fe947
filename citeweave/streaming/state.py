"""Batch-partitioned state tables for exactly-once ``foreachBatch`` jobs.

Each micro-batch writes its results into partition ``batch=<id>`` of Parquet
tables with dynamic partition overwrite. Structured Streaming replays a batch
with the same id and the same input after a failure, and the replay rewrites
exactly that partition, so nothing is lost or counted twice. A batch reads only
partitions of earlier batches, which were committed before it started.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("batch", T.LongType())])


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch=batch_id`` of the table at ``path``."""
    (
        df.withColumn("batch", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


def read_batches(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    before: int | None = None,
    upto: int | None = None,
    only: int | None = None,
) -> DataFrame:
    """Rows of the table at ``path``: all, or of batches ``< before``,
    ``<= upto`` or ``== only`` (pruned to those partitions)."""
    try:
        df = spark.read.schema(with_batch(schema)).parquet(path)
    except AnalysisException:
        df = spark.createDataFrame([], with_batch(schema))
    if before is not None:
        df = df.where(F.col("batch") < before)
    if upto is not None:
        df = df.where(F.col("batch") <= upto)
    if only is not None:
        df = df.where(F.col("batch") == only)
    return df.drop("batch")


def latest_batch(spark: SparkSession, path: str, schema: T.StructType, before: int) -> DataFrame:
    """Rows of the newest batch partition below ``before`` (a snapshot table)."""
    try:
        df = spark.read.schema(with_batch(schema)).parquet(path).where(F.col("batch") < before)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    newest = df.agg(F.max("batch")).first()[0]
    if newest is None:
        return spark.createDataFrame([], schema)
    return df.where(F.col("batch") == newest).drop("batch")


def run_available(stream: DataFrame, process, checkpoint: str):
    """Process everything available now in micro-batches, then stop."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder or a glob) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
