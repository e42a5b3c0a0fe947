"""From raw documents to packed training batches.

``run(spark, data_dir)`` reads the ``documents`` table of a folder and applies the
stages in order. Each stage works on all that the one before kept; its result is
written to the shared checkpoint folder and read again, so that a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from citeweave.llm.jobs import read_table
from citeweave.llm.language_id import keep_identified
from citeweave.llm.minhash_dedup import drop_near_duplicates
from citeweave.llm.packing import pack_documents
from citeweave.llm.personal_data import redact_documents
from citeweave.session import fresh_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the language found; documents without a clear one go."""
    return keep_identified(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word shingles."""
    return drop_near_duplicates(docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind; no document goes."""
    return redact_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document, in pieces if long, into padded batches."""
    return pack_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("identify_language", identify_language),
    ("remove_near_duplicates", remove_near_duplicates),
    ("remove_personal_data", remove_personal_data),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batches of the whole ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, f"corpus-{name.replace('_', '-')}")
        made = stage(spark, docs, data_dir)
        made.write.parquet(path)
        docs = spark.read.schema(made.schema).parquet(path)
    return docs
