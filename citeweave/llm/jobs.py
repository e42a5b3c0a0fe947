"""The operators applied to the tables of a folder.

Each function takes ``(spark, data_dir)``, reads whole tables from ``data_dir``
and returns the operator's full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm import (
    embedding_dedup,
    language_id,
    language_model,
    minhash_dedup,
    packing,
    personal_data,
    phrase_mining,
    secret_scan,
    sentence_pieces,
    url_filter,
    vector_search,
)
from citeweave.session import fresh_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones outside the held-out fold."""
    return language_id.identify_languages(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, scanned through a new ledger."""
    ledger = fresh_path(spark, "secret-ledger")
    return secret_scan.secrets_in_documents(read_table(spark, data_dir, "documents"), ledger)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, by fixed patterns and learnt contexts."""
    return personal_data.report_personal_data(read_table(spark, data_dir, "documents"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's URL is allowed or blocked, and by which rule."""
    return url_filter.page_verdicts(spark, read_table(spark, data_dir, "pages"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch and slot of every piece of every document."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 percent or more."""
    rule = minhash_dedup.Similarity(words=3, percent=85)
    return minhash_dedup.find_near_duplicates(read_table(spark, data_dir, "documents"), rule)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label that point almost the same way."""
    return embedding_dedup.find_near_duplicates(read_table(spark, data_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one, of all embeddings."""
    return vector_search.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def encoded_documents(spark: SparkSession, data_dir: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Every document's token count, with digests of its ids and of the text decoded from them.

    ``model`` is a file of the folder that the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], model)
    encoded = sentence_pieces.encode_texts(read_table(spark, data_dir, "documents"), path, decode=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-probability of every document under a model that leaves out a seventh of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = language_id.in_fold(F.col("doc_id"), 7, 2)
    scores = language_model.score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest collocations of every language of the documents."""
    return phrase_mining.mine_phrases(read_table(spark, data_dir, "documents"))
