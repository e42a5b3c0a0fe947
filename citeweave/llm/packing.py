"""Packing documents into padded batches with little waste.

A histogram of lengths over all documents is small however many there are.
Dynamic programming over it chooses the bucket lengths that need the least padding;
inside each bucket, batches fill up to a token budget.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from citeweave.session import fresh_path

WORD = r"[^\x20\x09-\x0D]+"


def bucket_lengths(histogram: dict[int, int], n_buckets: int) -> list[int]:
    """The at most ``n_buckets`` padded lengths that minimise total padding.

    ``histogram`` maps lengths to counts. A bucket's length is its longest member's,
    so only lengths that occur are candidates. Quadratic in the distinct lengths.
    """
    lengths = np.array(sorted(histogram), dtype=np.int64)
    if not len(lengths):
        return []
    rows = np.concatenate([[0], np.cumsum([histogram[int(n)] for n in lengths])]).astype(np.float64)
    # the tokens of a bucket are the same however it is padded: least padded size is least padding
    best = lengths * rows[1:]
    choice = [np.zeros(len(lengths), dtype=np.int64)]
    for _ in range(1, min(n_buckets, len(lengths))):
        cost, cut = best.copy(), np.zeros(len(lengths), dtype=np.int64)
        for j in range(1, len(lengths)):
            options = best[:j] + lengths[j] * (rows[j + 1] - rows[1 : j + 1])
            i = int(options.argmin())
            if options[i] < cost[j]:
                cost[j], cut[j] = options[i], i + 1
        best = cost
        choice.append(cut)
    found, j = [], len(lengths)
    for cut in reversed(choice):
        if j == 0:
            break
        found.append(int(lengths[j - 1]))
        j = int(cut[j - 1])
    return sorted(found)


def word_tokens(text: Column) -> Column:
    """Tokens of a text: its words and an end token."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)) + 1


def pack_documents(
    docs: DataFrame,
    tokens: Column | None = None,
    id_col: str = "doc_id",
    max_tokens: int = 4096,
    batch_tokens: int = 65_536,
    n_buckets: int = 16,
) -> DataFrame:
    """Assign every token of every document to a place in a padded batch.

    ``tokens`` gives a row's token count, by default words and an end token; null
    and negative counts are 0, and such rows get no place. Documents over
    ``max_tokens`` are cut into pieces of that size. Returns one row per piece:
    ``doc_id``, ``piece``, ``start_token``, ``n_tokens``, ``bucket_tokens`` (the length
    it is padded to), ``batch`` (numbered within the bucket) and ``slot``. Each batch
    of a bucket holds ``batch_tokens // bucket_tokens`` pieces, the last one perhaps
    fewer. Repeated ids are separate documents.
    """
    if not 0 < max_tokens <= batch_tokens:
        raise ValueError("max_tokens must be positive and at most batch_tokens")
    spark = docs.sparkSession
    count = F.greatest(F.coalesce(word_tokens(F.col("text")) if tokens is None else tokens, F.lit(0)), F.lit(0))
    path = fresh_path(spark, "piece-lengths")
    docs.select(F.col(id_col).alias("doc_id"), count.cast("long").alias("total")).where("total > 0").write.parquet(path)
    id_type = docs.schema[id_col].dataType.simpleString()
    totals = spark.read.schema(f"doc_id {id_type}, total long").parquet(path)
    starts = F.sequence(F.lit(0).cast("long"), F.col("total") - 1, F.lit(max_tokens).cast("long"))
    pieces = totals.select("doc_id", "total", F.posexplode(starts).alias("piece", "start_token")).select(
        "doc_id", "piece", "start_token",
        F.least(F.col("total") - F.col("start_token"), F.lit(max_tokens)).cast("int").alias("n_tokens"),
    )
    # at most max_tokens rows
    histogram = {r["n_tokens"]: r["count"] for r in pieces.groupBy("n_tokens").count().collect()}
    lengths = bucket_lengths(histogram, n_buckets) or [max_tokens]
    bucket = F.array_min(F.filter(F.array(*map(F.lit, lengths)), lambda n: n >= F.col("n_tokens")))
    # As many shards as rows in each: a place is the shard's offset and the rank inside it.
    shards = math.isqrt(sum(histogram.values())) + 1
    placed = pieces.withColumns({
        "bucket_tokens": bucket,
        "shard": F.pmod(F.xxhash64(F.col("doc_id").cast("string"), "piece"), F.lit(shards)),
    })
    before = Window.partitionBy("bucket_tokens").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("bucket_tokens", "shard").count().select(
        "bucket_tokens", "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")
    )
    inside = Window.partitionBy("bucket_tokens", "shard").orderBy("doc_id", "piece")
    rank = F.col("offset") + F.row_number().over(inside) - 1
    capacity = F.floor(F.lit(batch_tokens) / F.col("bucket_tokens"))
    return placed.join(offsets, ["bucket_tokens", "shard"]).withColumn("rank", rank).select(
        "doc_id", "piece", "start_token", "n_tokens", "bucket_tokens",
        F.floor(F.col("rank") / capacity).alias("batch"), (F.col("rank") % capacity).cast("int").alias("slot"),
    )
