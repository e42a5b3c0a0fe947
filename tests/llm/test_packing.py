"""Packing: optimal buckets by brute force, and the laws of batches."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from citeweave.llm.packing import bucket_lengths, pack_documents


def _padding(histogram, lengths):
    return sum(c * (min(x for x in lengths if x >= n) - n) for n, c in histogram.items())


@pytest.mark.parametrize("seed", range(6))
def test_buckets_need_the_least_padding(seed):
    rng = random.Random(seed)
    histogram = {n: rng.randint(1, 9) for n in rng.sample(range(1, 40), 8)}
    for k in (1, 2, 3, 8, 12):
        found = bucket_lengths(histogram, k)
        best = min(
            _padding(histogram, [*c, max(histogram)])
            for c in itertools.combinations(histogram, min(k, len(histogram)) - 1)
        )
        assert len(found) <= k and _padding(histogram, found) == best
    assert bucket_lengths({}, 3) == []


def test_every_token_has_one_place_within_the_budget(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 5, 9, 30, 99, 250])), "x", "y") for i in range(400)]
    docs = spark.createDataFrame([*rows, (None, "a b", "x", "y"), (7, None, "x", "y"), (7, "w " * 5000, "x", "y")],
                                 "doc_id long, text string, batch string, shard string")
    packed = pack_documents(docs, max_tokens=100, batch_tokens=250, n_buckets=4).collect()
    want = sum(len((t or "").split()) + 1 for _, t, *_ in [*rows, (0, "a b"), (0, None), (0, "w " * 5000)])
    assert sum(r.n_tokens for r in packed) == want
    assert all(0 < r.n_tokens <= r.bucket_tokens <= 100 for r in packed)
    slots = {(r.bucket_tokens, r.batch, r.slot) for r in packed}
    assert len(slots) == len(packed)
    for length in {r.bucket_tokens for r in packed}:
        sizes = {}
        for b, batch, _ in slots:
            if b == length:
                sizes[batch] = sizes.get(batch, 0) + 1
        assert sorted(sizes) == list(range(len(sizes)))
        assert all(n == 250 // length for batch, n in sizes.items() if batch < len(sizes) - 1)
        assert max(sizes.values()) <= 250 // length


def test_own_token_counts_and_an_empty_table(spark):
    docs = spark.range(5).select(F.col("id").alias("doc_id"))
    packed = pack_documents(docs, tokens=F.col("doc_id").cast("int"), max_tokens=3, batch_tokens=3)
    assert sorted((r.doc_id, r.start_token, r.n_tokens) for r in packed.collect()) == [
        (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 0, 3), (4, 3, 1)
    ]
    assert pack_documents(docs.where("false"), tokens=F.lit(1)).count() == 0
    with pytest.raises(ValueError):
        pack_documents(docs, tokens=F.lit(1), max_tokens=10, batch_tokens=5)
