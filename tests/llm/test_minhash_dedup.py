"""Near-duplicate documents against links found by comparing all pairs."""

import itertools
import random
import re

import pytest

from citeweave.llm.minhash_dedup import Similarity, drop_near_duplicates, find_near_duplicates

SCHEMA = "doc_id long, text string, id string, digest string"


def _documents():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randint(4, 160))]
        texts.append(base)
        for _ in range(rng.randint(0, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(copy)
    rows = [" ".join(t) for t in texts] + ["", None, " \t\n", "one", "ONE", "one two", "two one", "ten words " * 9000]
    rng.shuffle(rows)
    return [(3 * i + 5, t, "x", "y") for i, t in enumerate(rows)]


def _shingles(text, n):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set())


def _components(rows, n, percent):
    sets = {i: _shingles(t, n) for i, t, *_ in rows}
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {i: low if x == high else x for i, x in label.items()}
    return sets, label


@pytest.mark.parametrize("words,percent,block", [(3, 85, 1000), (5, 80, 3)])
def test_groups_equal_those_of_all_pairs(spark, words, percent, block):
    rows = _documents()
    sets, label = _components(rows, words, percent)
    docs = spark.createDataFrame(rows, SCHEMA)
    found = find_near_duplicates(docs, Similarity(words, percent), block_docs=block).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == {
        (i, len(sets[i]), label[i], i == label[i]) for i in sets
    }
    assert len(found) == len(rows)


def test_keeps_one_of_each_group_and_the_columns(spark):
    text = " ".join(f"v{i}" for i in range(60))
    rows = [(4, text, "a", "b"), (2, text, "a", "b"), (9, text + " more", "a", "b"), (5, None, None, None), (None, text, "a", "b")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {2, 5, None}
    assert drop_near_duplicates(docs.where("false")).count() == 0


def test_band_length_follows_the_threshold():
    assert Similarity(3, 85).band_rows == 8
    assert Similarity(5, 80).band_rows < 8
