"""Phrases and scores equal a plain count, whichever way a phrase is counted."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from citeweave.llm.phrase_mining import mine_phrases
from citeweave.llm.tries import ROOT, build_trie


def plain_phrases(rows, min_count, inside_percent, top):
    found = []
    for lang in {r[0] or "und" for r in rows}:
        f = Counter()
        for own, text, *_ in rows:
            if (own or "und") == lang:
                text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
                for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
                    words = re.findall(r"[^\x20\x09]+", piece)
                    f.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
        total = sum(n for p, n in f.items() if len(p) == 1)
        rows_of_lang = []
        for p, a in f.items():
            if len(p) > 1 and a >= min_count:
                longer = [f[q] for q in f if len(q) == 3 and len(p) == 2 and p in (q[:2], q[1:]) and f[q] >= min_count]
                if not any(100 * n >= inside_percent * a for n in longer):
                    score, cut = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                    rows_of_lang.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows_of_lang)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(found)


def texts(n_texts=120, seed=3):
    """Made-up texts over few words, with end marks, odd blanks, capitals and accents."""
    rng = random.Random(seed)
    words = ["The", "the", "of", "New", "York", "é", "É", "in", "vitro", "x\x1fy", "数据", "a"]
    blanks = [" "] * 20 + ["\t", "  ", ". ", ",", "\n", "\x0b", "?! ", ";"]
    made = [("en", None), (None, ""), ("de", " .,\n"), ("fr", "mot")]
    for _ in range(n_texts):
        text = "".join(rng.choice(words[: rng.randint(3, 12)]) + rng.choice(blanks) for _ in range(rng.randint(0, 60)))
        made.append((rng.choice(["en", "en", "de", None]), text))
    return made


@pytest.mark.parametrize("sample_docs", [1, 50, 20_000])
def test_phrases_equal_a_plain_count(spark, sample_docs):
    rows = [(lang, text, 0) for lang, text in texts()]
    table = spark.createDataFrame(rows, "lang string, text string, n long").repartition(5)
    found = mine_phrases(table, min_count=5, top=40, sample_docs=sample_docs)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == plain_phrases(rows, 5, 50, 40)


def test_an_empty_table_has_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_a_trie_knows_its_sequences_and_no_others():
    rng = np.random.default_rng(1)
    sequences = np.minimum(rng.zipf(1.3, (5000, 3)) - 1, 3000)
    sequences[::2, 2] = -1
    trie = build_trie(sequences)
    known = {tuple(s[:k]) for s in sequences.tolist() for k in (1, 2, 3)}
    tried = np.minimum(rng.zipf(1.3, (5000, 3)) - 1, 3000)
    states, reached = np.full(len(tried), ROOT, np.int32), {}
    for k in range(3):
        states = trie.advance(states, tried[:, k])
        for row, state in zip(tried[:, : k + 1].tolist(), states.tolist()):
            assert (state > 0) == (tuple(row) in known)
            if state:
                assert reached.setdefault(state, row) == row
