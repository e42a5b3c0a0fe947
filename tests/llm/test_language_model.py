"""N-gram scores against a plain version; probabilities that sum to one."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from citeweave.llm.jobs import document_likelihoods
from citeweave.llm.language_model import NGramModel, score_texts


def _tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) + ["</s>"]


class Plain:
    def __init__(self, texts, order, prior):
        self.order, self.prior, self.grams = order, prior, Counter()
        for text in texts:
            tokens = _tokens(text)
            self.grams[("<s>",)] += 1
            for i in range(len(tokens)):
                for n in range(order):
                    if i - n >= -1:
                        self.grams[tuple((["<s>"] + tokens)[i + 1 - n : i + 2])] += 1
        singles = {g: c for g, c in self.grams.items() if len(g) == 1 and g != ("<s>",)}
        self.total, self.words = sum(singles.values()), len(singles)

    def p(self, state, word):
        if not state:
            return (self.grams[(word,)] + 1) / (self.total + self.words + 1)
        lower = self.p(state[1:], word)
        return (self.grams[(*state, word)] + self.prior * lower) / (self.grams[state] + self.prior)

    def score(self, text):
        tokens = ["<s>"] + _tokens(text)
        return sum(
            math.log10(self.p(tuple(tokens[max(0, i - self.order + 1) : i]), tokens[i])) for i in range(1, len(tokens))
        )


@pytest.mark.parametrize("order,unit", [(1, 1 << 20), (2, 700), (3, 2000)])
def test_scores_equal_a_plain_model(spark, order, unit):
    rng = random.Random(order)
    texts = {i: " ".join(rng.choice(["aa", "b", "c", "D", "e", "f"]) for _ in range(rng.randint(0, 40))) for i in range(90)}
    texts |= {90: None, 91: "", 92: "unseen words", 93: "b c " * 4000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, unit string")
    found = score_texts(docs, F.col("doc_id") % 7 != 1, NGramModel(order, 3.0), unit_bytes=unit).collect()
    plain = Plain([t for i, t in texts.items() if i % 7 != 1], order, 3.0)
    assert len(found) == len(texts)
    for row in found:
        tokens = _tokens(texts[row.doc_id])
        assert row.n_tokens == len(tokens) and row.train_tokens == plain.total
        assert row.n_known == sum(plain.grams[(t,)] > 0 for t in tokens)
        assert row.base_score == pytest.approx(sum(math.log10(plain.p((), t)) for t in tokens))
        assert row.score == pytest.approx(plain.score(texts[row.doc_id]))
    seen = {g[0] for g in plain.grams if len(g) == 1} - {"<s>"}
    for state in [()] if order == 1 else [(), ("aa",), ("<s>",)]:
        assert sum(plain.p(state, w) for w in [*seen, "never"]) == pytest.approx(1)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(docs, F.lit(True)).count() == 0


def test_documents_are_scored_with_two_words_of_context(spark, scratch):
    rows = [(i, "a b c " * 30 if i % 2 else "x b d " * 30) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = document_likelihoods(spark, scratch).collect()
    plain = Plain([dict(rows)[r.doc_id] for r in found if not r.held_out], 3, 200.0)
    assert len(found) == 40 and any(r.held_out for r in found)
    assert all(r.score == pytest.approx(plain.score(dict(rows)[r.doc_id])) for r in found)
