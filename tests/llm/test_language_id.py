"""Language identification: held-out accuracy, odd rows, and the filtering stage."""

import random

from pyspark.sql import functions as F

from citeweave.llm import language_id

# Word endings of three languages made up for the test.
ENDINGS = {"xa": ["ato", "ino", "elle", "ia"], "xb": ["ung", "heit", "sch", "tz"], "xc": ["tion", "ing", "ed", "ly"]}
SCHEMA = "doc_id long, text string, lang string, _lang string, score string"


def _text(rng: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(rng.choice(ENDINGS[lang]) for _ in range(rng.randint(1, 3))) for _ in range(words))


def _docs(spark, n=240):
    rng = random.Random(1)
    rows = [(i, _text(rng, lang, rng.randint(30, 300)), lang, "x", "y") for i in range(n) for lang in [rng.choice("abc")] for lang in ["x" + lang]]
    odd = [(1000, None, "xa", None, None), (1001, "", "xa", None, None), (1002, "12 34 !!", "xb", None, None),
           (1003, "ato " * 60_000, None, None, None), (1003, "ato " * 60_000, None, None, None)]
    return spark.createDataFrame(rows + odd, SCHEMA)


def test_predicts_held_out_languages(spark):
    docs = _docs(spark)
    found = language_id.identify_languages(docs)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score", "rejected"]
    rows = found.join(docs.select("doc_id", "lang", "text").distinct(), "doc_id").collect()
    held_out = [r for r in rows if r.held_out and r.doc_id < 1000]
    assert len(held_out) > 30
    assert sum(r.lang_pred == r.lang for r in held_out) >= 0.95 * len(held_out)
    assert all(0 <= r.score <= 1 for r in rows)
    odd = {r.doc_id: r for r in rows if r.doc_id >= 1000}
    assert all(odd[i].lang_pred == "und" and odd[i].rejected for i in (1000, 1001, 1002))
    assert odd[1003].lang_pred in ENDINGS and len(rows) == 245


def test_keeps_clear_documents_and_their_columns(spark):
    docs = _docs(spark)
    kept = language_id.keep_identified(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert set(range(240)) <= ids and not ids & {1000, 1001, 1002}


def test_rejects_ties_and_keeps_clean_texts_of_every_length(spark):
    rng = random.Random(2)
    lengths = [30, 60, 200, 1000, 1900, 3000, 9000]
    clean = [(2000 + i, _text(rng, lang, n)[:n], lang, None, None) for i, (n, lang) in enumerate((n, x) for n in lengths for x in ENDINGS)]
    # random characters that no dictionary holds, made up for the test
    foreign = [(3000 + i, "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(n // 3)), "xb", None, None) for i, n in enumerate(lengths)]
    docs = _docs(spark)
    profiles = language_id.train_profiles(docs)
    more = spark.createDataFrame(clean + foreign, SCHEMA)
    found = more.select("doc_id", "lang", language_id.predict_language(F.col("text"), profiles).alias("p")).collect()
    assert {r.doc_id for r in found if r.p.rejected} == {row[0] for row in foreign}
    assert all(r.p.lang_pred == r.lang for r in found if r.doc_id < 3000)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in language_id.identify_languages(docs).select("lang_pred", "score").collect()] == [("und", 0.0)]
    assert language_id.keep_identified(docs.where(F.lit(False))).count() == 0
