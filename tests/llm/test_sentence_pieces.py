"""SentencePiece encoding and decoding against the library, and exact offsets."""

import os

import numpy as np
import pytest
import sentencepiece

from citeweave.llm.sentence_pieces import PieceModel, encode_texts

TEXTS = [
    "", " ", "  a  b \n c\td  ", "plain words, plain words", "é\x01😀 <s> </s>", "▁ x▁▁y", "\x00a", "日本語 テスト",
    "ab" * 4000 + " " * 40 + "end", "x" * 20_000,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_encodes_and_decodes_like_the_library(spark, path):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(len(TEXTS), None, "x"), (0, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = encode_texts(docs, path, decode=True).collect()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    assert len(found) == len(rows)
    for row in found:
        text = (TEXTS + [""])[row.doc_id]
        ids = library.encode(text, add_eos=True)
        assert row.ids == ids and row.decoded == library.decode(ids)
        # the pieces cover the text in order
        assert row.starts[:1] == [0] and row.ends[-1] == len(text.encode())
        assert row.starts[1:] == row.ends[:-1]


def test_decodes_ids_that_are_no_text(path):
    with open(path, "rb") as file:
        model = PieceModel(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    random = np.random.default_rng(4)
    lists = [random.integers(3, 300, 12).tolist() for _ in range(60)] + [[], [2], [259, 260]]
    found = model.decode(np.array([i for x in lists for i in x]), np.array([len(x) for x in lists]))
    assert found == [library.decode(x) for x in lists]


@pytest.mark.parametrize("text", ["ＡＢＣ  ① é ㌔", "  x   y  ", "é ﬁ\u3000 a", "­​", "㍿ ´a  ", "   ", "abc"])
def test_longest_prefix_normalisation_keeps_the_source(text):
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    model = PieceModel(library.serialized_model_proto())
    want, offsets = library.normalize(text, with_offsets=True)
    found, source = model.normalise(text.encode())
    places = [len(found[:i].encode()) for i in range(len(found) + 1)]
    assert found == want
    if found:
        assert [len(text.encode()[: source[p]].decode()) for p in places] == offsets
