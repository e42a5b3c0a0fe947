"""SentencePiece encoding that keeps source offsets, and decoding.

A text is normalised by taking, at each position, the longest prefix that the model's
compiled character map holds, while recording from which source byte every normalised
byte came. Normalised text is cut before each word's space mark, where no piece can
reach across; every distinct word is split into pieces once, and each piece is
projected through the recorded alignment to its bytes in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from citeweave.llm.words import text_slices

SPACE = "▁"
MARK = SPACE.encode()
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


class CharacterMap:
    """A model's compiled map from character sequences to replacements, a double-array trie."""

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], dtype="<u4").tolist()
        self.texts = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest key that begins at ``at``."""
        units, found = self.units, None
        node = self._first_child(units[0]) if units else 0
        for i in range(at, len(text) if units else at):
            node ^= text[i]
            unit = units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= self._first_child(unit)
            if unit >> 8 & 1:  # a key ends here and its value follows
                found = i + 1 - at, units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.texts[found[1] : self.texts.index(b"\0", found[1])]

    @staticmethod
    def _first_child(unit: int) -> int:
        return (unit >> 10) << ((unit & 1 << 9) >> 6)


class _Words(dict[str, int]):
    """Numbers words as they are first seen and remembers the new ones."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class PieceModel:
    """A SentencePiece model given as the content of its file."""

    MAX_WORDS = 400_000

    def __init__(self, content: bytes) -> None:
        self.content = content

    def __getstate__(self) -> bytes:
        return self.content

    def __setstate__(self, content: bytes) -> None:
        self.content = content

    @cached_property
    def proto(self) -> sentencepiece_model_pb2.ModelProto:
        model = sentencepiece_model_pb2.ModelProto()
        model.ParseFromString(self.content)
        return model

    @cached_property
    def characters(self) -> CharacterMap | None:
        compiled = self.proto.normalizer_spec.precompiled_charsmap
        return CharacterMap(compiled) if compiled else None

    @cached_property
    def splitter(self) -> sentencepiece.SentencePieceProcessor:
        """Splits text that is normalised already."""
        model = sentencepiece_model_pb2.ModelProto()
        model.CopyFrom(self.proto)
        model.normalizer_spec.precompiled_charsmap = b""
        model.normalizer_spec.name = "identity"
        model.normalizer_spec.add_dummy_prefix = False
        model.normalizer_spec.remove_extra_whitespaces = False
        return sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())

    @cached_property
    def word(self) -> re.Pattern[str]:
        """Parts of normalised text that no piece spans; all of it if some piece could."""
        spans = any(
            p.type == USER_DEFINED or re.search(f"[^{SPACE}]{SPACE}", p.piece) for p in self.proto.pieces
        ) or self.proto.trainer_spec.treat_whitespace_as_suffix
        return re.compile("(?s).+" if spans else f"{SPACE}*[^{SPACE}]+|{SPACE}+")

    @cached_property
    def surfaces(self) -> list[bytes]:
        """The bytes that each piece stands for when decoded."""
        return [
            bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE
            else b"" if p.type == CONTROL
            else self.proto.trainer_spec.unk_surface.encode() if p.type == UNKNOWN
            else p.piece.replace(SPACE, " ").encode()
            for p in self.proto.pieces
        ]

    def normalise(self, text: bytes) -> tuple[str, np.ndarray]:
        """Normalised text, and for each of its bytes and its end the source byte it came from."""
        spec = self.proto.normalizer_spec
        if not text:
            return "", np.zeros(1, np.int64)
        if self.characters is None and not spec.remove_extra_whitespaces:
            raw = np.frombuffer(text, np.uint8)
            source = np.repeat(np.arange(len(raw)), np.where(raw == 32, len(MARK), 1))
            result = text.decode().replace(" ", SPACE)
        else:
            parts, begins, at = [], [], 0
            tidy, after_space = spec.remove_extra_whitespaces, spec.remove_extra_whitespaces
            while at < len(text):
                hit = self.characters.longest(text, at) if self.characters else None
                if hit is None:
                    width = 1 + (text[at] >= 0xC0) + (text[at] >= 0xE0) + (text[at] >= 0xF0)
                    hit = width, text[at : at + width]
                new = hit[1]
                if after_space:
                    new = new.lstrip(b" ")
                if new:
                    after_space = tidy and new.endswith(b" ")
                    new = new.replace(b" ", MARK)
                    parts.append(new)
                    begins += [at] * len(new)
                at += hit[0]
            joined = b"".join(parts)
            end = at
            while tidy and joined.endswith(MARK):
                joined, end = joined[: -len(MARK)], begins[len(joined) - len(MARK)]
            if not joined:
                return "", np.zeros(1, np.int64)
            source, result = np.array(begins[: len(joined)]), joined.decode()
            text = text[:end]
        if spec.add_dummy_prefix:
            source, result = np.concatenate([np.full(len(MARK), source[0]), source]), SPACE + result
        return result, np.append(source, len(text))

    def encoder(self) -> Callable[[list[bytes]], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """A function from texts to all their ids, source starts and ends, and ids per text."""
        unknown = {i for i, p in enumerate(self.proto.pieces) if p.type == UNKNOWN}
        widths = np.array([1 if p.type == BYTE else len(p.piece.encode()) for p in self.proto.pieces])
        words, pieces, lengths, ends = _Words(), np.empty(0, np.int32), np.empty(0, np.int64), np.zeros(1, np.int64)

        def learn() -> None:
            nonlocal pieces, lengths, ends
            split = self.splitter.encode(words.new, num_threads=1)
            ids = np.array([i for word in split for i in word], np.int32)
            width = widths[ids] if len(ids) else np.empty(0, np.int64)
            at = 0
            for word, found in zip(words.new, split):
                if not unknown.isdisjoint(found):  # an unknown piece is as long as what it covers
                    proto = self.splitter.encode(word, out_type="immutable_proto")
                    width[at : at + len(found)] = [len(p.surface.encode()) for p in proto.pieces]
                at += len(found)
            pieces, lengths = np.concatenate([pieces, ids]), np.concatenate([lengths, width])
            ends = np.concatenate([ends, ends[-1] + np.cumsum([len(found) for found in split])])
            words.new = []

        def encode(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
            nonlocal words, pieces, lengths, ends
            if len(words) > self.MAX_WORDS:
                words, pieces, lengths, ends = _Words(), pieces[:0], lengths[:0], np.zeros(1, np.int64)
            numbers, per_text, sources = [], [], []
            for text in texts:
                normal, source = self.normalise(text)
                found = self.word.findall(normal)
                numbers += [words[w] for w in found]
                per_text.append(len(found))
                sources.append(source)
            if words.new:
                learn()
            chosen = np.array(numbers, np.int64)
            at = _ranges(ends[chosen], ends[chosen + 1] - ends[chosen])
            before = np.concatenate([[0], np.cumsum(ends[chosen + 1] - ends[chosen])])
            counts = np.diff(before[np.concatenate([[0], np.cumsum(per_text)])])
            # every text's alignment has one entry more than it has normalised bytes
            text_of = np.repeat(np.arange(len(texts)), counts)
            stop = np.cumsum(lengths[at]) + text_of
            source = np.concatenate(sources) if sources else np.empty(0, np.int64)
            return pieces[at], source[stop - lengths[at]], source[stop], counts

        return encode

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """Texts from their ids; ``counts`` says how many belong to each."""
        table = np.frombuffer(b"".join(self.surfaces), np.uint8)
        sizes = np.array([len(s) for s in self.surfaces])
        starts = np.concatenate([[0], np.cumsum(sizes)])[ids]
        raw = table[_ranges(starts, sizes[ids])].tobytes()
        ends = np.concatenate([[0], np.cumsum(sizes[ids])])[np.concatenate([[0], np.cumsum(counts)])]
        return [self._text(raw[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def _text(self, raw: bytes) -> str:
        spec = self.proto.normalizer_spec
        if spec.remove_extra_whitespaces:
            raw = raw.lstrip(b" ")
        elif spec.add_dummy_prefix and raw[:1] == b" ":
            raw = raw[1:]
        try:
            return raw.decode()
        except UnicodeDecodeError:
            # bytes that are no character count one by one
            return raw.decode("utf-8", "surrogateescape").translate({0xDC80 + i: "�" for i in range(128)})


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + size - 1`` of every range, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def _encode(model: PieceModel, end_id: int | None, decode: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values, pa.int32()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = model.encoder()
        for batch in batches:
            for first, raw, at in text_slices(batch.column("text")):
                content = raw.tobytes()
                ids, starts, ends, counts = encoder([content[a:b] for a, b in zip(at[:-1], at[1:])])
                if end_id is not None:
                    after = np.cumsum(counts)
                    ids, sizes = np.insert(ids, after, end_id), np.diff(at)
                    starts, ends, counts = np.insert(starts, after, sizes), np.insert(ends, after, sizes), counts + 1
                made = [batch.column("id").slice(first, len(counts)), lists(ids, counts), lists(starts, counts), lists(ends, counts)]
                names = ["id", "ids", "starts", "ends"]
                if decode:
                    made.append(pa.array(model.decode(ids, counts), pa.string()))
                    names.append("decoded")
                yield pa.record_batch(made, names=names)

    return encode


def encode_texts(
    docs: DataFrame,
    model_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    add_end: bool = True,
    decode: bool = False,
) -> DataFrame:
    """Encode every whole text: its id, ``ids``, and ``starts`` and ``ends`` of each piece.

    Offsets are bytes of the text's UTF-8, end exclusive; the pieces of a text cover it in
    order. With ``add_end`` an end id follows at the end of the text. With ``decode`` the column
    ``decoded`` holds the text that the ids give back. A null text counts as empty. The model
    file is read on the driver, so that only it needs the path.
    """
    with open(model_path, "rb") as file:
        model = PieceModel(file.read())
    end_id = model.splitter.eos_id() if add_end else None
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, ids array<int>, starts array<int>, ends array<int>" + ", decoded string" * decode
    texts = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
    return texts.mapInArrow(_encode(model, end_id, decode), schema).withColumnRenamed("id", id_col)
