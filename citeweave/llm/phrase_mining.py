"""Collocations: phrases of two or three words that occur together more often than by chance.

Phrases are counted level by level, and only where they can still be frequent: a phrase
needs frequent parts. Phrases that are common in a bounded sample of the texts go into a
double-array trie, which every task receives. All positions of a batch advance through it
together, a word at a time, and a count over the states they reach gives the occurrences
of all those phrases; the counts of all tasks are summed. Phrases outside the trie, most of
them rare, are counted by a shuffle, so the result doesn't depend on the sample, and what
is sent to the tasks has a fixed size for any number of texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave.llm.tries import MAX_SYMBOLS, ROOT, DoubleArrayTrie, build_trie
from citeweave.llm.words import mix, text_slices, word_hashes
from citeweave.operators.skew import hot_key_list, lookup_join
from citeweave.session import fresh_path

UNKNOWN = "und"
SAMPLE_DOCS, TRIE_PHRASES, FILTER_BITS = 20_000, MAX_SYMBOLS // 3, 1 << 26
#: Words with so many occurrences are joined without shuffling their phrases.
HOT_COUNT = 20_000
#: Words that a task counts at once.
CHUNK_WORDS = 1 << 19
#: Bytes of text that are cut into words at once.
SLICE_BYTES = 1 << 19
#: Rows that a task hands over at once.
ROWS_AT_ONCE = 1 << 16

_ENDS = np.zeros(256, bool)
_ENDS[list(b".,;:!?\n\v\f\r")] = True
_BLANK = _ENDS.copy()
_BLANK[list(b" \t")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER[_BLANK] = 32


@dataclass(frozen=True)
class Words:
    """The words of consecutive texts: a key for language and word, and whether the piece goes on.

    ``joined[i]`` tells that word ``i`` follows word ``i - 1`` without an end mark between them.
    ``start`` and ``end`` are byte positions in ``raw``, where A-Z are lower-cased.
    """

    keys: np.ndarray
    joined: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    raw: bytes


def language_words(batch: pa.RecordBatch) -> Iterator[Words]:
    """The words of a batch with ``lang`` and ``text``, a part of the text at a time."""
    langs = batch.column("lang").dictionary_encode()
    seeds = [int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little") for v in langs.dictionary.to_pylist()]
    seeds = np.array(seeds, np.uint64)[langs.indices.to_numpy()]
    for first, raw, at in text_slices(batch.column("text"), SLICE_BYTES):
        text = _LOWER[raw]
        hashes, counts = word_hashes(text, at)
        inside = np.concatenate([[False], ~_BLANK[raw], [False]])
        row_starts = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(raw))]
        opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        opens[row_starts] |= inside[1:-1][row_starts]
        closes[row_starts - 1] |= inside[1:-1][row_starts - 1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        row = np.repeat(np.arange(len(counts)), counts)
        piece = np.cumsum(_ENDS[raw], dtype=np.int64)[start] + row
        joined = np.zeros(len(start), bool)
        joined[1:] = piece[1:] == piece[:-1]
        yield Words(mix(hashes + seeds[first + row]), joined, first + row, start, end, text.tobytes())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in language_words(batch):
            keys, at, n = np.unique(words.keys, return_index=True, return_counts=True)
            spelt = [words.raw[s:e] for s, e in zip(words.start[at].tolist(), words.end[at].tolist())]
            yield pa.record_batch(
                [batch.column("lang").take(pa.array(words.row[at])), pa.array(keys.view(np.int64)),
                 pa.array(spelt, pa.binary()).cast(pa.string()), pa.array(n)],
                names=["lang", "key", "word", "n"],
            )


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word keys and joints of many texts at once."""
    held, size = [], 0
    for batch in batches:
        for words in language_words(batch):
            held.append((words.keys, words.joined))
            size += len(words.keys)
            if size >= CHUNK_WORDS:
                yield tuple(np.concatenate(part) for part in zip(*held))
                held, size = [], 0
    if size:
        yield tuple(np.concatenate(part) for part in zip(*held))


@dataclass(frozen=True)
class KeyFilter:
    """A bitmap of fixed size that knows every key put in, and few others."""

    bits: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, bits: int = FILTER_BITS) -> KeyFilter:
        """The filter of the ``key`` column; brings at most ``bits / 64`` numbers to the driver."""
        place = F.pmod("key", F.lit(bits))
        words = keys.groupBy((place / 64).cast("int").alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(pmod(key, {bits}) % 64))")).alias("bits"))
        found, table = words.toArrow(), np.zeros(bits // 64, np.int64)
        table[found.column("at").to_numpy()] = found.column("bits").to_numpy()
        return cls(table)

    def has(self, keys: np.ndarray) -> np.ndarray:
        place = keys.view(np.int64) % (len(self.bits) * 64)
        return self.bits[place >> 6] >> (place & 63) & 1 == 1


@dataclass(frozen=True)
class CommonPhrases:
    """A trie over word keys."""

    symbols: np.ndarray
    trie: DoubleArrayTrie

    @classmethod
    def of(cls, phrases: np.ndarray) -> CommonPhrases:
        """``phrases`` holds rows of three word keys, the last 0 in phrases of two."""
        symbols = np.unique(phrases[phrases != 0])
        codes = np.where(phrases == 0, -1, np.searchsorted(symbols, phrases))
        return cls(symbols, build_trie(codes))

    def states(self, keys: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the phrases of two and of three words that start at each position, their state or 0."""
        if not len(self.symbols):
            return np.zeros(len(keys), np.int32), np.zeros(len(keys), np.int32)
        codes = np.minimum(np.searchsorted(self.symbols, keys), len(self.symbols) - 1)
        known = self.symbols[codes] == keys
        states, reached = np.where(known, np.int32(ROOT), np.int32(0)), []
        for word in range(3):
            if word:
                states = np.where(_ahead(joined & known, word), states, 0)
            states = self.trie.advance(states, _ahead(codes, word))
            reached.append(states)
        return reached[1], reached[2]


def _ahead(values: np.ndarray, steps: int) -> np.ndarray:
    """The value ``steps`` positions on; 0 or False beyond the end."""
    moved = np.zeros_like(values)
    moved[: max(len(values) - steps, 0)] = values[steps:]
    return moved


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(3) + second)


PHRASES = "a long, b long, c long, n long"


def _phrases(keys: np.ndarray, at: np.ndarray, width: int, n: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Phrases that start at the positions ``at``, with their counts; ``c`` is 0 in phrases of two."""
    for first in range(0, len(at), ROWS_AT_ONCE):
        some = slice(first, first + ROWS_AT_ONCE)
        words = [keys[at[some] + i] if i < width else np.zeros(len(at[some]), np.uint64) for i in range(3)]
        yield pa.record_batch([*[pa.array(w.view(np.int64)) for w in words], pa.array(n[some].astype(np.int64))], names=["a", "b", "c", "n"])


def _count_phrases(width: int, common, parts) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Occurrences of phrases of ``width`` words whose parts pass the filter ``parts``.

    ``common`` and ``parts`` are broadcast; without a trie all phrases are counted one by one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, joined in _chunks(batches):
            pairs = pair_keys(keys, _ahead(keys, 1))
            whole = _ahead(joined, 1) if width == 2 else _ahead(joined, 1) & _ahead(joined, 2)
            if parts is not None:
                possible = parts.value.has(keys if width == 2 else pairs)
                whole &= possible & _ahead(possible, 1)
            if common is not None:
                states = common.value.states(keys, joined)[width - 2]
                # states are small numbers: counting them needs no sorting
                n, at = np.bincount(states), np.zeros(int(states.max(initial=0)) + 1, np.int64)
                at[states] = np.arange(len(states))
                accepted = np.flatnonzero(n[1:]) + 1
                yield from _phrases(keys, at[accepted], width, n[accepted])
                whole &= states == 0
            at = np.flatnonzero(whole)
            marks = pairs[at] if width == 2 else pair_keys(pairs[at], keys[at + 2])
            _, first, n = np.unique(marks, return_index=True, return_counts=True)
            yield from _phrases(keys, at[first], width, n)

    return count


def _summed(counts: DataFrame, min_count: int) -> DataFrame:
    return counts.groupBy("a", "b", "c").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _written(table: DataFrame, kind: str) -> DataFrame:
    path = fresh_path(table.sparkSession, kind)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def common_phrases(texts: DataFrame, sample_docs: int = SAMPLE_DOCS, phrases: int = TRIE_PHRASES) -> CommonPhrases:
    """The ``phrases`` most frequent phrases of about ``sample_docs`` texts, as a trie.

    A phrase of three words comes with its first two, which are at least as frequent.
    """
    share = -(-texts.count() // sample_docs)
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(max(share, 1))) == 0)
    counts = [sample.mapInArrow(_count_phrases(width, None, None), PHRASES) for width in (2, 3)]
    top = _summed(counts[0].unionByName(counts[1]), 3).orderBy(F.desc("n"), F.col("c") != 0, "a", "b", "c").limit(phrases)
    found = np.stack([c.to_numpy().view(np.uint64) for c in top.select("a", "b", "c").toArrow().columns], axis=1)
    return CommonPhrases.of(found.reshape(-1, 3))


def _with_pair_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, second = (batch.column(c).to_numpy().view(np.uint64) for c in ("a", "b"))
        yield pa.record_batch([pa.array(pair_keys(first, second).view(np.int64))], names=["key"])


def _score(n: Column, left: Column, right: Column) -> Column:
    """Millionths of ``n * n / (left * right)``, rounded down, in exact decimals."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.call_function("div", wide(n) * wide(n) * F.lit(1_000_000).cast("decimal(7,0)"), wide(left) * wide(right))


def mine_phrases(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    min_count: int = 10,
    inside_percent: int = 50,
    top: int = 2000,
    sample_docs: int = SAMPLE_DOCS,
) -> DataFrame:
    """The ``top`` phrases of every language by how closely their parts belong together.

    Words are lower-cased (A-Z only) and separated by spaces and tabs; phrases don't cross
    ``. , ; : ! ?`` or line ends. A phrase of two or three words with ``a >= min_count``
    occurrences is cut in two where its score is lowest, the earlier cut if equal: ``l`` and
    ``r`` are the occurrences of its parts and ``score`` is a million times a * a / (l * r),
    rounded down. A pair is left out if a longer phrase that holds it has at least
    ``inside_percent`` percent of its occurrences. Ties go to the more frequent phrase, then
    to the lower one in byte order.

    Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` is the number of words in
    the language. A null language is ``und``, a null text is empty; repeated rows count as
    often as they occur, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    words = _written(
        texts.mapInArrow(_count_words, "lang string, key long, word string, n long")
        .groupBy("lang", "key", "word").agg(F.sum("n").alias("n")), "word-counts",
    )
    frequent = words.where(F.col("n") >= min_count)
    common = spark.sparkContext.broadcast(common_phrases(texts, sample_docs))
    counted = []
    parts = KeyFilter.of(frequent)
    for width in (2, 3):
        counts = texts.mapInArrow(_count_phrases(width, common, spark.sparkContext.broadcast(parts)), PHRASES)
        counted.append(_written(_summed(counts, min_count), f"phrases-of-{width}"))
        if width == 2:
            parts = KeyFilter.of(counted[0].mapInArrow(_with_pair_key, "key long"))

    hot = hot_key_list(words, "key", "n", HOT_COUNT)
    first = frequent.select("key", "lang", F.col("word").alias("a_word"), F.col("n").alias("a_n"))
    last = frequent.select("key", F.col("word").alias("b_word"), F.col("n").alias("b_n"))
    pairs = lookup_join(counted[0].drop("c"), first, "a", "key", hot=hot)
    pairs = _written(lookup_join(pairs, last, "b", "key", hot=hot), "word-pairs")

    head = pairs.select("a", "b", "lang", "a_n", F.concat_ws(" ", "a_word", "b_word").alias("ab"), F.col("n").alias("ab_n"))
    tail = pairs.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("n").alias("bc_n"), F.col("b_word").alias("c_word"), F.col("b_n").alias("c_n"))
    triples = counted[1].join(head, ["a", "b"]).join(tail, ["b", "c"])
    early, late = _score(F.col("n"), F.col("a_n"), F.col("bc_n")), _score(F.col("n"), F.col("ab_n"), F.col("c_n"))
    triples = triples.select(
        "lang", F.concat_ws(" ", "ab", "c_word").alias("phrase"), F.col("n").alias("a"),
        F.when(early <= late, F.struct(F.col("a_n").alias("l"), F.col("bc_n").alias("r"), early.alias("score")))
        .otherwise(F.struct(F.col("ab_n").alias("l"), F.col("c_n").alias("r"), late.alias("score"))).alias("cut"),
    ).select("lang", "phrase", "a", "cut.*")

    inside = counted[1].select("a", "b", "n").unionByName(counted[1].select(F.col("b").alias("a"), F.col("c").alias("b"), "n"))
    longest = inside.groupBy("a", "b").agg(F.max("n").alias("longer"))
    alone = pairs.join(longest, ["a", "b"], "left").where(F.expr(f"longer IS NULL OR 100 * longer < {inside_percent} * n"))
    alone = alone.select(
        "lang", F.concat_ws(" ", "a_word", "b_word").alias("phrase"), F.col("n").alias("a"), F.col("a_n").alias("l"),
        F.col("b_n").alias("r"), _score(F.col("n"), F.col("a_n"), F.col("b_n")).alias("score"),
    )

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    ranked = alone.unionByName(triples).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
