"""Periodic runs of words: stretches in which the same words recur at a fixed distance.

Periods are taken in octaves. For each octave a text is cut into overlapping tiles that
are wide enough to see a whole repetition around every boundary; boundaries are so close
that each run of the octave holds one. Tiles at whose boundaries nothing recurs are left
out, which in plain prose are nearly all. The others are dealt over the cluster, however
long the text they come from, and solved by themselves: Z-functions from a boundary, in
both directions, give how far the words agree with those one period on. A long run leaves
a fragment in several tiles. Fragments are shuffled by text and period and stitched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.llm.words import mix

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
#: Words a tile covers at least, and periods it covers at least, without its overlap.
TILE_WORDS, TILE_PERIODS = 1 << 15, 16
TILES_AT_ONCE = 50


def word_codes(text: bytes) -> np.ndarray:
    """The words of a text numbered by first occurrence: equal numbers are equal words."""
    numbers: dict[bytes, int] = {}
    return np.array([numbers.setdefault(word, len(numbers)) for word in text.split()], np.int32)


def octaves(n_words: int, min_length: int) -> Iterator[tuple[int, int, int]]:
    """Period ranges ``low`` to ``high`` (exclusive) with the distance between boundaries.

    The words of a run that recur one period on number at least ``low`` and half of
    ``min_length``. Two boundary distances fit into them, so they hold a whole one.
    """
    low, high, gap = 1, 2 * -(-min_length // 2), -(-min_length // 2) // 2
    while 2 * low <= n_words:
        yield low, high, gap
        low, high, gap = high, 2 * high, high // 2


def tiles(codes: np.ndarray, min_length: int) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray]]:
    """Tiles worth solving: octave, position in the text, boundaries in the tile, words."""
    n, grams, width = len(codes), mix(codes.astype(np.uint64) + np.uint64(1)), 1
    for low, high, gap in octaves(n, min_length) if n >= min_length else ():
        while width < gap:  # grams[i] stands for the words from i to i + width
            step = min(width, gap - width)
            grams = mix(grams[:-step] * np.uint64(3) + grams[step:])
            width += step
        core = max(TILE_WORDS, TILE_PERIODS * high) // gap * gap
        for first in range(0, n - low - gap + 1, core):
            starts = np.arange(first, min(first + core, n - low - gap + 1), gap)
            ahead = np.zeros(starts[-1] - first + high, np.uint64)  # 0 stands for no gram
            there = grams[first : first + len(ahead)]
            ahead[: len(there)] = there
            later = np.lib.stride_tricks.sliding_window_view(ahead, high - low)[low::gap][: len(starts)]
            recurs = later == grams[starts][:, None]
            if not recurs.any():
                continue
            # inside a long repetition every third boundary is enough
            inner = recurs.copy()
            inner[0] = inner[-1] = False
            inner[1:-1] &= recurs[:-2] & recurs[2:]
            wanted = (recurs & ~inner).any(axis=1) | (recurs.any(axis=1) & (np.arange(len(starts)) % 3 == 0))
            at = starts[wanted]
            begin = max(int(at[0]) - high, 0)
            yield low, high, begin, at - begin, codes[begin : int(at[-1]) + 2 * high]


def z_function(words: list[int]) -> list[int]:
    """For every position, how many words from there on equal the first ones."""
    n, z, left, right = len(words), [0] * len(words), 0, 0
    for i in range(1, n):
        k = min(z[i - left], right - i) if i < right else 0
        while i + k < n and words[k] == words[i + k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        z[i] = k
    return z


def solve_tile(low: int, high: int, at: np.ndarray, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Fragments as period, start and end: words in that range equal those a period on.

    Only shortest periods count. A fragment is at least a period long and reaches at most
    ``high`` words to either side of a boundary.
    """
    for b in at.tolist():
        ahead = words[b : b + 2 * high].tolist()
        z = np.array(z_function(ahead) + [0])
        periods = np.arange(low, min(high, len(ahead)))
        # backwards: the words before the boundary against those before boundary + period
        before = words[max(b - high, 0) : b][::-1].tolist()
        span = words[max(b - high, 0) : b + int(periods[-1])][::-1].tolist()
        back = np.array(z_function(before + [-1] + span))
        backward = back[len(before) + 1 + periods[-1] - periods] if before else np.zeros(len(periods), np.int64)
        forward = np.minimum(z[periods], high)
        long = forward + backward >= periods
        if not long.any():
            continue
        reach = np.maximum.accumulate(np.arange(1, len(z)) + z[1:])
        for q, f, g in zip(periods[long].tolist(), forward[long].tolist(), backward[long].tolist()):
            shortest = int(np.searchsorted(reach, q)) + 1
            if shortest >= q or q % shortest:
                yield q, b - g, b + f


_TILE = pa.schema([
    ("row", pa.int64()), ("low", pa.int64()), ("high", pa.int64()), ("begin", pa.int64()),
    ("at", pa.list_(pa.int64())), ("words", pa.binary()),
])


def _cut(min_length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batch: pa.RecordBatch) -> Iterator[dict]:
        for row, text in enumerate(batch.column("text").cast(pa.large_binary())):
            for low, high, begin, at, words in tiles(word_codes(text.as_py() or b""), min_length):
                yield {"row": row, "low": low, "high": high, "begin": begin, "at": at, "words": words.tobytes()}

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = rows(batch)
            while some := list(islice(found, TILES_AT_ONCE)):
                made = pa.RecordBatch.from_pylist(some, _TILE)
                own = batch.select(["id", "version"]).take(made.column("row"))
                yield pa.record_batch(own.columns + made.columns[1:], names=["id", "version", *_TILE.names[1:]])

    return cut


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], []
        for row in range(batch.num_rows):
            cell = lambda name: batch.column(name)[row]
            begin, words = cell("begin").as_py(), np.frombuffer(cell("words").as_buffer(), np.int32)
            at = cell("at").values.to_numpy()
            for q, start, end in solve_tile(cell("low").as_py(), cell("high").as_py(), at, words):
                rows.append(row)
                found.append((q, begin + start, begin + end))
        own = batch.select(["id", "version"]).take(pa.array(rows, pa.int64()))
        columns = np.array(found, np.int64).reshape(-1, 3).T
        yield pa.record_batch(own.columns + [pa.array(c) for c in columns], names=["id", "version", "period", "first", "end"])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        collapsed = []
        for text, runs in zip(batch.column("text").cast(pa.large_binary()), batch.column("runs")):
            words = (text.as_py() or b"").split()
            if len(runs):
                steps = np.zeros(len(words) + 1, np.int64)
                start, length, period = (runs.values.field(i).to_numpy() for i in range(3))
                np.add.at(steps, start + period, 1)
                np.add.at(steps, start + length, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
            collapsed.append(b" ".join(words))
        texts = pa.array(collapsed, pa.large_binary()).cast(pa.large_string()).cast(pa.string())
        yield pa.record_batch([batch.column("id"), batch.column("runs"), texts], names=["id", "runs", "collapsed"])


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 12) -> DataFrame:
    """Every periodic run of every text, and the text without its repetitions.

    Words are separated by blanks (space, tab, line feed, vertical tab, form feed, carriage
    return) and compared exactly. A run has a shortest period, is at least twice as long and
    at least ``min_length`` words (4 or more), and no neighbouring word extends it. Returns
    the id, ``runs`` (``start, length, period`` in words, by start and then period; empty if
    there are none) and ``collapsed``: the words that no run holds beyond its first period,
    joined by one space. One row per row of ``docs``: a null text counts as empty, repeated
    and null ids keep their own texts' runs, and other columns are ignored.
    """
    if min_length < 4:
        raise ValueError("min_length must be 4 or more")
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("version", F.xxhash64("text"))
    cut = texts.mapInArrow(
        _cut(min_length), f"id {id_type}, version long, low long, high long, begin long, at array<bigint>, words binary"
    )
    # tiles are small but take long, so their number of tasks must not follow their size
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fragments = cut.repartition(tasks, "id", "version", "low", "begin").mapInArrow(
        _solve, f"id {id_type}, version long, period long, first long, end long"
    )

    along = Window.partitionBy("id", "version", "period").orderBy("first", "end")
    before = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("first") <= before, 0).otherwise(1)
    stitched = (
        fragments.distinct().withColumn("opens", opens).withColumn("part", F.sum("opens").over(along))
        .groupBy("id", "version", "period", "part").agg(F.min("first").alias("start"), F.max("end").alias("end"))
        .withColumn("length", F.col("end") - F.col("start") + F.col("period"))
        .where((F.col("length") >= min_length) & (F.col("length") >= 2 * F.col("period")))
    )
    runs = stitched.groupBy("id", "version").agg(
        F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("found")
    ).select(F.col("id").alias("run_id"), F.col("version").alias("run_version"), "found")
    in_order = F.transform("found", lambda r: F.struct(r["start"], r["length"], r["period"])).cast(RUNS)
    same = F.col("id").eqNullSafe(F.col("run_id")) & (F.col("version") == F.col("run_version"))
    return (
        texts.join(runs.hint("merge"), same, "left")
        .select("id", "text", F.coalesce(in_order, F.array().cast(RUNS)).alias("runs"))
        .mapInArrow(_collapse, f"id {id_type}, runs {RUNS}, collapsed string")
        .withColumnRenamed("id", id_col)
    )


def summarise_runs(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per text: the number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of runs equally long the first counts, then the one with the shorter period. Without runs
    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of periods) are null.
    """
    first = F.array_min(F.transform(
        "runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", first).select(
        id_col, F.size("runs").cast("long").alias("n_runs"),
        F.col("top.start").alias("start"), (-F.col("top.less")).alias("length"), F.col("top.period").alias("period"),
        F.expr("-1000 * top.less div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
