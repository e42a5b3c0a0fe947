"""Near-duplicate documents by MinHash bands and odd sketches.

Documents are sets of word shingles. MinHash samples in bands bring similar sets
together; documents that share a band with a common pivot form a candidate cluster.
Inside a cluster, the samples of each set are folded into a parity bitmap, an odd
sketch: the exclusive or of two such bitmaps has as many ones as the samples differ,
which estimates high similarities closely. Pairs that pass are confirmed on the full
sets, and only as long as the two documents are not yet joined by confirmed links.
Pairs are never listed: a task returns at most one link for each document it holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.llm.rows import whole_row
from citeweave.llm.words import mix, text_slices, word_hashes
from citeweave.operators.components import star_edges
from citeweave.session import fresh_path

SKETCH_BITS = 512
#: Documents with so many links in a round of linking take the path for hubs.
HUB_LINKS = 1000


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of at least ``percent`` on shingles of ``words`` words."""

    words: int = 5
    percent: int = 80
    samples: int = 256
    max_miss: float = 1e-4

    @property
    def band_rows(self) -> int:
        """The longest band with which a pair at the threshold escapes all bands at most ``max_miss`` often."""
        s = self.percent / 100
        fits = [r for r in range(1, 33) if (1 - s**r) ** (self.samples // r) <= self.max_miss]
        return max(fits, default=1)

    @property
    def multipliers(self) -> np.ndarray:
        return np.random.default_rng(self.samples).integers(0, 2**32, self.samples, dtype=np.uint32) | np.uint32(1)

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """The distinct shingles of a word sequence, sorted; a shorter sequence is one shingle."""
        if not len(words):
            return words
        width = min(self.words, len(words))
        joined = np.zeros(len(words) - width + 1, np.uint64)
        for i in range(width):
            joined = mix(joined + words[i : len(words) - width + 1 + i])
        return np.unique(joined)

    def document_sets(self, texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
        """The shingle sets of consecutive rows, in runs that begin at a given row."""
        for first, raw, at in text_slices(texts):
            words, counts = word_hashes(raw, at)
            yield first, [self.shingles(w) for w in np.split(words, np.cumsum(counts)[:-1])]

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """MinHash samples of non-empty sets, one row for each set."""
        starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
        high = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
        return np.stack([np.minimum.reduceat(high * m, starts) for m in self.multipliers], axis=1)

    def bands(self, minima: np.ndarray) -> np.ndarray:
        """A hash for each band of samples; bands of different places never share a hash but by chance."""
        rows = self.band_rows
        keys = np.empty((len(minima), self.samples // rows), np.uint64)
        for band in range(keys.shape[1]):
            key = np.full(len(minima), band, np.uint64)
            for i in range(band * rows, (band + 1) * rows):
                key = mix(key + minima[:, i])
            keys[:, band] = key
        return keys

    def odd_sketches(self, minima: np.ndarray) -> np.ndarray:
        """Each set's samples folded into a bitmap by parity, as 64-bit words."""
        place = mix(minima + (np.arange(self.samples, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
        bits = np.zeros((len(minima), SKETCH_BITS), np.uint8)
        np.add.at(bits, (np.arange(len(minima))[:, None], place.astype(np.int64)), 1)
        return np.packbits(bits & 1, axis=1).view(np.uint64)

    @property
    def max_odd_bits(self) -> int:
        """Ones in the exclusive or of two sketches at the threshold, with four deviations of allowance."""
        s = self.percent / 100
        least = s - 4 * (s * (1 - s) / self.samples) ** 0.5
        return int(SKETCH_BITS / 2 * (1 - np.exp(-4 * self.samples * (1 - least) / SKETCH_BITS)) + 1)

    def links(self, sets: list[np.ndarray], side: np.ndarray) -> list[tuple[int, int]]:
        """Confirmed links that join what confirmed links can join, at most one fewer than there are sets.

        ``side`` holds 0 or 1; if both occur, only pairs across are compared.
        """
        sketches = self.odd_sketches(self.minima(sets))
        sizes = np.array([len(s) for s in sets])
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        _, members = np.unique(np.concatenate(sets), return_inverse=True)
        marked = np.zeros(int(members.max()) + 1, np.int64)
        group, crossing, found = np.arange(len(sets)), len(np.unique(side)) > 1, []
        for i in range(len(sets)):
            odd = np.bitwise_count(sketches ^ sketches[i]).sum(axis=1)
            near = (odd <= self.max_odd_bits) & (group != group[i])
            if crossing:
                near &= side != side[i]
            if not near.any():
                continue
            own = members[starts[i] : starts[i] + sizes[i]]
            marked[own] = 1
            shared = np.add.reduceat(marked[members], starts)
            marked[own] = 0
            near &= 100 * shared >= self.percent * (sizes + sizes[i] - shared)
            for j in np.flatnonzero(near):
                if group[j] != group[i]:
                    found.append((i, int(j)))
                    group[group == group[j]] = group[i]
        return found


def _signatures(rule: Similarity) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in rule.document_sets(batch.column("text")):
                full = [i for i, s in enumerate(sets) if len(s)]
                bands: list[np.ndarray | None] = [None] * len(sets)
                if full:
                    for i, keys in zip(full, rule.bands(rule.minima([sets[i] for i in full])).view(np.int64)):
                        bands[i] = keys
                # sums of two mixes of the members: equal for equal sets, else equal only by chance
                digests = [
                    np.array([mix(s).sum(), mix(s ^ np.uint64(1)).sum(), len(s)], np.uint64).tobytes() if len(s) else None
                    for s in sets
                ]
                yield pa.record_batch(
                    [batch.column("id").slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                    names=["id", "n_shingles", "digest", "bands"],
                )

    return sign


def _sets(rule: Similarity) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in rule.document_sets(batch.column("text")):
                part = batch.slice(first, len(sets))
                at = part.schema.get_field_index("text")
                yield part.set_column(at, "shingles", pa.array([s.tobytes() for s in sets], pa.binary()))

    return cut


def _block_links(rule: Similarity) -> Callable[[pa.Table], pa.Table]:
    def link(rows: pa.Table) -> pa.Table:
        ids = rows.column("id").to_pylist()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows.column("shingles").combine_chunks()]
        pairs = rule.links(sets, (rows.column("block").to_numpy() != rows.column("low").to_numpy()).astype(np.int8))
        kind = rows.schema.field("id").type
        return pa.table({
            "src": pa.array([ids[i] for i, _ in pairs], kind), "dst": pa.array([ids[j] for _, j in pairs], kind)
        })

    return link


def find_near_duplicates(
    docs: DataFrame,
    rule: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_docs: int = 1000,
    block_shingles: int = 500_000,
) -> DataFrame:
    """Group documents joined by links of similarity: one row per row of ``docs``.

    Returns the id, ``n_shingles``, ``component_id`` (the smallest id reachable over
    links, itself included) and ``kept`` (whether that is the row's own id). Texts that
    are null or without words have no shingles and link with nothing. Rows with a null
    id link with nothing, have no component and are kept. Ids must be unique, but for
    rows repeated whole, which return repeated rows.

    Equal sets are joined first and represented once. Clusters over ``block_docs`` sets
    or ``block_shingles`` members are compared block by block in separate tasks.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    path = fresh_path(spark, "shingle-signatures")
    schema = f"id {id_type}, n_shingles long, digest binary, bands array<bigint>"
    texts.mapInArrow(_signatures(rule), schema).write.parquet(path)
    signed = spark.read.schema(schema).parquet(path)

    usable = signed.where(F.col("id").isNotNull() & F.col("digest").isNotNull())
    # written, so that the joins with it can split the rows of a much repeated set
    path = fresh_path(spark, "repeated-shingle-sets")
    copies = usable.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies.select("digest", "first").write.parquet(path)
    first = spark.read.schema(f"digest binary, first {id_type}").parquet(path)
    path = fresh_path(spark, "distinct-shingle-sets")
    usable.join(first, "digest", "left").where(F.coalesce("first", "id") == F.col("id")).select(
        "id", "n_shingles", F.explode("bands").alias("band")
    ).write.parquet(path)
    banded = spark.read.schema(f"id {id_type}, n_shingles long, band long").parquet(path)

    pivots = banded.groupBy("band").agg(F.min("id").alias("src"), F.max("id").alias("last")).where("src < last")
    near = banded.join(pivots.select("band", "src"), "band").select("src", F.col("id").alias("dst"), "n_shingles")
    clusters = _members(star_edges(near.select("src", "dst"), hub_degree=HUB_LINKS))
    sized = clusters.join(near.select(F.col("dst").alias("id"), "n_shingles").distinct(), "id")
    blocks = sized.groupBy("cluster").agg(
        F.greatest(F.ceil(F.count("*") / block_docs), F.ceil(F.sum("n_shingles") / block_shingles)).alias("blocks")
    )
    members = clusters.join(blocks, "cluster").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)).alias("other")
    sets = (
        texts.join(members.hint("shuffle_hash"), "id").select("id", "text", "cluster", "block", "blocks").dropDuplicates(["id"])
        .mapInArrow(_sets(rule), f"id {id_type}, shingles binary, cluster {id_type}, block int, blocks long")
    )
    paired = sets.select("id", "shingles", "cluster", "block", other).select(
        "id", "shingles", "cluster", "block",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    links = paired.groupBy("cluster", "low", "high").applyInArrow(_block_links(rule), f"src {id_type}, dst {id_type}")
    joined = _members(star_edges(links, hub_degree=HUB_LINKS))

    return (
        signed.select("id", "n_shingles", "digest").join(first, "digest", "left")
        .withColumn("first", F.coalesce("first", "id"))
        .join(joined.select(F.col("id").alias("first"), "cluster"), "first", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("cluster", "first").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def _members(stars: DataFrame) -> DataFrame:
    """``id, cluster`` for every vertex of stars around each cluster's smallest id."""
    centre = stars.select(F.col("a").alias("id"), F.col("a").alias("cluster")).distinct()
    return stars.select(F.col("b").alias("id"), F.col("a").alias("cluster")).unionByName(centre)


def drop_near_duplicates(docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest ``doc_id``; columns stay."""
    dropped = find_near_duplicates(docs, rule).where(~F.col("kept")).select(F.col("doc_id").alias("id"))
    rows = docs.select(F.col("doc_id").alias("id"), whole_row(docs).alias("row"))
    return rows.join(dropped, "id", "left_anti").select("row.*")
