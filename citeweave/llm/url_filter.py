"""URL filtering by host and path rules, held in a cascade of Bloom filters.

Rules come first, then a list of unwanted hosts. A rule such as ``example.net/en/`` fits its host and every subdomain, for paths
that start with its path; the longest fitting rule decides. Whether a key is a rule, or
a host is listed, is asked of a cascade: the first filter encodes the listed keys, the second those
unlisted keys of the corpus that the first wrongly admits, the third the listed keys
that the second wrongly admits, and so on until nothing is left over. As the cascade
is built over every key that the corpus can ask about, its answers are exact, and
classifying a URL needs no join. All of it is built-in column expressions; filters
reach the tasks as scalar subqueries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.session import fresh_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: Words that mark a host as unwanted when its name holds one between dots and hyphens.
UNWANTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")


@dataclass(frozen=True)
class BloomFilter:
    """``bits`` positions in 64-bit words, ``hashes`` of them set for each key."""

    words: Column
    bits: int
    hashes: int
    seed: int

    def has(self, key: Column) -> Column:
        found = F.lit(True)
        for at in positions(key, self.bits, self.hashes, self.seed):
            found = found & (F.getbit(F.get(self.words, F.shiftright(at, 6).cast("int")), at % 64) == 1)
        return found


def positions(key: Column, bits: int, hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed), F.lit(i)), F.lit(bits).cast("long")) for i in range(hashes)]


def build_filter(keys: DataFrame, count: int, false_rate: float, seed: int, max_bytes: int) -> BloomFilter:
    """A Bloom filter of the ``key`` column; fails if it would exceed ``max_bytes``."""
    hashes = max(1, round(-math.log2(false_rate)))
    bits = max(64, math.ceil(count * hashes / math.log(2) / 64) * 64)
    if bits // 8 > max_bytes:
        raise ValueError(f"a filter of {count} keys takes {bits // 8} bytes; the limit is {max_bytes}")
    at = keys.select(F.explode(F.array(*positions(F.col("key"), bits, hashes, seed))).alias("at"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 64).cast("int"))
    filled = at.groupBy(F.shiftright("at", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    every = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    dense = filled.unionByName(every).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    listed = F.array_sort(F.collect_list(F.struct("word", "bits")))
    # written, so that later filters do not carry the plans of earlier ones
    path = fresh_path(keys.sparkSession, "bloom-filter")
    dense.agg(F.transform(listed, lambda w: w["bits"]).alias("words")).write.parquet(path)
    words = keys.sparkSession.read.schema("words array<bigint>").parquet(path)
    return BloomFilter(words.scalar(), bits, hashes, seed)


@dataclass(frozen=True)
class Cascade:
    """Filters that encode listed and unlisted keys in turn."""

    levels: tuple[BloomFilter, ...]

    def has(self, key: Column) -> Column:
        """Whether a key of the universe is listed: the first filter that lacks it decides."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for depth in reversed(range(len(self.levels))):
            answer = F.when(self.levels[depth].has(key), answer).otherwise(F.lit(depth % 2 == 1))
        return answer


def build_cascade(listed: DataFrame, universe: DataFrame, seed: int = 0, max_bytes: int = 64 << 20) -> Cascade:
    """A cascade exact for every ``key`` of ``universe``; both inputs have one ``key`` column.

    The first filter lets through about as many unlisted keys as there are listed
    ones, later filters half of what they are asked. ``max_bytes`` bounds each
    filter, as every task holds the cascade. Null keys are never listed.
    """
    path = fresh_path(universe.sparkSession, "listed-keys")
    marked = listed.distinct().withColumn("listed", F.lit(True))
    universe.where(F.col("key").isNotNull()).distinct().join(marked, "key", "left").write.parquet(path)
    keys = universe.sparkSession.read.schema("key string, listed boolean").parquet(path)
    sides = [keys.where("listed").select("key"), keys.where("listed IS NULL").select("key")]
    counts = list(keys.agg(F.count("listed"), F.count("*") - F.count("listed")).first())
    levels: list[BloomFilter] = []
    rate = min(0.5, counts[0] / max(counts[1], 1))
    while counts[len(levels) % 2]:
        encoded = len(levels) % 2
        made = build_filter(sides[encoded], counts[encoded], rate or 0.5, seed + len(levels), max_bytes)
        levels.append(made)
        sides[1 - encoded] = sides[1 - encoded].where(made.has(F.col("key")))
        counts[1 - encoded] = sides[1 - encoded].count()
        rate = 0.5
    return Cascade(tuple(levels))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for text without ``://``."""
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, URL_PARTS, 1), UPPER, LOWER)
    return host, F.regexp_extract(text, URL_PARTS, 2)


def rule_keys(host: Column, path: Column, shapes: Sequence[tuple[int, int]]) -> list[Column]:
    """The key under which a rule of each shape (host labels, path characters) could fit, else null."""
    labels = F.size(F.split(host, r"\."))
    return [
        F.when(
            (labels >= n) & (F.length(path) >= chars),
            F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, chars)),
        )
        for n, chars in shapes
    ]


def unwanted_hosts(hosts: DataFrame, words: Sequence[str] = UNWANTED_WORDS) -> DataFrame:
    """Those rows of ``hosts`` (one ``key`` column) whose name holds one of ``words``."""
    return hosts.where(F.arrays_overlap(F.split("key", "[.-]"), F.array(*map(F.lit, words))))


def filter_urls(pages: DataFrame, rules: DataFrame, blocked_hosts: DataFrame | None = None, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``.

    ``rules`` has ``rule`` (host and path, such as ``net/``) and ``action`` (allow or
    block). Of fitting rules of one length the one with the longer host wins. Where no
    rule fits, a URL is blocked if its host is among ``blocked_hosts`` (a ``key`` column;
    by default the corpus's own hosts with unwanted words in their names), else allowed.
    Same-named columns of ``pages`` are replaced.
    """
    spark = pages.sparkSession
    slash = F.instr("rule", "/")
    parts = rules.select(
        F.col("rule").alias("key"), "action",
        F.size(F.split(F.substring_index("rule", "/", 1), r"\.")).alias("labels"),
        (F.length("rule") - slash + 1).alias("chars"),
    ).where(F.instr("key", "/") > 0)
    # few shapes, however many rules: label counts times path lengths
    shapes = [(r["labels"], r["chars"]) for r in parts.select("labels", "chars").distinct().collect()]
    host, path = split_url(F.col(url_col))
    store = fresh_path(spark, "url-keys")
    keys = F.array_compact(F.array(*rule_keys(host, path, shapes)))
    pages.select(F.explode(keys).alias("key")).distinct().write.parquet(store)
    asked = spark.read.schema("key string").parquet(store)
    store = fresh_path(spark, "url-hosts")
    pages.select(host.alias("key")).distinct().write.parquet(store)
    hosts = spark.read.schema("key string").parquet(store)
    is_rule = build_cascade(parts.select("key"), asked, seed=0)
    is_blocked = build_cascade(parts.where("action = 'block'").select("key"), parts.select("key"), seed=1000)
    is_listed = build_cascade(unwanted_hosts(hosts) if blocked_hosts is None else blocked_hosts, hosts, seed=2000)
    fitting = [
        F.when(is_rule.has(key), F.struct(F.length(key).alias("chars"), F.lit(n).alias("labels"), key.alias("rule")))
        for (n, _), key in zip(shapes, rule_keys(F.col("host"), F.col("path"), shapes))
    ]
    nothing = F.lit(None).cast("struct<chars:int,labels:int,rule:string>")
    rule = F.greatest(nothing, nothing, *fitting)["rule"]
    blocked = F.when(F.col("rule").isNotNull(), is_blocked.has(F.col("rule"))).otherwise(is_listed.has(F.col("host")))
    return (
        pages.withColumns({"host": host, "path": path})
        .withColumn("rule", rule)
        .withColumn("verdict", F.when(blocked, "block").otherwise("allow"))
    )


#: Languages kept from hosts that are otherwise blocked, and one that is not wanted.
PAGE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def page_verdicts(spark: SparkSession, pages: DataFrame, rules: Sequence[tuple[str, str]] = PAGE_RULES) -> DataFrame:
    """The verdict on every page's URL under ``rules``, pairs of action and rule."""
    table = spark.sql(
        "SELECT inline(from_json(:rules, 'array<struct<action string, rule string>>'))",
        args={"rules": "[" + ",".join(f'{{"action":"{a}","rule":"{r}"}}' for a, r in rules) + "]"},
    )
    return filter_urls(pages, table).select("page_id", "host", "path", "rule", "verdict")
