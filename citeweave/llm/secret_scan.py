"""Secret scanning with a ledger of blobs already seen.

Versions of files are addressed by the SHA-256 of their content. A ledger table
keeps, for each blob and rule version, the spans found, also when there were
none. A scan reads only blobs that the ledger lacks under the current rules, each
of them once however many paths and versions share it, and then joins the
ledger's findings back to every path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.spans import TYPED_SPANS, count_kind, in_order, match_spans, spans_text, typed

LEDGER = f"blob binary, rules string, spans {TYPED_SPANS}"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, the group whose length counts, and the least length."""

    kind: str
    pattern: str
    group: int
    min_length: int

    def find(self, text: Column) -> Column:
        spans = match_spans(text, self.pattern)
        if self.min_length:
            part = lambda s: F.regexp_extract(s["value"], self.pattern, self.group)
            spans = F.filter(spans, lambda s: F.length(part(s)) >= self.min_length)
        return spans


#: A run of at least n characters is the same as a run of any length kept if it
#: has n; only the assigned value must be matched first and measured after.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}", 0, 0),
    Rule("hex", r"[0-9a-f]{16,}", 0, 0),
)


def rule_version(rules: tuple[Rule, ...]) -> str:
    """A version that changes whenever a rule does."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Typed spans of every rule in one whole text."""
    return in_order([typed(rule.find(text), rule.kind, rank) for rank, rule in enumerate(rules)])


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER).parquet(path)


def scan_versions(
    versions: DataFrame,
    ledger_path: str,
    path_col: str = "path",
    content_col: str = "content",
    rules: tuple[Rule, ...] = RULES,
    find: Callable[[Column, tuple[Rule, ...]], Column] = find_secrets,
) -> DataFrame:
    """Findings of every row of ``versions``: its path, ``blob`` (digest) and typed ``spans``.

    ``ledger_path`` is a table this function creates and appends to; scanning the
    same content again, under any path, reads the ledger alone. A null content
    counts as empty. Repeated rows return repeated rows; a path may have many
    versions. Each run appends the blobs it scanned in one committed write, so a
    run that fails leaves the ledger as it was.
    """
    spark = versions.sparkSession
    version = rule_version(rules)
    content = F.coalesce(F.col(content_col), F.lit(""))
    files = versions.select(
        F.col(path_col).alias("path"), F.unhex(F.sha2(content, 256)).alias("blob"), content.alias("content")
    )
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger_path)
    seen = _ledger(spark, ledger_path).where(F.col("rules") == version).select("blob")
    # one path stands for each unseen blob, so that its content moves and is scanned once
    unseen = (
        files.groupBy("blob").agg(F.min("path").alias("chosen_path")).join(seen, "blob", "left_anti")
        .withColumnRenamed("blob", "chosen_blob")
    )
    # the path is null where no row of the blob has one
    chosen = F.col("path").eqNullSafe(F.col("chosen_path")) & (F.col("blob") == F.col("chosen_blob"))
    contents = files.join(unseen.hint("shuffle_hash"), chosen, "left_semi")
    found = contents.select("path", "blob", find(F.col("content"), rules).alias("spans"))
    found.dropDuplicates(["blob"]).select("blob", F.lit(version).alias("rules"), "spans").write.mode(
        "append"
    ).parquet(ledger_path)
    hits = (
        _ledger(spark, ledger_path)
        .where((F.col("rules") == version) & (F.size("spans") > 0))
        .select("blob", "spans")
    )
    return files.select("path", "blob").join(hits, "blob", "left").select(
        F.col("path").alias(path_col), "blob", F.coalesce("spans", F.array().cast(TYPED_SPANS)).alias("spans")
    )


def secrets_in_documents(docs: DataFrame, ledger_path: str) -> DataFrame:
    """Per document: how many secrets of each kind, their spans, and a digest of the spans."""
    found = scan_versions(docs, ledger_path, "doc_id", "text")
    listed = found.withColumn("listed", spans_text(F.col("spans")))
    return listed.select(
        "doc_id",
        *[count_kind(F.col("spans"), rule.kind).alias(f"n_{rule.kind}") for rule in RULES],
        F.sha2(F.col("listed"), 256).alias("base_sha256"),
        F.col("listed").alias("spans"),
        F.lower(F.hex("blob")).alias("blob"),
    )
