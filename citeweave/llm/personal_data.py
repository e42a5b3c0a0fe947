"""Personal data in texts: fixed patterns, extended by bootstrapped contexts.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. These are the seeds. The two words before a seed form a lexical pattern;
patterns and the identifier-like strings that follow them form a graph, which is
scored in rounds: a pattern is trusted as far as its followers of known kind are of
one kind, and a string is believed as far as its best pattern is trusted. Strings
that no fixed pattern covers, such as local phone numbers, are reported when a
trusted pattern precedes them and they look like its kind.

Everything is built-in column expressions and joins over the few strings that hold
a digit or an at sign; texts themselves are not shuffled to find anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.llm.rows import whole_row
from citeweave.llm.spans import (
    SPANS,
    TYPED_SPANS,
    bind,
    count_kind,
    in_order,
    match_spans,
    spans_text,
    typed,
    with_reach,
)
from citeweave.session import fresh_path

#: In the order in which kinds that start together are listed.
KINDS = ("email", "ip", "card", "phone")

#: A match may begin where the last one ended or after a character that cannot be
#: part of one. This equals a plain leftmost search, but long runs cost linear time.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: What an identifier that its fixed pattern misses may look like, in lower case:
#: addresses without a full domain, shortened or masked numbers, local phone numbers.
SHAPES = {
    "email": r"@",
    "ip": r"^(?=.*::|(?:[^.:]*[.:]){3})[0-9a-fx*.:]+$",
    "card": r"^[0-9x*](?:[\x20-]?[0-9x*]){11,18}$",
    "phone": r"^\+?[0-9](?:[\x20()./-]*[0-9]){5,14}(?:\x20?(?:x|ext\.?)\x20?[0-9]+)?$",
}

#: Runs of words that hold a digit or an at sign.
MENTION = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\x20[^\s0-9@]*+[0-9@]\S*+)*+"
CONTEXT_WORDS = 2

MENTIONS = "array<struct<start:int,end:int,value:string,context:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def base_identifiers(text: Column) -> Column:
    """Typed spans of the fixed patterns; matches that fail their check are dropped."""
    none = F.array().cast(SPANS)
    email = F.when(F.contains(text, F.lit("@")), match_spans(text, EMAIL)).otherwise(none)
    ip = F.filter(
        match_spans(text, IP),
        # a part too long for a number is over 255
        lambda s: F.forall(
            F.split(s["value"], r"\."),
            lambda part: F.coalesce(part.try_cast("decimal(38,0)") <= 255, F.lit(False)),
        ),
    )
    card = F.filter(
        F.filter(match_spans(text, CARD), lambda s: F.length(s["value"]) >= 14),
        lambda s: F.length(_digits(s["value"])).between(14, 19) & F.call_function("luhn_check", _digits(s["value"])),
    )
    phone = F.when(F.contains(text, F.lit("+")), match_spans(text, PHONE)).otherwise(none)
    phone = F.filter(phone, lambda s: F.length(_digits(s["value"])).between(10, 15))
    return in_order([typed(spans, kind, rank) for rank, (kind, spans) in enumerate(zip(KINDS, (email, ip, card, phone)))])


def _mentions(text: Column) -> Column:
    """Identifier-like strings, without surrounding punctuation, and the words since the one before."""

    def describe(s: Column) -> Column:
        inner = F.regexp_extract(s["value"], r"^[^\p{L}\p{N}+]*+(.*?)[^\p{L}\p{N}]*+$", 1)
        lead = F.length(F.regexp_extract(s["value"], r"^[^\p{L}\p{N}+]*+", 0))
        words = F.split(F.trim(F.lower(F.regexp_replace(s["before"], r"\s++", " "))), " ")
        context = F.array_join(F.slice(words, -F.least(F.size(words), F.lit(CONTEXT_WORDS)), CONTEXT_WORDS), " ")
        start = s["start"] + lead
        return F.struct(
            start.alias("start"), (start + F.length(inner)).alias("end"), inner.alias("value"), context.alias("context")
        )

    return F.filter(F.transform(match_spans(text, MENTION), describe), lambda m: F.length(m["value"]) > 0).cast(MENTIONS)


def _kind_mask(spans: Column) -> Column:
    """A byte for each character up to the last span: the place of its kind in ``KINDS``, from 1, or 0."""

    def stretch(s: Column, reach: Column) -> Column:
        covered = s["end"] - F.greatest(s["start"], reach)
        return F.concat(
            F.repeat(F.lit("0"), s["start"] - reach), F.repeat((s["rank"] + 1).cast("string"), covered)
        )

    return F.array_join(with_reach(spans, stretch), "").cast("binary")


def _kind_within(mask: Column, start: Column, end: Column) -> Column:
    """The kind of the first span that reaches into a stretch of text; null if none does."""
    first = F.substring(F.ltrim(F.substring(mask, start + 1, end - start).cast("string"), F.lit("0")), 1, 1)
    return F.get(F.array(*map(F.lit, KINDS)), first.try_cast("int") - 1)


def _looks_like(value: Column, kind: Column) -> Column:
    return F.coalesce(*[F.when(kind == k, value.rlike(shape)) for k, shape in SHAPES.items()])


def score_patterns(
    edges: DataFrame, rounds: int = 3, min_confidence: float = 0.9, stray_weight: float = 0.1
) -> DataFrame:
    """Trusted patterns of a pattern-instance graph: ``context, kind, confidence, any_shape``.

    ``edges`` holds distinct ``context, value`` pairs with the ``kind`` of known
    values, else null. The confidence of a pattern for a kind is the belief in its
    values' being of that kind, summed and divided by one more than the belief in
    their being of any kind, so a pattern needs both purity and support: at 0.9, nine
    values of one kind and none of another. Unknown values that look like the kind
    count neither way, others ``stray_weight`` against it. ``any_shape`` marks patterns
    so pure that all their values, known or not, hardly include another: these vouch for
    values of any look. Values believed in one round count in the next.
    """
    unknown = edges.where(F.col("kind").isNull()).select("context", "value")
    strays = [F.count_if(F.col("kind").isNull() & ~F.col("value").rlike(SHAPES[k])).alias(f"stray_{k}") for k in KINDS]
    totals = edges.groupBy("context").agg(F.count("*").alias("n"), *strays)
    known = edges.where(F.col("kind").isNotNull()).select("value", "kind", F.lit(1.0).alias("belief")).distinct()
    pairs = edges.select("context", "value")
    believed, trusted = known, None
    for step in range(rounds):
        masses = [F.sum(F.when(F.col("kind") == k, F.col("belief")).otherwise(0.0)).alias(k) for k in KINDS]
        by_kind = F.array(*[
            F.struct(F.lit(k).alias("kind"), F.col(k).alias("mass"), F.col(f"stray_{k}").alias("strays")) for k in KINDS
        ])
        share = F.col("k.mass") / (F.col("n") + 1)
        confidence = F.col("k.mass") / (F.col("mass") + stray_weight * F.col("k.strays") + 1)
        trusted = (
            pairs.join(believed, "value").groupBy("context").agg(*masses, F.sum("belief").alias("mass"))
            .join(totals, "context")
            .select("context", "n", "mass", F.explode(by_kind).alias("k"))
            .select(
                "context", "k.kind", F.greatest(confidence, share).alias("confidence"),
                (share >= min_confidence).alias("any_shape"),
            )
            .where(F.col("confidence") >= min_confidence)
        )
        if step < rounds - 1:
            learnt = vouched_for(unknown, trusted).groupBy("value", "kind").agg(F.max("confidence").alias("belief"))
            believed = known.unionByName(learnt)
    return trusted


def vouched_for(unknown: DataFrame, trusted: DataFrame) -> DataFrame:
    """Rows of ``unknown`` whose ``value`` follows a trusted pattern and looks fit for it."""
    fits = F.col("any_shape") | _looks_like(F.col("value"), F.col("kind"))
    return unknown.join(trusted, "context").where(fits)


def find_personal_data(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Personal data of every row: its id, ``text_key``, ``base`` and ``added`` typed spans.

    ``text_key`` is the MD5 of the text, which with the id finds the row again. A
    null text counts as empty; repeated rows each return a row. A discovered span
    never overlaps a base span. The strings found in texts are written once to the
    shared checkpoint folder, as every scoring round reads them.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    path = fresh_path(spark, "identifier-mentions")
    docs.select(
        F.col(id_col).alias("id"),
        F.unhex(F.md5(text)).alias("text_key"),
        base_identifiers(text).alias("base"),
        _mentions(text).alias("mentions"),
    ).write.parquet(path)
    rows = spark.read.schema(
        f"id {docs.schema[id_col].dataType.simpleString()}, text_key binary, base {TYPED_SPANS}, mentions {MENTIONS}"
    ).parquet(path)

    def with_kind(mask: Column) -> Column:
        return F.transform(
            "mentions",
            lambda m: F.struct(m.alias("m"), _kind_within(mask, m["start"], m["end"]).alias("kind")),
        )

    # kinds are looked up before mentions become rows, so that no row carries all spans of its text
    mentions = rows.select("id", "text_key", F.explode(bind(_kind_mask(F.col("base")), with_kind)).alias("x")).select(
        "id", "text_key", "x.m.start", "x.m.end", "x.m.context", F.lower("x.m.value").alias("value"), "x.kind"
    ).where(F.col("context") != "")
    trusted = score_patterns(mentions.select("context", "value", "kind").distinct())
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    discovered = (
        vouched_for(mentions.where(F.col("kind").isNull()).drop("kind"), trusted)
        .groupBy(F.col("id").alias("found_id"), F.col("text_key").alias("found_key"))
        .agg(F.array_sort(F.collect_set(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("added"))
    )
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    return rows.join(discovered, same, "left").select(
        F.col("id").alias(id_col), "text_key", "base",
        F.coalesce("added", F.array()).cast(TYPED_SPANS).alias("added"),
    )


def report_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: base spans counted by kind and digested, and all spans as text."""
    found = find_personal_data(docs)
    return found.select(
        "doc_id",
        *[count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
        spans_text(in_order([F.col("base"), F.col("added")])).alias("spans"),
        F.size("added").cast("long").alias("n_added"),
    )


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlaps merge into the first."""
    # four bytes a character, so that a piece is found without reading what precedes it

    def piece(wide: Column, start: Column, length: Column) -> Column:
        # the space keeps a byte-order mark at the start of a piece from being taken for one
        cut = F.concat(F.encode(F.lit(" "), "UTF-32"), F.substring(wide, start * 4 + 1, length * 4))
        return F.substring(F.decode(cut, "UTF-32"), F.lit(2), length)

    def cover(wide: Column) -> Column:
        def part(s: Column, reach: Column) -> Column:
            gap = piece(wide, reach, s["start"] - reach)
            return F.when(s["start"] >= reach, F.concat(gap, F.lit("<"), s["kind"], F.lit(">"))).otherwise("")

        end = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.concat(F.array_join(with_reach(spans, part), ""), piece(wide, end, F.length(text)))

    return F.when(F.size(spans) > 0, bind(F.encode(text, "UTF-32"), cover)).otherwise(text)


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced in ``text`` and ``n_chars`` brought up to date.

    Texts without personal data, null ones among them, stay as they are; no row is dropped.
    """
    found = find_personal_data(docs).select(
        F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"),
        in_order([F.col("base"), F.col("added")]).alias("spans"),
    ).where(F.size("spans") > 0).dropDuplicates(["found_id", "found_key"])
    rows = docs.select(
        F.col("doc_id").alias("id"), F.unhex(F.md5("text")).alias("text_key"), whole_row(docs).alias("row")
    )
    same = F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key"))
    clean = rows.join(found, same, "left").select("row", F.when(F.col("spans").isNotNull(), redact(F.col("row.text"), F.col("spans"))).alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return clean.select(*[
        (F.coalesce(changed[c], f"row.{c}") if c in changed else F.col(f"row.`{c}`")).alias(c) for c in docs.columns
    ])
