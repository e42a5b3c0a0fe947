"""Conversations as training examples: one for every reply, with all that precedes it.

A turn is written as ``<turn role>text</turn>`` and a line feed. Texts that hold such
control strings get a backslash after the ``<``, which reading removes again, so any text
comes back unchanged. Roles are URL-encoded; a null role is written as ``<turn>``.

Only the reply that an example ends with is trainable: ``loss_start`` and ``loss_end``
bound it in code points, without its marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</turn>\n"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    """``text`` with every control string broken by a backslash; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def _opening(role: Column) -> Column:
    return F.when(role.isNull(), "<turn>").otherwise(F.concat(F.lit("<turn "), F.url_encode(role), F.lit(">")))


def reply_examples(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """An example for every assistant turn, and one without a target for turns that no reply follows.

    Returns the conversation's id, ``example`` (number of turns it holds), ``text``,
    ``loss_start`` and ``loss_end`` (null without a target) and ``last``, which marks the
    one example that holds the whole conversation. Turns are ordered by number, nulls first,
    then by role and text; repeated rows are turns of their own. Rows without a conversation
    id belong to no conversation: each is taken alone. Other columns are ignored.

    The examples of a conversation grow with the square of its length, as each repeats what
    precedes it. They are built one after the other from the sorted turns, so a task holds
    one example at a time.
    """
    opening, escaped = _opening(F.col(role_col)), escape(F.col(text_col))
    parts = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
        F.col(text_col).alias("raw"), F.concat(opening, escaped, F.lit(TURN_END)).alias("part"),
        F.length(escaped).alias("length"),
    )
    by_turn = Window.partitionBy("id").orderBy("turn", "role", "raw")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = parts.where(F.col("id").isNotNull()).select(
        "id", "role", "length", F.row_number().over(by_turn).alias("example"),
        F.lead(F.lit(False), 1, True).over(by_turn).alias("last"), F.collect_list("part").over(so_far).alias("parts"),
    )
    alone = parts.where(F.col("id").isNull()).select(
        "id", "role", "length", F.lit(1).alias("example"), F.lit(True).alias("last"), F.array("part").alias("parts")
    )
    is_reply = F.coalesce(F.col("role") == ASSISTANT, F.lit(False))
    examples = known.unionByName(alone).where(is_reply | F.col("last"))
    loss_end = F.when(is_reply, F.length("text") - len(TURN_END))
    return (
        examples.select("id", "role", "length", "example", "last", F.array_join("parts", "").alias("text"))
        .select(
            F.col("id").alias(id_col), "example", "text", (loss_end - F.col("length")).alias("loss_start"),
            loss_end.alias("loss_end"), "last",
        )
    )


def trained_text(text: Column, loss_start: Column, loss_end: Column) -> Column:
    """The original text under an example's loss mask; null without a target."""
    return unescape(F.substring(text, loss_start + 1, loss_end - loss_start))


def read_turns(text: Column) -> Column:
    """The turns of an example as ``array<struct<role string, text string>>``."""
    written = F.split(text, TURN_END, -1)
    written = F.slice(written, 1, F.size(written) - 1)
    role = lambda turn: F.when(~turn.startswith("<turn>"), F.regexp_extract(turn, "^<turn ([^>]*)>", 1))
    body = lambda turn: F.regexp_replace(turn, "^<turn[^>]*>", "")
    return F.transform(
        written, lambda turn: F.struct(F.url_decode(role(turn)).alias("role"), unescape(body(turn)).alias("text"))
    )


def summarise_examples(examples: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What the examples of each conversation hold, read back from their texts.

    Returns the id, ``n_turns``, ``turns_sha256`` (of role, line feed, text and line feed for
    every turn), ``loss_chars`` and ``loss_sha256`` (length and digest of all trained texts in
    order) and ``formatted_chars`` (length of all examples). Examples without an id give a row each.
    """
    lines = F.transform("turns", lambda t: F.concat(F.coalesce(t["role"], F.lit("")), F.lit("\n"), t["text"], F.lit("\n")))
    read = examples.select(
        F.col(id_col).alias("id"), "example", F.length("text").cast("long").alias("formatted_chars"),
        trained_text(F.col("text"), F.col("loss_start"), F.col("loss_end")).alias("trained"),
        F.when(F.col("last"), read_turns(F.col("text"))).alias("turns"),
    ).withColumns({
        "n_turns": F.when(F.col("turns").isNotNull(), F.size("turns").cast("long")),
        "turns_sha256": F.sha2(F.array_join(lines, ""), 256),
    })
    replies = F.array_sort(F.collect_list(F.when(F.col("trained").isNotNull(), F.struct("example", "trained"))))
    whole = read.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max("n_turns").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
        F.array_join(F.transform(replies, lambda r: r["trained"]), "").alias("trained"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
    alone = read.where(F.col("id").isNull()).select(
        "id", "n_turns", "turns_sha256", F.coalesce("trained", F.lit("")).alias("trained"), "formatted_chars"
    )
    return whole.unionByName(alone).select(
        F.col("id").alias(id_col), "n_turns", "turns_sha256", F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars",
    )
