"""Positions of pattern matches in texts, as built-in column expressions.

A span is ``struct<start int, end int, value string, before string>`` in code points,
end exclusive. Patterns are Java regular expressions; matches are leftmost and do not
overlap. A null text has no spans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,end:int,value:string,before:string>>"
TYPED_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"

#: Arrays are scanned in blocks of this size, as a scan copies what it has for every element.
SCAN_BLOCK = 64


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` names it in a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column], levels: int = 2) -> Column:
    """For each of ``values``, all those before it combined, starting from 0.

    ``combine`` is associative, such as a sum or a maximum of numbers from 0. Blocks are
    scanned by themselves and then shifted by what precedes them, so time grows
    with the length of the array and not with its square.
    """

    def scan(block: Column) -> Column:
        return F.aggregate(
            block, F.array(F.lit(0)), lambda acc, v: F.concat(acc, F.array(combine(F.element_at(acc, -1), v)))
        )

    def shift(block: Column, offset: Column) -> Column:
        return F.transform(F.slice(block, 1, F.size(block) - 1), lambda v: combine(offset, v))

    def in_blocks(values: Column) -> Column:
        last = F.greatest(F.ceil(F.size(values) / SCAN_BLOCK).cast("int") - 1, F.lit(0))
        blocks = F.transform(F.sequence(F.lit(0), last), lambda i: scan(F.slice(values, i * SCAN_BLOCK + 1, SCAN_BLOCK)))
        return bind(
            blocks,
            lambda b: F.flatten(
                F.zip_with(b, running(F.transform(b, lambda x: F.element_at(x, -1)), combine, levels - 1), shift)
            ),
        )

    if levels:
        return bind(values, in_blocks)
    return bind(scan(values), lambda found: F.slice(found, 1, F.size(found) - 1))


def match_spans(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` in ``text`` with its position and the text since the match before it.

    Positions are running lengths over the matches and the text between them, so
    only texts with a match pay for the second pass that cuts out the gaps.
    """

    def place(pairs: Column) -> Column:
        widths = F.transform(pairs, lambda p: F.length(p["before"]) + F.length(p["value"]))

        def span(pair: Column, at: Column) -> Column:
            start = at + F.length(pair["before"])
            end = start + F.length(pair["value"])
            return F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), pair["before"].alias("before"))

        return F.zip_with(pairs, running(widths, lambda a, b: a + b), span)

    def with_gaps(found: Column) -> Column:
        pairs = F.zip_with(
            found,
            F.slice(F.split(text, pattern, -1), 1, F.size(found)),
            lambda value, gap: F.struct(value.alias("value"), gap.alias("before")),
        )
        return F.when(F.size(found) > 0, bind(pairs, place)).otherwise(F.array().cast(SPANS))

    found = bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), with_gaps)
    return F.coalesce(found, F.array().cast(SPANS))


def with_reach(spans: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use(span, reach)`` for each of the ordered ``spans``; ``reach`` is where those before it end at the latest."""
    return bind(
        spans, lambda s: F.zip_with(s, running(F.transform(s, lambda x: x["end"]), lambda a, b: F.greatest(a, b)), use)
    )


def typed(spans: Column, kind: str, rank: int) -> Column:
    """Spans labelled with their kind; ``rank`` orders kinds that start together."""
    return F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")
        ),
    ).cast(TYPED_SPANS)


def in_order(groups: Sequence[Column]) -> Column:
    """All typed spans by start, then by the order of their kinds."""
    return F.array_sort(F.concat(*groups))


def spans_text(spans: Column) -> Column:
    """Typed spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
