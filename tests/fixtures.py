"""Small hand-made paper tables with the awkward cases of real dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORE = "id string, title string, year bigint, `references` array<string>"

# Eight made-up papers: repeated and dangling references, a paper with no
# reference list, a self-citation, a null element, a title with a line break
# and one in CJK. "x" is cited but absent.
HAND_MADE = [
    ("a", "Alpha; one", 2001, ["b", "b", "x"]),
    ("b", "Béta", 2002, ["c"]),
    ("c", None, 2003, None),
    ("d", "Delta", None, ["d"]),
    ("e", "Same!", 2005, ["f", None]),
    ("f", "Same?", 2006, []),
    ("g", "line\nbreak", 2007, ["x"]),
    ("h", "数据", 2008, []),
]


def hand_made(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(HAND_MADE, CORE)


def vid(s: str) -> int:
    """Java's 32-bit string hash, computed over UTF-16 code units."""
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "big")) % 2**32
    return h - 2**32 if h >= 2**31 else h
