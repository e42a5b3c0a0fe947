"""Vertex ids: the 32-bit polynomial string hash of a paper id.

The hash is Java's ``String.hashCode``: over the UTF-16 code units u of s,
``h = 31 * h + u`` modulo 2^32 starting from 0, read as a signed 32-bit value.
It is written as one built-in higher-order expression so it stays in the JVM and
is deterministic for Catalyst. ``split(s, '')`` walks code points, so a code
point above U+FFFF is folded in as its surrogate pair (high then low unit), which
is ``h * 31^2 + high * 31 + low``. ANSI mode rejects overflow, hence the modulo
at each step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MOD = 4294967296  # 2^32
_HALF = 2147483648  # 2^31


def _step(h: Column, c: Column) -> Column:
    cp = F.ascii(c).cast("bigint")
    bmp = F.pmod(h * 31 + cp, F.lit(_MOD))
    offset = cp - 65536
    high = F.shiftright(offset, 10) + 55296
    low = offset.bitwiseAND(F.lit(1023)) + 56320
    astral = F.pmod(h * 961 + high * 31 + low, F.lit(_MOD))
    return F.when(cp < 65536, bmp).otherwise(astral)


def java_string_hash(col: Column | str) -> Column:
    """Signed 32-bit Java string hash of ``col`` as bigint; null stays null."""
    s = F.col(col) if isinstance(col, str) else col
    unsigned = F.aggregate(F.split(s, ""), F.lit(0).cast("bigint"), _step)
    # split('', '') gives [''] whose ascii is 0, so the empty string hashes to 0.
    return F.pmod(unsigned + _HALF, F.lit(_MOD)) - _HALF


def with_vertex_id(
    df: DataFrame, col: str = "id", out: str = "vertex_id", id_scheme: str = "java32"
) -> DataFrame:
    """Add the vertex id of string column ``col`` as ``out``."""
    return df.withColumn(out, vertex_key(col, id_scheme))


JAVA32 = "java32"
NATURAL = "natural"


def vertex_key(col: Column | str, id_scheme: str = JAVA32) -> Column:
    """The vertex id of a paper id under ``id_scheme``.

    ``java32`` is the 32-bit hash above: numeric ids as graph viewers expect,
    at the price of rare collisions that merge papers. ``natural`` keeps the
    paper id string itself, so no two papers ever share a vertex.
    """
    if id_scheme == JAVA32:
        return java_string_hash(col)
    if id_scheme == NATURAL:
        return F.col(col) if isinstance(col, str) else col
    raise ValueError(f"unknown id scheme {id_scheme}")
