"""The cut-JSON fixer rule, applied to a column of texts.

Keep the text up to and including its last '}', or else its last ']', then
check that what is kept is exactly one JSON value (white space around it is
allowed, anything after it is not). Brackets inside strings count like any
other character: the rule is textual, which is what makes it a quick fixer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIXED, INVALID, NO_BRACKET = "fixed", "invalid", "no_bracket"


def cut_text(text: Column) -> Column:
    """``text`` up to its last '}', else its last ']', else null."""
    upto_brace = F.regexp_extract(text, r"(?s)^(.*\})", 1)
    upto_bracket = F.regexp_extract(text, r"(?s)^(.*\])", 1)
    return F.when(F.instr(text, "}") > 0, upto_brace).when(F.instr(text, "]") > 0, upto_bracket)


def is_single_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value, white space allowed around it.

    Wrapping the text as the first element of a two-element array with an end
    marker rejects both trailing text and several comma-joined values.
    """
    probe = F.concat(F.lit("["), text, F.lit(',"__end__"]'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    values = F.from_json(probe, "array<string>", strict)
    return F.coalesce((F.size(values) == 2) & (values[1] == "__end__"), F.lit(False))


def repair_json(df: DataFrame, text_col: str = "text", key_col: str = "frag_id") -> DataFrame:
    """Per row: ``key, json, status`` with status ``fixed``, ``invalid`` or ``no_bracket``."""
    cut = cut_text(F.col(text_col))
    return df.select(key_col, cut.alias("json")).select(
        key_col,
        "json",
        F.when(F.col("json").isNull(), F.lit(NO_BRACKET))
        .when(is_single_json_value(F.col("json")), F.lit(FIXED))
        .otherwise(F.lit(INVALID))
        .alias("status"),
    )
