"""Carrying whole rows past an operator's own columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_row(table: DataFrame) -> Column:
    """All columns as one struct, so that no name of theirs can clash with another."""
    return F.struct(*[F.col(f"`{c}`") for c in table.columns])
