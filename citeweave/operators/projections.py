"""Column projections of the paper table and an ordered preview."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.schema import CORE_COLUMNS, METADATA_COLUMNS


def paper_core(papers: DataFrame) -> DataFrame:
    """The four fields the graph needs: id, title, year, references."""
    return papers.select(*CORE_COLUMNS)


def paper_metadata(papers: DataFrame) -> DataFrame:
    """Fourteen descriptive fields, nested ones intact, in display order."""
    return papers.select(*METADATA_COLUMNS)


def preview(df: DataFrame, n: int = 10, order_by: list[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order (ascending, nulls last).

    A top-k: each task keeps its own first ``n`` rows and only those meet, so
    no task sorts the whole table.
    """
    keys = order_by if order_by is not None else df.columns[:3]
    cols = [F.col(k).asc_nulls_last() if isinstance(k, str) else k for k in keys]
    return df.orderBy(*cols).limit(n)
