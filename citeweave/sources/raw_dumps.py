"""Salvaging paper records straight from raw dump files, in parallel.

A dump on shared storage can be gigabytes in one JSON array, which a
multi-line JSON read parses in a single task. Pretty-printed dumps start each
record on a line ``  {`` (two-space indent), so the text reader can cut files
at the separator ``\\n  {`` into splits of its usual size; a record that crosses
a split boundary is read whole by the split it starts in. Each piece is
scanned like a small dump (``citeweave.sources.scan``) and parsed in Spark.

Element numbers follow file order. Pieces are ordered by the split they come
from (its byte offset) and their position in it; per-split element counts give
each split's first element number, so no file is ever gathered into one task.
A dump with no separator (written on one line) is one piece, read by one task.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.sources import scan
from citeweave.sources.dumps import parse_record
from citeweave.sources.scan import split_array

# Ship the scanner and this module's UDFs to Python workers by value, so
# executors need not have the package installed to run them.
cloudpickle.register_pickle_by_value(scan)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_SEPARATOR = "\n  {"

_SCANNED = "file_name string, block bigint, idx bigint, kind string, text string"


def _scan_split_pieces(batches):
    """Scan the pieces of each split in read order and number their items.

    A split lies wholly in one task and its pieces arrive in file order, so a
    running count per (file, split) is the item's position within the split.
    """
    counters: dict[tuple[str, int], int] = {}
    for pdf in batches:
        rows = []
        for name, block, text in zip(pdf["file_name"], pdf["block"], pdf["value"]):
            key = (name, int(block))
            first = block == 0 and key not in counters
            n = counters.get(key, 0)
            # Every piece but a file's first lost its opening "{" to the
            # separator; as an array fragment it scans like a small dump.
            _, items = split_array(text if first else "[{" + text)
            for _, kind, item in items:
                rows.append((name, int(block), n, kind, item))
                n += 1
            counters[key] = n
        yield pd.DataFrame(rows, columns=["file_name", "block", "idx", "kind", "text"])


def salvage_files(spark: SparkSession, path: str, record_sep: str = RECORD_SEPARATOR) -> DataFrame:
    """Every complete record of the dump files under ``path``, and the broken pieces.

    Output as ``salvage_records``: ``file_name, element_no, status, id, title,
    year, references, raw``, with ``file_name`` the file's full path.
    """
    pieces = (
        spark.read.option("lineSep", record_sep)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            "value",
        )
    )
    scanned = pieces.mapInPandas(_scan_split_pieces, _SCANNED).checkpoint(eager=True)
    per_block = scanned.groupBy("file_name", "block").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # One row per split: a file's window holds its splits, not its records.
    offsets = per_block.select(
        "file_name", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
    )
    numbered = scanned.join(F.broadcast(offsets), ["file_name", "block"]).withColumn(
        "element_no", (F.col("offset") + F.col("idx")).cast("bigint")
    )
    p = numbered.withColumn("p", F.when(F.col("kind") == "element", parse_record(F.col("text"))))
    ok = F.col("p").isNotNull()
    return p.select(
        "file_name",
        "element_no",
        F.when(ok, F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        F.col("p.id").alias("id"),
        F.col("p.title").alias("title"),
        F.col("p.year").alias("year"),
        F.col("p.references").alias("references"),
        F.when(~ok, F.col("text")).alias("raw"),
    )
