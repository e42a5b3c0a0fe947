"""Reading paper dumps, whole or damaged, into the paper table.

A dump is a JSON array of paper records. ``dump_elements`` cuts each dump text
into its top-level elements with a small string-aware scanner (an Arrow-batched
pandas UDF), then parses every element in Spark under the fixed paper schema. An
element whose fields have the wrong type (a quoted ``year``, a string where an
array belongs) is flagged by the parser's corrupt-record column.

* ``read_papers``: strict; a dump is read only when it is exactly one array of
  well-typed objects, otherwise it gives no rows and is reported as rejected.
* ``salvage_records``: keeps every complete, well-typed record of every dump and
  sets the broken rest aside.
* ``ingest_dumps``: salvage written to a papers table and a quarantine table,
  partitioned by file, so rerunning replaces rather than appends.
"""

from __future__ import annotations

import sys
from functools import reduce

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeweave.schema import PAPER_COLUMNS, PAPER_SCHEMA
from citeweave.operators.skew import lookup_join
from citeweave.sinks.files import part_index
from citeweave.sources import scan
from citeweave.sources.scan import split_array

# Ship the scanner and this module's UDFs to Python workers by value, so
# executors need not have the package installed to run them.
cloudpickle.register_pickle_by_value(scan)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ITEM = T.StructType(
    [
        T.StructField("element_no", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)
_SCAN = T.StructType(
    [T.StructField("valid_array", T.BooleanType()), T.StructField("items", T.ArrayType(_ITEM))]
)
_CORRUPT = "_corrupt_record"
_STRICT = {"columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _open_strings(kind: T.DataType) -> T.DataType:
    """``kind`` with variants for strings, as the JSON reader turns any value into a string."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _open_strings(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_open_strings(kind.elementType))
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _fits(value: Column, kind: T.DataType, types: tuple[str, ...] = ("STRING",)) -> Column:
    """True if every variant in ``value`` is null or of one of ``types``."""
    if isinstance(kind, T.StructType):
        checks = [
            # the inverted index comes as an object and is kept as its JSON text
            _fits(value[f.name], f.dataType, ("STRING", "OBJECT") if f.name == "indexed_abstract" else types)
            for f in kind.fields
        ]
        return reduce(lambda a, b: a & b, checks)
    if isinstance(kind, T.ArrayType):
        return F.coalesce(F.forall(value, lambda x: _fits(x, kind.elementType, types)), F.lit(True))
    if not isinstance(kind, T.StringType):
        return F.lit(True)
    found = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return F.regexp_extract(found, r"^\w+", 0).isin("VOID", *types)


def _close_strings(value: Column, kind: T.DataType) -> Column:
    """The parsed value under the paper schema."""
    if isinstance(kind, T.StructType):
        fields = F.struct(*[_close_strings(value[f.name], f.dataType).alias(f.name) for f in kind.fields])
        return F.when(value.isNotNull(), fields)
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: _close_strings(x, kind.elementType))
    return value.cast("string") if isinstance(kind, T.StringType) else value


_OPEN_SCHEMA = T.StructType(_open_strings(PAPER_SCHEMA).fields + [T.StructField(_CORRUPT, T.StringType())])


def parse_record(text: Column) -> Column:
    """The paper record in ``text``, or null unless it is a JSON object whose fields fit the paper schema.

    Standard JSON only: no single quotes, no NaN. A key may be repeated; its last value counts.
    """
    parsed = F.from_json(text, _OPEN_SCHEMA, _STRICT)
    good = text.startswith("{") & parsed[_CORRUPT].isNull() & _fits(parsed, PAPER_SCHEMA)
    return F.when(good, _close_strings(parsed, PAPER_SCHEMA))


@F.pandas_udf(_SCAN)
def _scan_bodies(bodies: pd.Series) -> pd.DataFrame:
    valid, items = [], []
    for body in bodies:
        ok, parts = split_array(body)
        valid.append(ok)
        items.append([{"element_no": n, "kind": k, "text": t} for n, k, t in parts])
    return pd.DataFrame({"valid_array": valid, "items": items})


def dump_elements(dumps: DataFrame, name_col: str = "file_name", body_col: str = "body") -> DataFrame:
    """One row per element or broken piece of each dump.

    Columns: ``file_name, valid_array, element_no, kind, text, status, record``.
    ``status`` is ``ok`` for a complete object whose fields fit the paper schema
    and ``rejected`` otherwise; ``record`` is the parsed paper (null unless ok).
    A dump with nothing in it (an empty array) keeps one row whose ``kind`` and
    ``status`` are null, so every dump has a verdict.
    """
    scanned = dumps.select(F.col(name_col).alias("file_name"), _scan_bodies(F.col(body_col)).alias("s"))
    items = scanned.select("file_name", "s.valid_array", F.explode_outer("s.items").alias("e")).select(
        "file_name", "valid_array", "e.element_no", "e.kind", "e.text"
    )
    record = F.when(F.col("kind") == "element", parse_record(F.col("text")))
    return items.withColumn("record", record).select(
        "file_name",
        "valid_array",
        "element_no",
        "kind",
        "text",
        F.when(F.col("record").isNotNull(), F.lit("ok")).when(F.col("kind").isNotNull(), F.lit("rejected")).alias("status"),
        "record",
    )


def salvage_records(dumps: DataFrame) -> DataFrame:
    """Every complete record of every dump, and the broken pieces.

    Output: ``file_name, element_no, status, id, title, year, references, raw``;
    ``raw`` holds the text of a rejected piece and is null when ``ok``.
    """
    els = dump_elements(dumps).where(F.col("kind").isNotNull())
    ok = F.col("status") == "ok"
    return els.select(
        "file_name",
        "element_no",
        "status",
        F.col("record.id").alias("id"),
        F.col("record.title").alias("title"),
        F.col("record.year").alias("year"),
        F.col("record.references").alias("references"),
        F.when(ok, F.lit(None).cast("string")).otherwise(F.col("text")).alias("raw"),
    )


def read_papers(dumps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Strictly read dumps: ``(papers, rejected_files)``.

    A dump is accepted when, after an optional byte-order mark and white space,
    it is exactly one JSON array of objects whose present fields all fit the
    schema. Accepted dumps give one row per element (``file_name`` plus every
    paper field); other dumps give none and are listed in ``rejected_files``.
    Each body is judged whole before its records become rows.
    """
    bodies = dumps.select("file_name", _scan_bodies(F.col("body")).alias("s")).select(
        "file_name",
        "s.valid_array",
        F.transform("s.items", lambda e: F.when(e["kind"] == "element", parse_record(e["text"]))).alias("records"),
    )
    accepted = F.col("valid_array") & F.forall("records", lambda r: r.isNotNull())
    # not a filter, which would be pushed below the parser and parse twice
    papers = bodies.select("file_name", F.inline(F.when(accepted, F.col("records"))))
    return papers.select("file_name", *PAPER_COLUMNS), bodies.where(~accepted).select("file_name")


def ingest_dumps(dumps: DataFrame, papers_path: str, quarantine_path: str) -> DataFrame:
    """Salvage all dumps into a papers table and a quarantine table.

    Both tables are Parquet, partitioned by ``file_name`` and written with
    dynamic partition overwrite, so a rerun of the same files replaces their
    partitions instead of adding copies. Nothing is deduplicated. Returns one
    row per input file: ``file_name, records_ok, records_rejected``.
    """
    els = dump_elements(dumps)
    ok = els.where(F.col("status") == "ok").select(
        *[F.col(f"record.{c}").alias(c) for c in PAPER_COLUMNS], "element_no", "file_name"
    )
    bad = els.where(F.col("status") == "rejected").select(
        F.col("element_no"), F.col("text").alias("raw"), "file_name"
    )
    for df, path in ((ok, papers_path), (bad, quarantine_path)):
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_name")
            .parquet(path)
        )
    return ingest_report(dumps, els)


def ingest_report(dumps: DataFrame, elements: DataFrame) -> DataFrame:
    """Per input file: ``file_name, records_ok, records_rejected``."""
    counts = elements.groupBy("file_name").agg(
        F.count_if(F.col("status") == "ok").cast("bigint").alias("records_ok"),
        F.count_if(F.col("status") == "rejected").cast("bigint").alias("records_rejected"),
    )
    return dumps.select("file_name").join(counts, "file_name", "left").select(
        "file_name",
        F.coalesce("records_ok", F.lit(0)).cast("bigint").alias("records_ok"),
        F.coalesce("records_rejected", F.lit(0)).cast("bigint").alias("records_rejected"),
    )


def reshard(papers: DataFrame, path: str, n: int = 64, fmt: str = "parquet") -> DataFrame:
    """Write ``papers`` into at most ``n`` files, rows of one id (null too) together.

    Rows are hash-partitioned on ``id`` into ``n`` tasks, each writing one file.
    Returns the files read back with ``file_no``, the 0-based file number.
    """
    spark = papers.sparkSession
    writer = papers.repartition(n, "id").write
    if fmt == "parquet":
        writer.parquet(path)
        back = spark.read.parquet(path)
    elif fmt == "json":
        writer.json(path)
        back = spark.read.schema(papers.schema).json(path)
    else:
        raise ValueError(f"unknown format {fmt}")
    return back.select(part_index().alias("file_no"), *papers.columns)


def merge_into_papers(papers: DataFrame, arrived: DataFrame) -> DataFrame:
    """Papers after merging ``arrived`` records (same columns).

    Existing rows whose id occurs among the arrived records are replaced by
    them; other arrived rows are added; rows with a null id are kept as they
    are, since they match nothing.
    """
    new_ids = arrived.where(F.col("id").isNotNull()).select("id").distinct()
    kept = lookup_join(papers, new_ids, "id", "id", "left_anti").select(*papers.columns)
    return kept.unionByName(arrived.select(*papers.columns))
