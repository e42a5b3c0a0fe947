"""JSON documents and CSV files written by executors, in order.

Spark writes a folder of part files, one per task, named by partition index.
A viewer needs one document, so each output is laid out so that the part files,
concatenated in name order (``cat <folder>/part-*``), form exactly one valid
JSON document or one CSV file with a single header. The layout is a union whose
partition order is the document order: an opening line, the first record, the
other records (each line starting with a comma), and a closing line. No task
ever holds more than its own share of records.

A record line may carry several copies of one record: multisets are counted per
distinct key first (which combines map-side), so the key is unique and the
first record is well defined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COPIES_PER_LINE = 1000


def part_index():
    """The part number of the file a row was read from (``part-00007`` gives 7)."""
    return F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("int")


@dataclass(frozen=True)
class Section:
    """One array of a document: ``opening``, then records, then ``closing``.

    ``records`` has a JSON text column ``json``, unique ``keys`` and an optional
    ``mult`` column counting copies of the record.
    """

    opening: str
    records: DataFrame
    keys: tuple[str, ...]
    closing: str
    mult: str | None = None


def _line(spark: SparkSession, text: str) -> DataFrame:
    # A local table keeps a partition of its own in a union; one made by coalesce(1)
    # would be merged with records that are in a single partition too.
    return spark.sql("SELECT * FROM VALUES (:text) AS t(value)", args={"text": text})


def _section_lines(spark: SparkSession, section: Section) -> list[DataFrame]:
    recs, keys, text = section.records, list(section.keys), F.col("json")
    if section.mult:
        # a much repeated record takes several lines, so that none grows without bound
        n = F.col(section.mult)
        chunks = F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / COPIES_PER_LINE).cast("bigint"))
        recs = recs.withColumn("chunk", F.explode(chunks))
        copies = F.least(F.lit(COPIES_PER_LINE), n - F.col("chunk") * COPIES_PER_LINE).cast("int")
        keys, text = [*keys, "chunk"], F.array_join(F.array_repeat(F.col("json"), copies), ",")
    key = F.struct(*keys)
    first = recs.agg(F.min(key).alias("k")).first()["k"]
    parts = [_line(spark, section.opening)]
    if first is not None:
        first_key = F.struct(*[F.lit(first[k]).alias(k) for k in keys])
        is_first = key == first_key
        parts.append(recs.where(is_first).select(text.alias("value")))
        parts.append(recs.where(~is_first).select(F.concat(F.lit(","), text).alias("value")))
    parts.append(_line(spark, section.closing))
    return parts


def write_document(spark: SparkSession, sections: list[Section], path: str) -> None:
    """Write the sections as one JSON document laid out over ordered part files.

    Each section's records are read three times (first key, first record, the
    rest), so they are persisted for the write and released after it; a lost
    executor's share is recomputed from the lineage.
    """
    kept = [Section(s.opening, s.records.persist(StorageLevel.MEMORY_AND_DISK), s.keys, s.closing, s.mult) for s in sections]
    try:
        lines: list[DataFrame] = []
        for s in kept:
            lines.extend(_section_lines(spark, s))
        out = lines[0]
        for df in lines[1:]:
            out = out.union(df)
        out.write.text(path)
    finally:
        for s in kept:
            s.records.unpersist()


def write_json_array(
    spark: SparkSession, records: DataFrame, keys: tuple[str, ...], path: str, mult: str | None = None
) -> None:
    """Write ``records.json`` as one JSON array (valid and ``[]``-like when empty)."""
    write_document(spark, [Section("[", records, keys, "]", mult)], path)


def read_document_section(
    spark: SparkSession, path: str, schema: T.StructType, opening: str = "[", closing: str = "]"
) -> DataFrame:
    """Read back the records of the section that ``opening`` starts in a document
    written by ``write_document``.

    Record lines never share a part file with structural lines, so the section's
    records are the record lines in files after the one holding ``opening`` and
    before the next one holding ``closing``.
    """
    lines = spark.read.text(path).select("value", part_index().alias("part"))
    value = F.col("value")
    is_record = (value.startswith("{") | value.startswith(",{")) & ~value.endswith("[")
    marks = lines.where(~is_record & value.isin(opening, closing)).select("value", "part").collect()
    lo = min(r["part"] for r in marks if r["value"] == opening)
    hi = min(r["part"] for r in marks if r["value"] == closing and r["part"] >= lo)
    recs = lines.where(is_record & (F.col("part") > lo) & (F.col("part") < hi))
    text = F.regexp_replace(value, r"^,", "")
    array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema))
    return recs.select(F.explode(array).alias("r")).select("r.*")


CSV_OPTIONS = {
    "sep": ";",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(spark: SparkSession, records: DataFrame, path: str) -> None:
    """Write ``records`` as ';'-separated CSV with one header line.

    The header is its own first part file; values holding ';', quotes or line
    breaks are quoted, spaces are kept and an empty string is written as "".
    """
    names = {f"c{i}": c for i, c in enumerate(records.columns)}
    header = spark.sql(f"SELECT * FROM VALUES ({', '.join(f':{n}' for n in names)})", args=names)
    body = records.select(*[F.col(c).cast("string") for c in records.columns])
    header.union(body).write.options(**CSV_OPTIONS).option("header", False).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a CSV written by ``write_csv``; empty strings stay empty."""
    rows = (
        spark.read.options(**CSV_OPTIONS)
        .option("header", False)
        .option("multiLine", True)
        .option("lineSep", "\n")  # else a carriage return inside a value could be taken for it
        .option("nullValue", "\u0000")
        .schema(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
        .csv(path)
        .withColumn("__part", part_index())
    )
    first = rows.agg(F.min("__part")).first()[0]
    body = rows.where(F.col("__part") != F.lit(first)) if first is not None else rows
    return body.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def count_csv_records(spark: SparkSession, path: str, n_columns: int) -> int:
    """Records in a CSV written by ``write_csv``, header excluded."""
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(n_columns)])
    return read_csv(spark, path, schema).count()
