"""Fixed schemas of paper records and the column groups the jobs keep."""

from __future__ import annotations

from pyspark.sql import types as T

AUTHOR = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("org", T.StringType()),
    ]
)
OLD_AUTHOR = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("org", T.StringType()),
    ]
)
FIELD_OF_STUDY = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("w", T.DoubleType())]
)

# Every field of a paper record, in table order. ``indexed_abstract`` is kept as
# JSON text: its inverted index has one key per word, and keys that differ only
# in case would clash as struct fields.
PAPER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("doi", T.StringType()),
        T.StructField("issue", T.StringType()),
        T.StructField("keywords", T.ArrayType(T.StringType())),
        T.StructField("lang", T.StringType()),
        T.StructField("venue", T.StructType([T.StructField("raw", T.StringType())])),
        T.StructField("year", T.LongType()),
        T.StructField("n_citation", T.LongType()),
        T.StructField("page_start", T.StringType()),
        T.StructField("page_end", T.StringType()),
        T.StructField("volume", T.StringType()),
        T.StructField("issn", T.StringType()),
        T.StructField("isbn", T.StringType()),
        T.StructField("url", T.ArrayType(T.StringType())),
        T.StructField("abstract", T.StringType()),
        T.StructField("doc_type", T.StringType()),
        T.StructField("authors", T.ArrayType(AUTHOR)),
        T.StructField("fos", T.ArrayType(FIELD_OF_STUDY)),
        T.StructField("indexed_abstract", T.StringType()),
        T.StructField("v12_id", T.LongType()),
        T.StructField("v12_authors", T.ArrayType(OLD_AUTHOR)),
        T.StructField("references", T.ArrayType(T.StringType())),
    ]
)

PAPER_COLUMNS = [f.name for f in PAPER_SCHEMA.fields]

# The four fields the graph needs.
CORE_COLUMNS = ["id", "title", "year", "references"]

# The descriptive fields a notebook user looks at, in display order.
METADATA_COLUMNS = [
    "id",
    "title",
    "doi",
    "keywords",
    "n_citation",
    "year",
    "issn",
    "url",
    "abstract",
    "authors",
    "doc_type",
    "v12_authors",
    "references",
    "v12_id",
]

DUMP_FILE_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("body", T.StringType())]
)
