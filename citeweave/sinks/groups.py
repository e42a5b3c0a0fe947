"""The component groups file, written without gathering any component.

``<out>_components.json`` is one JSON array of ``{componentId, papers}``
objects. The giant component can hold half of all papers, so its object is
never built in one place: the file holds one paper id per line, ordered by
(component, paper id) with range partitioning, so each task writes its own
range. A component's first line opens its object and its last line closes it,
which per-component first and last ids (one row per component) decide.
Concatenated in name order, the part files are the one document.

Reading it back assigns each line to the component whose opening line came
last before it: within a read split by a window over that split, and across
splits from one summary row per split.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.operators.skew import lookup_join
from citeweave.sinks.files import part_index

_OPEN, _CLOSE = "[", "]"


# A JSON string literal.
_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*"'


def _json_value(col: str):
    # The number or string as a JSON literal, escaped by Spark's JSON writer.
    return F.regexp_extract(F.to_json(F.array(F.col(col))), r"(?s)^\[(.*)\]$", 1)


def _parsed(literal, kind: str):
    return F.from_json(F.concat(F.lit("["), literal, F.lit("]")), f"array<{kind}>").getItem(0)


def write_groups(
    spark: SparkSession,
    members: DataFrame,
    path: str,
    hot_components: list | None = None,
    parts: int | None = None,
) -> None:
    """Write ``members`` (``component, paper_id``) as the groups document.

    The rows are read several times (ends, range bounds, the write), so they
    are persisted for the write and released after it.
    """
    rows = members.select("component", "paper_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write(spark, rows, path, hot_components, parts)
    finally:
        rows.unpersist()


def _write(spark: SparkSession, rows: DataFrame, path: str, hot_components: list | None, parts: int | None) -> None:
    ends = rows.groupBy("component").agg(F.min("paper_id").alias("lo"), F.max("paper_id").alias("hi"))
    first_component = ends.agg(F.min("component")).first()[0]
    marked = lookup_join(rows, ends, "component", "component", "inner", hot=hot_components)
    opening = F.concat(
        F.when(F.col("component") == F.lit(first_component), F.lit("")).otherwise(F.lit(",")),
        F.lit('{"componentId":'),
        _json_value("component"),
        F.lit(',"papers":['),
    )
    line = F.concat(
        F.when(F.col("paper_id") == F.col("lo"), opening).otherwise(F.lit(",")),
        _json_value("paper_id"),
        F.when(F.col("paper_id") == F.col("hi"), F.lit("]}")).otherwise(F.lit("")),
    )
    # Without a part count, adaptive execution may merge neighbouring ranges,
    # which keeps their order.
    by_range = (
        marked.repartitionByRange(parts, "component", "paper_id")
        if parts
        else marked.repartitionByRange("component", "paper_id")
    )
    ranged = (
        by_range
        .sortWithinPartitions("component", "paper_id")
        .select(line.alias("value"))
    )
    header = spark.createDataFrame([(_OPEN,)], "value string").coalesce(1)
    footer = spark.createDataFrame([(_CLOSE,)], "value string").coalesce(1)
    header.union(ranged).union(footer).write.text(path)


def read_groups(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """Read the groups document back: ``componentId, papers`` (sorted).

    ``id_type`` is the type of the component labels, ``string`` where they are paper ids.
    """
    lines = (
        spark.read.text(path)
        .select(
            "value",
            part_index().alias("part"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
        )
        .where(~F.col("value").isin(_OPEN, _CLOSE))
    )
    # Materialise so each line keeps its position however often the plan reruns.
    lines = lines.checkpoint(eager=True)
    header = F.regexp_extract("value", rf'(?s)^,?\{{"componentId":(-?\d+|{_STRING}),"papers":', 1)
    with_header = lines.withColumn("opened", F.when(header != "", _parsed(header, id_type)))
    split_key = ["part", "block"]
    # The last component opened in each split: one row per split.
    last_open = (
        with_header.where(F.col("opened").isNotNull())
        .groupBy(*split_key)
        .agg(F.max_by("opened", "pos").alias("last"))
        .collect()
    )
    carry, incoming = None, {}
    splits = sorted({(r["part"], r["block"]) for r in with_header.select(*split_key).distinct().collect()})
    last_by_split = {(r["part"], r["block"]): r["last"] for r in last_open}
    for key in splits:
        incoming[key] = carry
        carry = last_by_split.get(key, carry)
    carried = spark.createDataFrame(
        [(p, b, c) for (p, b), c in incoming.items()], f"part int, block bigint, carried {id_type}"
    )
    in_split = Window.partitionBy(*split_key).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    owned = with_header.join(carried, split_key, "left").withColumn(
        "componentId", F.coalesce(F.last("opened", ignorenulls=True).over(in_split), F.col("carried"))
    )
    token = F.regexp_extract("value", rf'(?s)({_STRING})(\]\}})?$', 1)
    return owned.groupBy("componentId").agg(F.sort_array(F.collect_list(_parsed(token, "string"))).alias("papers"))
