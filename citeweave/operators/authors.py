"""Researchers: their impact, and the communities that write together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from citeweave.operators.components import star_edges, write_once


def author_ids(authors: Column) -> Column:
    """The distinct ids in an author list, without null and empty ones; null for a null list."""
    return F.array_distinct(F.filter(F.transform(authors, lambda a: a["id"]), lambda i: i.isNotNull() & (i != "")))


def _impact(rows: DataFrame, published: DataFrame, keys: list[str]) -> DataFrame:
    """``papers, citations, h_index`` for each combination of ``keys`` in the distinct pairs of ``published``.

    A paper has the highest citation count among its ``rows`` (0 if all are null). Papers are
    first counted per citation number, so the many papers of one key never gather in one window.
    """
    cited = rows.groupBy("id").agg(F.coalesce(F.max("n_citation"), F.lit(0)).alias("cited"))
    levels = published.join(cited, "id").groupBy(*keys, "cited").agg(F.count("*").alias("n"))
    upwards = Window.partitionBy(*keys).orderBy(F.desc("cited"))
    # so many papers have at least this many citations
    reached = levels.withColumn("h", F.least("cited", F.sum("n").over(upwards)))
    return reached.groupBy(*keys).agg(
        F.sum("n").alias("papers"),
        F.sum(F.col("cited") * F.col("n")).alias("citations"),
        F.greatest(F.max("h"), F.lit(0)).alias("h_index"),
    )


def author_impact(papers: DataFrame) -> DataFrame:
    """Per author: ``author_id, papers, citations, h_index``.

    A paper is a distinct non-null id and has the authors of any of its rows.
    """
    rows = papers.where(F.col("id").isNotNull())
    wrote = rows.select("id", F.explode(author_ids(F.col("authors"))).alias("author_id")).distinct()
    return _impact(rows, wrote, ["author_id"])


def venue_impact(papers: DataFrame) -> DataFrame:
    """Per venue and year: ``venue, year, papers, citations, h_index``.

    A paper counts for each venue and year that stand together in one of its rows. Venue
    names are compared exactly; rows without a venue name or a year count for none.
    """
    rows = papers.where(F.col("id").isNotNull())
    published = rows.select("id", F.col("venue.raw").alias("venue"), "year").where("venue != '' AND year IS NOT NULL")
    return _impact(rows, published.distinct(), ["venue", "year"])


def papers_of_top_author(papers: DataFrame) -> DataFrame:
    """The distinct papers (``paper_id``) of the author with the most, or with the lowest id of those."""
    wrote = papers.where(F.col("id").isNotNull()).select(
        F.col("id").alias("paper_id"), F.explode(author_ids(F.col("authors"))).alias("author_id")
    ).distinct()
    top = wrote.groupBy("author_id").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "author_id").limit(1)
    return wrote.join(F.broadcast(top), "author_id", "left_semi").select("paper_id")


def collaboration_components(bylines: DataFrame) -> DataFrame:
    """Connected components of the co-author graph: ``author_id, component, size``.

    Each list links its authors to its lowest id, which joins the same authors as all
    pairs would. ``component`` is the lowest author id reached.
    """
    lists = bylines.select(author_ids(F.col("authors")).alias("ids"))
    authors = lists.select(F.explode("ids").alias("author_id")).distinct()
    links = lists.where(F.size("ids") > 1).select(F.array_min("ids").alias("src"), F.explode("ids").alias("dst"))
    members = star_edges(links).select(F.col("b").alias("author_id"), F.col("a").alias("component"))
    labels = write_once(
        authors.join(members, "author_id", "left").withColumn("component", F.coalesce("component", "author_id"))
    )
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select("author_id", "component", "size")


def missing_works(papers: DataFrame) -> DataFrame:
    """Cited works that are no paper of the table: ``cited_id, citing_papers, joined_components``.

    ``joined_components`` counts the components, linked by citations within the table, in which
    the citing papers lie: what fetching the work would join. Ids are compared exactly.
    """
    rows = papers.where(F.col("id").isNotNull())
    ids = rows.select("id").distinct()
    cites = rows.select("id", F.explode("references").alias("cited_id")).where(F.col("cited_id").isNotNull()).distinct()
    known = ids.select(F.col("id").alias("cited_id"), F.lit(True).alias("known"))
    marked = write_once(cites.join(known, "cited_id", "left"))
    links = marked.where("known").select(F.col("id").alias("src"), F.col("cited_id").alias("dst"))
    members = star_edges(links).select(F.col("b").alias("id"), F.col("a").alias("component"))
    missing = marked.where("known IS NULL").select("id", "cited_id").join(members, "id", "left")
    return (
        missing.groupBy("cited_id", F.coalesce("component", "id").alias("component"))
        .agg(F.count("*").alias("n"))
        .groupBy("cited_id")
        .agg(F.sum("n").alias("citing_papers"), F.count("*").alias("joined_components"))
    )
