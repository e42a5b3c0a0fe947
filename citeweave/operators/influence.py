"""What citations say about papers: their influence, what is cited together, and how close their surroundings are."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.operators.components import write_once
from citeweave.operators.network import Network

PASSED_ON = 0.85
#: Rounds of passing influence on between two looks at what they change.
ROUNDS = 5


def influence(network: Network, error: float = 1e-5) -> DataFrame:
    """``node, score``: papers cited by influential papers score higher; scores add up to 1.

    Every paper passes 85 percent of its score on in equal parts to what it cites, a paper
    that cites nothing to all papers; the rest is dealt evenly. What reaches all papers alike
    only scales the scores, so they are found without it: y = 1 + 0.85 A y from y = 1, where A
    deals a paper's value over its citations. Values only grow. Once no value grows by more
    than ``error`` over some rounds, all that is still missing is at most ``error`` times the
    exact value, for every paper by itself.
    """
    leaving = network.cites.groupBy("src").agg(F.count("*").alias("all"))
    repeats = network.cites.groupBy("src", "dst").agg(F.count("*").alias("n"))
    shares = write_once(repeats.join(leaving, "src").select("src", "dst", (F.lit(PASSED_ON) * F.col("n") / F.col("all")).alias("share")))
    base = network.nodes.select("node", F.lit(1.0).alias("value"))
    values, growth = write_once(base), float("inf")
    while growth > error:
        now = values
        for _ in range(ROUNDS):
            passed = now.select("node", "value").join(shares, F.col("node") == F.col("src"))
            passed = passed.select(F.col("dst").alias("node"), (F.col("value") * F.col("share")).alias("value"))
            now = base.unionByName(passed).groupBy("node").agg(F.sum("value").alias("value"))
        before = values.select("node", F.col("value").alias("before"))
        values = write_once(now.join(before, "node").select("node", "value", (F.col("value") - F.col("before")).alias("grown")))
        growth = values.agg(F.max("grown")).first()[0] or 0.0
    total = values.agg(F.sum("value")).first()[0]
    return values.select("node", (F.col("value") / F.lit(total)).alias("score"))


def cited_together(network: Network, k: int = 10) -> DataFrame:
    """The ``k`` papers most often cited together with each: ``node, rank, related, cited_together``.

    Every citing paper counts once for a pair, however often it cites either; ties go to the
    lower node. Each pair is counted once, with the lower node first, and then read both ways.
    """
    lists = network.cites.groupBy("src").agg(F.array_sort(F.collect_set("dst")).alias("cited")).where(F.size("cited") > 1)
    lower = lists.select("cited", F.posexplode("cited").alias("at", "a"))
    # a generator row at a time: the pairs of a long list are never held together
    pairs = lower.select("a", F.explode(F.slice("cited", F.col("at") + 2, F.size("cited"))).alias("b"))
    counts = write_once(pairs.groupBy("a", "b").agg(F.count("*").alias("cited_together")))
    both = counts.select(F.col("a").alias("node"), F.col("b").alias("related"), "cited_together").unionByName(
        counts.select(F.col("b").alias("node"), F.col("a").alias("related"), "cited_together")
    )
    nearest = Window.partitionBy("node").orderBy(F.desc("cited_together"), "related")
    return both.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select(
        "node", "rank", "related", "cited_together"
    )


def triangles(network: Network) -> DataFrame:
    """How many of a paper's neighbours are linked to each other: ``node, links, triangles, clustering``.

    ``clustering`` is the share of all pairs of neighbours, null with fewer than two. Links point
    from the paper with fewer neighbours to the one with more, so that even papers with very many
    neighbours start few of them: at most the square root of twice the number of all links. Every
    triangle then shows once, as two links from one paper whose ends are linked.
    """
    links = network.links()
    ends = links.select(F.explode(F.array("a", "b")).alias("node"))
    degrees = write_once(ends.groupBy("node").agg(F.count("*").alias("links")))
    for end in ("a", "b"):
        links = links.join(degrees.select(F.col("node").alias(end), F.col("links").alias(f"{end}_links")), end)
    up = F.struct("a_links", "a") < F.struct(F.col("b_links").alias("a_links"), F.col("b").alias("a"))
    upwards = write_once(links.select(F.when(up, F.col("a")).otherwise(F.col("b")).alias("low"), F.when(up, F.col("b")).otherwise(F.col("a")).alias("high")))
    lists = upwards.groupBy("low").agg(F.array_sort(F.collect_list("high")).alias("highs")).where(F.size("highs") > 1)
    first = lists.select("low", "highs", F.posexplode("highs").alias("at", "x"))
    open_pairs = first.select("low", "x", F.explode(F.slice("highs", F.col("at") + 2, F.size("highs"))).alias("y"))
    closing = upwards.select(F.least("low", "high").alias("x"), F.greatest("low", "high").alias("y"))
    corners = open_pairs.join(closing, ["x", "y"]).select(F.explode(F.array("low", "x", "y")).alias("node"))
    counted = corners.groupBy("node").agg(F.count("*").alias("triangles"))
    pairs = F.col("links") * (F.col("links") - 1) / 2
    return (
        network.nodes.select("node").join(degrees, "node", "left").join(counted, "node", "left")
        .select("node", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("triangles", F.lit(0)).alias("triangles"))
        .withColumn("clustering", F.when(F.col("links") > 1, F.col("triangles") / pairs))
    )
