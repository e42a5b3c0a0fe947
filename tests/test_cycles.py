"""Circles of citation against plain searches, on random graphs, rings, chains and hubs."""

import os
import random
from collections import Counter, defaultdict

import pytest

from citeweave.operators import cycles as Y
from citeweave.operators import network as N
from citeweave.operators.settle import stored
from citeweave.plans import jobs
from tests.test_network import SCHEMA, chain, plain, random_papers, star


def rings(*sizes):
    """Made-up papers in rings of the given sizes, each ring citing the next."""
    rows, before = [], None
    for at, size in enumerate(sizes):
        ids = [f"r{at}-{i:05d}" for i in range(size)]
        random.Random(at).shuffle(ids)
        rows += [(a, [b]) for a, b in zip(ids, ids[1:] + ids[:1])]
        rows += [(before, [ids[0]])] if before else []
        before = ids[-1]
    return rows


def circles(rows):
    """Each paper's circle and its size: papers in reach forwards and backwards."""
    ids, cites, _ = plain(rows)
    out, into = defaultdict(set), defaultdict(set)
    for a, b in cites:
        out[a].add(b)
        into[b].add(a)

    def reach(start, step, among):
        seen, todo = {start}, [start]
        while todo:
            new = (step[todo.pop()] & among) - seen
            seen |= new
            todo += new
        return seen

    left, found = set(ids), {}
    for i in sorted(ids):
        if i in left:
            circle = reach(i, out, left) & reach(i, into, left)
            left -= circle
            if len(circle) > 1:
                found |= dict.fromkeys(circle, (i, len(circle)))
    return found


GRAPHS = {
    "dense": (random_papers(4, 60, 130), {"block_nodes": 15, "hub_links": 6}),
    "rings and a chain": (rings(2, 700, 3, 40) + chain(1500), {"block_nodes": 400}),
    "hub": (star(200) + [("hub", ["s0007", "s0100"])], {"block_nodes": 50, "hub_links": 40}),
    "empty": ([(None, ["a"]), ("a", ["a", None])], {}),
}


@pytest.mark.parametrize("name", GRAPHS)
def test_circles(spark, name):
    rows, sizes = GRAPHS[name]
    network = N.paper_network(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = network.named(network.named(Y.citation_circles(network, **sizes)), "circle", "circle").collect()
    assert {r.paper_id: (r.circle, r.size) for r in found} == circles(rows) and len(found) == len(circles(rows))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_on_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = [(r.id, r.references) for r in spark.read.parquet(f"{path}/papers.parquet").select("id", "references").collect()]
    found = jobs.citation_cycles(spark, path)
    assert found.columns == ["paper_id", "circle", "size"]
    assert Counter(map(tuple, found.collect())) == Counter((i, *c) for i, c in circles(rows).items())


def test_stored_tables_are_joined_without_broadcast(spark, capsys):
    table = stored(spark.range(100).toDF("node"))
    joined = table.where("node > 5").join(spark.range(100).toDF("node"), "node")
    joined.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan and joined.count() == 94
