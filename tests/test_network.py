"""Reports on the citation network against plain versions, on random graphs, chains and hubs."""

import os
import random
from collections import Counter, defaultdict, deque

import pytest

from citeweave.operators import influence as I
from citeweave.operators import network as N
from citeweave.operators import settle as T
from citeweave.plans import jobs

SCHEMA = "id string, `references` array<string>"


def random_papers(seed, n=60, cites=90):
    """Made-up papers with repeated rows and references, self-citations, nulls and absent works."""
    rng = random.Random(seed)
    ids = [f"p{rng.randrange(10**6):06d}" for _ in range(n)]
    refs = defaultdict(list)
    for _ in range(cites):
        refs[rng.choice(ids)].append(rng.choice(ids[: rng.choice([3, n])] + ["absent", None]))
    rows = [(i, refs.get(i)) for i in ids] + [(None, ids[:3]), (ids[0], refs.get(ids[0])), (ids[1], [ids[1], ids[2]])]
    return rows


def chain(n):
    order = [f"c{i:05d}" for i in range(n)]
    random.Random(1).shuffle(order)
    return [(a, [b]) for a, b in zip(order, order[1:])] + [(order[-1], None)]


def star(n):
    return [("hub", [])] + [(f"s{i:04d}", ["hub", f"s{(i + 1) % n:04d}" if i % 3 else "hub"]) for i in range(n)]


def plain(rows):
    """All ids, citations with repeats, and neighbours."""
    ids = {i for i, _ in rows if i is not None}
    cites = [(i, r) for i, refs in rows if i is not None for r in refs or [] if r in ids]
    near = {i: set() for i in ids}
    for a, b in cites:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    return ids, cites, near


def components(ids, near):
    label = {}
    for start in sorted(ids):
        todo = [start] if start not in label else []
        while todo:
            u = todo.pop()
            if u not in label:
                label[u] = start
                todo += near[u]
    return label


GRAPHS = {"random": random_papers(1), "dense": random_papers(2, 40, 400), "chain": chain(2000), "star": star(300), "empty": []}
#: The sizes that make blocks and hubs occur in small graphs.
SMALL = {"block_nodes": 50, "hub_links": 40}


@pytest.fixture(scope="module")
def network_of(spark):
    """The rows and the network of a named graph, each built once."""
    made = {}

    def get(name):
        if name not in made:
            made[name] = GRAPHS[name], N.paper_network(spark.createDataFrame(GRAPHS[name], SCHEMA).repartition(3))
        return made[name]

    return get


@pytest.fixture(params=GRAPHS)
def case(request, network_of):
    return network_of(request.param)


def test_core_numbers(case):
    rows, network = case
    ids, cites, _ = plain(rows)
    want, left, k = dict.fromkeys(ids, 0), set(ids), 0
    while left:
        degree = Counter(end for a, b in cites if a in left and b in left for end in (a, b))
        weak = {i for i in left if degree[i] < k + 1}
        if weak:
            want |= dict.fromkeys(weak, k)
            left -= weak
        else:
            k += 1
    sizes = {} if len(ids) > 1000 else SMALL
    assert {r.paper_id: r.core for r in network.named(T.core_numbers(network, **sizes)).collect()} == want


def test_shortest_paths(case):
    rows, network = case
    ids, _, near = plain(rows)
    sources = sorted(ids)[:2]
    want, todo = dict.fromkeys(sources, 0), deque(sources)
    while todo:
        u = todo.popleft()
        for v in near[u] - want.keys():
            want[v] = want[u] + 1
            todo.append(v)
    sizes = {"block_nodes": 900} if len(ids) > 1000 else SMALL
    found = T.shortest_paths(network, network.nodes.where(network.nodes.paper_id.isin(sources)), **sizes)
    rows = network.named(network.named(found), "next", "next_id").collect()
    assert {r.paper_id: r.distance for r in rows} == want and len(rows) == len(want)
    for r in rows:
        assert r.next_id is None if r.distance == 0 else r.next_id in near[r.paper_id] and want[r.next_id] == r.distance - 1


@pytest.mark.parametrize(
    ("name", "max_size", "task_links"),
    [("random", 7, 1000), ("random", 20, 10), ("chain", 100, 10_000), ("star", 30, 100), ("star", 1, 1000), ("empty", 7, 10)],
)
def test_limited_clusters(network_of, name, max_size, task_links):
    rows, network = network_of(name)
    ids, _, near = plain(rows)
    found = N.limited_clusters(network.nodes, network.links(), max_size, task_links)
    for column in ("component", "cluster", "node"):
        found = network.named(found, column, column)
    rows = found.collect()
    cluster = {r.node: r.cluster for r in rows}
    members = defaultdict(set)
    for i, c in cluster.items():
        members[c].add(i)
    assert len(rows) == len(ids) and {r.node: r.component for r in rows} == components(ids, near)
    inside = {i: {v for v in near[i] if cluster[v] == cluster[i]} for i in ids}
    assert components(ids, inside) == cluster  # connected, and named by the lowest id
    assert all(r.size == len(members[r.cluster]) <= max_size for r in rows)
    assert all(
        len(members[cluster[u]]) + len(members[cluster[v]]) > max_size for u in ids for v in near[u] if cluster[u] != cluster[v]
    )


def test_influence(case):
    rows, network = case
    ids, cites, _ = plain(rows)
    leaving, score = Counter(a for a, _ in cites), dict.fromkeys(ids, 1 / max(len(ids), 1))
    for _ in range(400):
        idle = sum(score[i] for i in ids if not leaving[i])
        now = dict.fromkeys(ids, (0.15 + 0.85 * idle) / max(len(ids), 1))
        for a, b in cites:
            now[b] += 0.85 * score[a] / leaving[a]
        score = now
    found = {r.paper_id: r.score for r in network.named(I.influence(network)).collect()}
    assert found == pytest.approx(score, rel=1e-4)


def test_cited_together(case, k=3):
    rows, network = case
    ids, cites, _ = plain(rows)
    cited, pairs = defaultdict(set), defaultdict(Counter)
    for a, b in cites:
        cited[a].add(b)
    for group in cited.values():
        for a in group:
            pairs[a].update(group - {a})
    want = {
        (a, rank, b, n)
        for a, others in pairs.items()
        for rank, (b, n) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0]))[:k], 1)
    }
    found = network.named(network.named(I.cited_together(network, k)), "related")
    assert {tuple(r) for r in found.collect()} == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jobs_on_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    n = spark.read.parquet(f"{path}/papers.parquet").where("id IS NOT NULL").select("id").distinct().count()
    columns = {
        "citation_core_numbers": ["paper_id", "core"],
        "paper_influence": ["paper_id", "score"],
        "size_limited_clusters": ["paper_id", "component", "cluster", "size"],
    }
    for name, names in columns.items():
        found = getattr(jobs, name)(spark, path)
        assert found.columns == names and found.count() == n
    paths = jobs.shortest_citation_paths(spark, path)
    assert paths.columns == ["paper_id", "distance", "next_id"] and paths.where("distance = 0").count() > 0
    assert jobs.related_papers(spark, path).columns == ["paper_id", "rank", "related_id", "cited_together"]


def test_triangles(case):
    rows, network = case
    ids, _, near = plain(rows)
    want = {}
    for i in ids:
        closed = sum(len(near[i] & near[v]) for v in near[i]) // 2
        pairs = len(near[i]) * (len(near[i]) - 1) // 2
        want[i] = (len(near[i]), closed, closed / pairs if pairs else None)
    found = network.named(I.triangles(network)).collect()
    assert {r.paper_id: (r.links, r.triangles, r.clustering) for r in found} == want


def test_papers_are_joined_without_broadcast(spark, capsys):
    network = N.paper_network(spark.createDataFrame(chain(30), SCHEMA))
    network.named(network.cites.groupBy("src").count(), "src").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
