import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citeweave.operators import components as C
from citeweave.operators import graph as G
from citeweave.operators.skew import lookup_join
from tests.fixtures import hand_made, vid


def bfs_labels(vertices, edges):
    adj = {v: set() for v in vertices}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    label = {}
    for v in vertices:
        if v in label:
            continue
        seen, todo = {v}, [v]
        while todo:
            u = todo.pop()
            for w in adj[u]:
                if w not in seen:
                    seen.add(w)
                    todo.append(w)
        m = min(seen)
        for u in seen:
            label[u] = m
    return {v: label[v] for v in vertices}


def run_cc(spark, vertices, edges):
    vdf = spark.createDataFrame([(v,) for v in vertices], "id bigint")
    edf = spark.createDataFrame(edges, "src bigint, dst bigint") if edges else spark.createDataFrame([], "src bigint, dst bigint")
    return {r.id: r.component for r in C.connected_components(vdf, edf).collect()}


def test_closed_and_open_components(spark):
    papers = hand_made(spark)
    closed = {r.id: r.component for r in C.graph_components(G.closed_graph(papers)).collect()}
    a, b, c, d, e, f, g, h, x = (vid(s) for s in "abcdefghx")
    assert closed == {a: a, b: a, c: a, d: d, e: e, f: e, g: g, h: h}
    opened = {r.id: r.component for r in C.graph_components(G.open_graph(papers)).collect()}
    assert opened[g] == opened[x] == opened[a] == min(a, b, c, g, x)
    assert opened[h] == h


def test_long_path_converges(spark):
    n = 1000
    order = list(range(n))
    random.Random(3).shuffle(order)
    edges = [(order[i], order[i + 1]) for i in range(n - 1)]
    got = run_cc(spark, list(range(n)), edges)
    assert set(got.values()) == {0}


def test_sequential_path_and_star(spark):
    path = [(i, i + 1) for i in range(300)]
    star = [(10_000, 10_000 + k) for k in range(1, 200)]
    verts = list(range(301)) + [10_000 + k for k in range(200)] + [99_999]
    got = run_cc(spark, verts, path + star)
    assert got == bfs_labels(verts, path + star)


@settings(max_examples=6, deadline=None)
@given(st.integers(min_value=0, max_value=10_000))
def test_random_graphs_match_search(spark, seed):
    rnd = random.Random(seed)
    verts = rnd.sample(range(-50_000, 50_000), 120)
    edges = [(rnd.choice(verts), rnd.choice(verts)) for _ in range(rnd.randint(0, 150))]
    assert run_cc(spark, verts, edges) == bfs_labels(verts, edges)


def test_sizes_top_and_members(spark):
    papers = hand_made(spark)
    g = G.closed_graph(papers)
    labels = C.graph_components(g)
    sizes = C.component_sizes(labels)
    assert sum(r.size for r in sizes.collect()) == 8
    top = C.top_components(sizes, 2).collect()
    assert [(r.rank, r.size) for r in top] == [(1, 3), (2, 2)]
    members1 = {r.id for r in C.component_members(g, labels, sizes, 1).collect()}
    assert members1 == {vid(s) for s in "abcdef"}
    members2 = {r.id for r in C.component_members(g, labels, sizes, 2).collect()}
    assert members2 == {vid(s) for s in "abcef"}
    groups = C.component_papers(C.component_members(g, labels, sizes, 2), G.paper_ids(papers)).collect()
    assert sorted(tuple(r.papers) for r in groups) == [("a", "b", "c"), ("e", "f")]
    assert C.count_components(sizes, 2).first().n_components == 2


def test_contracting_by_component_labels_is_empty(spark):
    g = G.closed_graph(hand_made(spark))
    labels = C.graph_components(g).select("id", F.col("component").alias("label"))
    assert G.contract_edges(g.edges, labels).count() == 0


def test_lookup_join_hot_path_equals_plain_join(spark):
    # One key holds most fact rows, as a much-cited paper does.
    facts = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 7}") for i in range(300)] + [(999, None)], "n int, k string")
    dims = spark.createDataFrame([("hot", 1), ("k0", 2), ("k3", 3)], "k string, v int")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = sorted(map(tuple, facts.join(dims, "k", how).select(*( ["n", "k", "v"] if how in ("inner", "left") else ["n", "k"])).collect()), key=repr)
        split = lookup_join(facts, dims, "k", "k", how, hot=["hot"])
        sampled = lookup_join(facts, dims, "k", "k", how, fraction=1.0, min_sampled=50)
        for df in (split, sampled):
            cols = ["n", "k", "v"] if how in ("inner", "left") else ["n", "k"]
            assert sorted(map(tuple, df.select(*cols).collect()), key=repr) == plain, how


def test_hub_path_gives_the_same_labels(spark):
    # Two hubs joined by a path, plus a ring: every round has hub vertices.
    star_a = [(0, k) for k in range(1, 120)]
    star_b = [(500, 500 + k) for k in range(1, 90)]
    bridge = [(119, 300), (300, 301), (301, 589)]
    ring = [(1000 + k, 1000 + (k + 1) % 40) for k in range(40)]
    edges = star_a + star_b + bridge + ring
    verts = sorted({v for e in edges for v in e} | {7777})
    vdf = spark.createDataFrame([(v,) for v in verts], "id bigint")
    edf = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.id: r.component for r in C.connected_components(vdf, edf, hub_degree=3).collect()}
    assert got == bfs_labels(verts, edges)


def test_published_three_star_layout(spark):
    # Three cited papers with their citing vertices, as in a published export
    # of 49 papers: 9 edges, 37 isolated vertices, 40 components.
    stars = {
        -1736358089: [-309494961, 1932629343, 808776546, 808776548, 344281493],
        -618085324: [2088534118, 735224377, -854992323],
        913341741: [-675006110],
    }
    edges = [(src, dst) for dst, srcs in stars.items() for src in srcs]
    linked = sorted({v for e in edges for v in e})
    isolated = [10_000_000 + i for i in range(37)]
    got = run_cc(spark, linked + isolated, edges)
    sizes = {}
    for comp in got.values():
        sizes[comp] = sizes.get(comp, 0) + 1
    assert len(sizes) == 40 and len(edges) == 9
    assert sizes[-1736358089] == 6 and sizes[-854992323] == 4 and sizes[-675006110] == 2


def test_degree_and_size_invariants_on_the_tables(spark, data_root):
    import os

    from citeweave.plans import jobs

    folder = os.path.join(data_root, "sf0.001")
    papers = jobs.graph_papers(spark, folder)
    g = G.closed_graph(papers)
    n_edges = g.edges.count()
    assert G.degrees(g.edges).agg(F.sum("degree")).first()[0] == 2 * n_edges
    sizes = C.component_sizes(C.graph_components(g))
    assert sizes.agg(F.sum("size")).first()[0] == g.vertices.count()
