from collections import Counter

from pyspark.sql import functions as F

from citeweave.operators import graph as G
from citeweave.operators import stats as S
from citeweave.plans.build import build_whole
from tests.fixtures import hand_made, vid


def edge_set(df):
    return Counter((r.src, r.dst) for r in df.collect())


def test_closed_edges_keep_repeats_and_loops(spark):
    papers = hand_made(spark)
    got = edge_set(G.citation_edges(papers))
    a, b, c, d, e, f = (vid(x) for x in "abcdef")
    assert got == Counter({(a, b): 2, (b, c): 1, (d, d): 1, (e, f): 1})
    assert G.dedup_edges(G.citation_edges(papers)).count() == 4


def test_open_graph_has_placeholders(spark):
    papers = hand_made(spark)
    assert G.all_edges(papers).count() == 7
    verts = {r.id: r for r in G.open_graph(papers).vertices.collect()}
    assert len(verts) == 9
    assert verts[vid("x")].paper_id is None and verts[vid("x")].title is None
    assert verts[vid("a")].title == "Alpha; one"


def test_degrees_count_ends(spark):
    deg = {r.id: r.degree for r in G.degrees(G.citation_edges(hand_made(spark))).collect()}
    assert deg == {vid("a"): 2, vid("b"): 3, vid("c"): 1, vid("d"): 2, vid("e"): 1, vid("f"): 1}
    assert sum(deg.values()) == 2 * 5


def test_min_degree_subgraph_is_one_pass(spark):
    g = G.closed_graph(hand_made(spark))
    at2, _ = G.min_degree_subgraph(g, 2)
    assert {r.paper_id for r in at2.vertices.collect()} == {"a", "b", "d"}
    assert at2.edges.count() == 3
    at3, _ = G.min_degree_subgraph(g, 3)
    assert {r.paper_id for r in at3.vertices.collect()} == {"b"}
    assert at3.edges.count() == 0
    all0, _ = G.min_degree_subgraph(g, 0)
    assert all0.vertices.count() == 8 and all0.edges.count() == 5
    assert {r.paper_id: r.degree for r in all0.vertices.collect()}["h"] == 0


def test_colliding_ids_merge_with_lowest_id(spark):
    # "Aa" and "BB" share a vertex; "AaX" cites "BB" but not "Aa".
    papers = spark.createDataFrame(
        [("BB", "second", 2, None), ("Aa", "first", 1, None), ("Aa", None, 3, None), ("AaX", "t", 1, ["BB", "Zz"])],
        "id string, title string, year bigint, `references` array<string>",
    )
    verts = {r.id: r for r in G.vertex_table(papers).collect()}
    assert verts[2112].paper_id == "Aa" and verts[2112].title == "first" and verts[2112].year == 1
    assert [tuple(r) for r in S.id_collisions(G.paper_ids(papers)).collect()] == [(2112, ["Aa", "BB"])]
    assert G.citation_edges(papers).count() == 1


def test_null_ids_and_empty_input(spark):
    papers = spark.createDataFrame(
        [(None, "t", 1, ["a"]), ("a", "u", 2, None)], "id string, title string, year bigint, `references` array<string>"
    )
    assert G.vertex_table(papers).count() == 1
    assert G.all_edges(papers).count() == 0
    row = S.graph_summary(papers, G.vertex_table(papers), G.citation_edges(papers)).first()
    assert (row.papers, row.vertices, row.edges) == (2, 1, 0)
    empty = papers.where(F.lit(False))
    assert G.citation_edges(empty).count() == 0


def test_contract_edges_by_year(spark):
    g = G.closed_graph(hand_made(spark))
    years = g.vertices.select("id", F.col("year").alias("label"))
    got = Counter((r.src_group, r.dst_group) for r in G.contract_edges(g.edges, years).collect())
    # d's year is null, so its self-loop goes; c's year is 2003.
    assert got == Counter({(2001, 2002): 2, (2002, 2003): 1, (2005, 2006): 1})


def test_natural_ids_keep_colliding_papers_apart(spark):
    from citeweave.operators import components as C

    papers = spark.createDataFrame(
        [("Aa", "first", 1, ["BB"]), ("BB", "second", 2, None), ("c", "third", 3, ["Aa", "zz"])],
        "id string, title string, year bigint, `references` array<string>",
    )
    g = G.closed_graph(papers, id_scheme="natural")
    assert sorted(r.id for r in g.vertices.collect()) == ["Aa", "BB", "c"]
    assert sorted((r.src, r.dst) for r in g.edges.collect()) == [("Aa", "BB"), ("c", "Aa")]
    labels = {r.id: r.component for r in C.graph_components(g).collect()}
    assert labels == {"Aa": "Aa", "BB": "Aa", "c": "Aa"}
    assert G.closed_graph(papers).vertices.count() == 2


def test_component_citation_ranking_against_brute_force(spark):
    # Made-up citation figures: a revised row with a higher count, a vertex
    # with no count at all, a vertex missing from the figures, and two
    # components tied on total citations.
    labels = [(1, 1), (2, 1), (3, 1), (5, 5), (6, 5), (7, 7), (8, 8), (9, 9)]
    figures = [(1, 10), (2, 4), (3, None), (5, 7), (6, 7), (7, 14), (9, 0)]
    # Vertex 2 appears again with a revised count; the higher one counts.
    papers = spark.createDataFrame(
        [("a", 10), ("b", 4), ("b", 9), ("c", None), ("d", 3)], "id string, n_citation int"
    )
    per_vertex = {r.id: r.citations for r in S.vertex_citations(papers, "natural").collect()}
    assert per_vertex == {"a": 10, "b": 9, "c": None, "d": 3}

    ldf = spark.createDataFrame(labels, "id bigint, component bigint")
    cdf = spark.createDataFrame(figures, "id bigint, citations int")
    got = [tuple(r) for r in S.component_citation_ranking(ldf, cdf, k=3).collect()]

    comp = {}
    cit = dict(figures)
    for v, c in labels:
        comp.setdefault(c, []).append(cit.get(v))
    stats = []
    for c, vals in comp.items():
        known = [x for x in vals if x is not None]
        stats.append((c, len(vals), sum(known), max(known) if known else None))
    stats.sort(key=lambda s: (-s[2], -s[1], s[0]))
    want = [(i + 1, c, n, t, m) for i, (c, n, t, m) in enumerate(stats[:3])]
    assert got == want
    # Components 5 and 7 both total 14; the larger one ranks first.
    assert [g[1] for g in got] == [1, 5, 7]


def test_whole_build_reads_its_papers_once(spark, scratch, capsys):
    hand_made(spark).write.parquet(f"{scratch}/papers")
    build = build_whole(spark.read.parquet(f"{scratch}/papers"), 2)
    assert tuple(build.summary.first()) == (2, 8, 3, 3)
    for table in (build.graph.vertices, build.graph.edges, build.degrees, build.valid_ids):
        table.explain()
    assert "FileScan" not in capsys.readouterr().out
