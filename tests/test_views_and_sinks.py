import glob
import json

from pyspark.sql import functions as F

from citeweave.operators import graph as G
from citeweave.operators import views as V
from citeweave.sinks import export as X
from citeweave.sinks import files
from citeweave.sinks.files import write_json_array
from tests.fixtures import hand_made, vid


def concat_parts(path):
    return "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{path}/part-*")))


def test_clean_titles_keep_ascii_and_whitespace(spark):
    df = spark.createDataFrame([("Alpha; one",), ("Béta",), ("a\tb\x0bc\x0cd\re\nf!",), ("数据",)], "title string")
    got = [r[0] for r in df.select(V.clean_title("title")).collect()]
    assert got == ["Alpha one", "Bta", "a\tb\x0bc\x0cd\re\nf", ""]


def test_layout_is_deterministic_and_in_canvas(spark):
    verts = spark.range(-500, 500).select(F.col("id").cast("bigint"))
    a = {r.id: (r.x, r.y) for r in V.random_layout(verts).collect()}
    b = {r.id: (r.x, r.y) for r in V.random_layout(verts.repartition(7)).collect()}
    assert a == b
    assert all(0 <= x < 800 and 0 <= y < 600 for x, y in a.values())
    assert a != {r.id: (r.x, r.y) for r in V.random_layout(verts, seed=1).collect()}


def test_number_edges_is_gap_free_in_order(spark):
    edges = spark.createDataFrame(
        [(3, 1), (1, 2), (1, 2), (-5, 9), (3, 0), (1, 2), (7, 7)], "src bigint, dst bigint"
    )
    rows = V.number_edges(edges, ranges=3).collect()
    by_num = sorted((int(r.edge_id[1:]), r.source, r.target) for r in rows)
    assert [n for n, _, _ in by_num] == list(range(7))
    assert [(s, t) for _, s, t in by_num] == sorted([(3, 1), (1, 2), (1, 2), (-5, 9), (3, 0), (1, 2), (7, 7)])


def test_json_exports_round_trip(spark, scratch):
    g = G.closed_graph(hand_made(spark))
    out = f"{scratch}/g"
    verts = X.write_vertices_json(spark, g.vertices, out)
    doc = json.loads(concat_parts(out + "_vertices.json"))
    assert len(doc) == 7 and sorted(r["id"] for r in doc) == sorted(r.id for r in verts.collect())
    assert {r["label"] for r in doc} >= {"line\nbreak", "数据"}
    edges = X.write_edges_json(spark, g.edges, out, g.vertices.select("id"))
    doc = json.loads(concat_parts(out + "_edges.json"))
    assert len(doc) == 5 == edges.count()
    assert {(vid("b"), vid("c"))} <= {(r["source"], r["target"]) for r in doc}


def test_empty_json_array_is_valid(spark, scratch):
    empty = spark.createDataFrame([], "id bigint, json string")
    write_json_array(spark, empty, ("id",), f"{scratch}/e.json")
    assert json.loads(concat_parts(f"{scratch}/e.json")) == []


def test_csv_exports(spark, scratch):
    g = G.closed_graph(hand_made(spark))
    out = f"{scratch}/g"
    edges = sorted(map(tuple, X.write_edges_csv(spark, g.edges, g.vertices, out).collect()))
    assert edges == sorted([("Alpha one", "Bta"), ("Alpha one", "Bta"), ("Delta", "Delta"), ("Same", "Same")])
    text = concat_parts(out + "_edges.csv")
    assert text.splitlines()[0] == "source;target" and text.count("source;target") == 1
    meta = X.write_metadata_csv(spark, g.vertices, out).collect()
    ids = [r.id for r in meta]
    assert len(meta) == 7 and ids.count("Same") == 2 and "" in ids and "line\nbreak" in ids
    assert {(r.color, r.size) for r in meta} == {("red", 10)}


def test_documents_parse(spark, scratch):
    papers = hand_made(spark)
    verts = G.vertex_table(papers)
    nodes = X.write_sigma(spark, verts, G.all_edges(papers), f"{scratch}/s.json")
    doc = json.loads(concat_parts(f"{scratch}/s.json"))
    assert len(doc["nodes"]) == 8 == nodes.count()
    assert sorted(int(e["id"][1:]) for e in doc["edges"]) == list(range(5))
    links = X.write_node_link(spark, verts, G.citation_edges(papers), f"{scratch}/n.json")
    doc = json.loads(concat_parts(f"{scratch}/n.json"))
    assert len(doc["links"]) == 5 == links.count() and len(doc["nodes"]) == 8


def test_number_edges_with_a_hub_and_a_much_repeated_pair(spark):
    edges = [(5, d) for d in range(400)] + [(-3, 9)] * 250 + [(7, 1), (-2**31, 2**31 - 1), (2**31 - 1, -2**31)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    rows = V.number_edges(df, ranges=200, copies_per_row=40).collect()
    by_num = sorted((int(r.edge_id[1:]), r.source, r.target) for r in rows)
    assert [n for n, _, _ in by_num] == list(range(len(edges)))
    assert [(s, t) for _, s, t in by_num] == sorted(edges)


def test_groups_file_spreads_a_large_component(spark, scratch):
    from citeweave.sinks.groups import read_groups, write_groups

    # Made-up members: one component of 500 papers and a few small ones,
    # ids with quotes and non-ASCII text among them.
    rows = [(-7, f"p{i:04d}") for i in range(500)] + [(3, 'q"x'), (3, "é"), (11, "solo"), (-9, "a"), (-9, "b")]
    members = spark.createDataFrame(rows, "component bigint, paper_id string")
    write_groups(spark, members, f"{scratch}/g.json", hot_components=[-7], parts=6)
    doc = json.loads(concat_parts(f"{scratch}/g.json"))
    want = {}
    for c, p in rows:
        want.setdefault(c, []).append(p)
    assert {d["componentId"]: d["papers"] for d in doc} == {c: sorted(v) for c, v in want.items()}
    assert len(glob.glob(f"{scratch}/g.json/part-*")) >= 4
    back = {r.componentId: list(r.papers) for r in read_groups(spark, f"{scratch}/g.json").collect()}
    assert back == {c: sorted(v) for c, v in want.items()}


def test_empty_groups_file_is_an_empty_array(spark, scratch):
    from citeweave.sinks.groups import read_groups, write_groups

    members = spark.createDataFrame([], "component bigint, paper_id string")
    write_groups(spark, members, f"{scratch}/e.json")
    assert json.loads(concat_parts(f"{scratch}/e.json")) == []
    assert read_groups(spark, f"{scratch}/e.json").count() == 0


def test_export_graph_file_sets(spark, scratch):
    from citeweave.plans.build import export_graph

    papers = hand_made(spark)
    expected = {
        ("json", "whole"): {"_vertices.json": 7, "_edges.json": 5},
        ("csv", "whole"): {"_edges.csv": 4, "_metadata.csv": 7},
        ("json", "components"): {"_vertices.json": 2, "_edges.json": 0, "_components.json": 2},
        ("csv", "components"): {"_cc_edges.csv": 0, "_cc_metadata.csv": 2, "_components.json": 2},
    }
    for (fmt, mode), files in expected.items():
        out = f"{scratch}/{fmt}-{mode}/g"
        got = {r.file_suffix: r.records for r in export_graph(spark, papers, out, fmt, mode, min_size=2).collect()}
        assert got == files, (fmt, mode)
        for suffix in files:
            text = concat_parts(out + suffix)
            if suffix.endswith(".json"):
                assert len(json.loads(text)) == files[suffix]
            else:
                assert text.splitlines()[0] in ("source;target", "id;color;size")
                assert text.count("source;target") + text.count("id;color;size") == 1


def test_line_breaks_and_single_partitions_read_back(spark, scratch):
    # Values with every kind of line break, in one partition.
    values = ["x\ry", "x\r\ny", "x\ny", 'a;"b"', "", " z "]
    records = spark.createDataFrame([(v, str(i)) for i, v in enumerate(values)], "source string, target string").coalesce(1)
    files.write_csv(spark, records, f"{scratch}/edges.csv")
    back = files.read_csv(spark, f"{scratch}/edges.csv", records.schema)
    assert [r.source for r in back.orderBy("target").collect()] == values
    texts = records.selectExpr("target", "to_json(struct(target)) AS json").coalesce(1)
    files.write_json_array(spark, texts, ("target",), f"{scratch}/list.json")
    back = files.read_document_section(spark, f"{scratch}/list.json", records.select("target").schema)
    assert sorted(r.target for r in back.collect()) == ["0", "1", "2", "3", "4", "5"]


def test_colliding_papers_stay_apart_under_their_own_ids(spark, scratch):
    from citeweave.plans.build import export_graph
    from citeweave.sinks.groups import read_groups

    # Made-up papers: "Aa" and "BB" have the same hash, and one id holds quotes and a backslash.
    odd = 'q"\\;x'
    rows = [("Aa", "One", 2001, ["BB", odd]), ("BB", "Two", 2002, []), (odd, "Three", 2003, ["Aa", "Aa"]), ("z", "Four", 2004, ["absent"])]
    papers = spark.createDataFrame(rows, "id string, title string, year bigint, `references` array<string>")
    assert vid("Aa") == vid("BB")
    ids, cites = sorted(r[0] for r in rows), sorted([("Aa", "BB"), ("Aa", odd), (odd, "Aa"), (odd, "Aa")])

    for fmt, mode in [("json", "whole"), ("json", "components"), ("csv", "components")]:
        export_graph(spark, papers, f"{scratch}/{fmt}-{mode}/g", fmt, mode, min_size=2, id_scheme="natural")
    doc = json.loads(concat_parts(f"{scratch}/json-whole/g_vertices.json"))
    assert sorted(r["id"] for r in doc) == ids
    doc = json.loads(concat_parts(f"{scratch}/json-whole/g_edges.json"))
    assert sorted((r["source"], r["target"]) for r in doc) == cites
    assert json.loads(concat_parts(f"{scratch}/json-components/g_vertices.json")) == [{"id": "Aa"}]
    groups = f"{scratch}/csv-components/g_components.json"
    assert json.loads(concat_parts(groups)) == [{"componentId": "Aa", "papers": ids[:3]}]
    assert [tuple(r) for r in read_groups(spark, groups, "string").collect()] == [("Aa", ids[:3])]
    assert concat_parts(f"{scratch}/csv-components/g_cc_metadata.csv").splitlines() == ["id;color;size", "Aa;red;10"]

    g = G.closed_graph(papers, "natural")
    nodes = X.write_sigma(spark, g.vertices, G.all_edges(papers, "natural"), f"{scratch}/s.json")
    doc = json.loads(concat_parts(f"{scratch}/s.json"))
    assert sorted(n["id"] for n in doc["nodes"]) == ids == sorted(r.id for r in nodes.collect())
    numbered = sorted((int(e["id"][1:]), e["source"], e["target"]) for e in doc["edges"])
    assert numbered == [(i, *edge) for i, edge in enumerate(cites)]
    links = X.write_node_link(spark, g.vertices, g.edges, f"{scratch}/n.json")
    assert sorted((r.source, r.target) for r in links.collect()) == cites
    contracted = spark.createDataFrame([(odd, "Aa")], "src_group string, dst_group string")
    assert [tuple(r) for r in X.write_component_edges_csv(spark, contracted, f"{scratch}/c").collect()] == [(odd, "Aa")]
