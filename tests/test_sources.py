import json
import os

from pyspark.sql import functions as F

from citeweave.sources import dumps as D
from citeweave.sources.repair import repair_json
from citeweave.sources.scan import split_array


def dumps_df(spark, bodies):
    return spark.createDataFrame(list(bodies.items()), "file_name string, body string")


RECORDS = [
    {"id": "p1", "title": "A } brace ] inside", "year": 2001, "references": ["p2", "p2"]},
    {"id": "p2", "title": "B", "year": 2002, "indexed_abstract": {"IndexLength": 2, "InvertedIndex": {"The": [0], "the": [1]}}},
    {"id": "p3", "title": "C", "year": 2003},
]


def indented(records):
    return json.dumps(records, indent=2, ensure_ascii=False)


def test_split_array_cases():
    assert split_array("none") == (False, [(0, "rest", "none")])
    assert split_array("[]") == (True, [])
    ok, items = split_array('[{"a":"}]"}, {"b":[1,{"c":2}]}]')
    assert ok and [t for _, _, t in items] == ['{"a":"}]"}', '{"b":[1,{"c":2}]}']
    assert split_array('[{"a":1},]')[0] is False
    assert split_array('[{"a":1}')[0] is False


def test_salvage_keeps_complete_records(spark):
    full = indented(RECORDS)
    cut = full[: full.index('"title": "C"') + 5]
    bodies = {
        "whole.json": full,
        "cut.json": cut,
        "junk.json": full + " trailing junk",
        "one_line.json": json.dumps(RECORDS),
        "empty.json": "[ ]",
        "bom.json": "﻿" + full,
        "typed.json": json.dumps([RECORDS[0], {"id": "q", "year": "1999"}]),
        "not_array.json": "hello",
    }
    rows = D.salvage_records(dumps_df(spark, bodies)).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r)
    assert [r.status for r in sorted(by_file["whole.json"], key=lambda r: r.element_no)] == ["ok"] * 3
    cut_rows = sorted(by_file["cut.json"], key=lambda r: r.element_no)
    assert [r.status for r in cut_rows] == ["ok", "ok", "rejected"] and cut_rows[2].element_no == 2
    assert cut_rows[0].title == "A } brace ] inside" and cut_rows[0].references == ["p2", "p2"]
    junk = sorted(by_file["junk.json"], key=lambda r: r.element_no)
    assert [r.status for r in junk] == ["ok"] * 3 + ["rejected"] and junk[-1].raw == "trailing junk"
    assert len(by_file["one_line.json"]) == 3 and len(by_file["bom.json"]) == 3
    assert "empty.json" not in by_file
    typed = sorted(by_file["typed.json"], key=lambda r: r.element_no)
    assert [r.status for r in typed] == ["ok", "rejected"] and typed[1].id is None and '"1999"' in typed[1].raw
    assert [(r.element_no, r.status, r.raw) for r in by_file["not_array.json"]] == [(0, "rejected", "hello")]


def test_read_papers_is_strict(spark):
    full = indented(RECORDS)
    bodies = {"good.json": full, "cut.json": full[:-10], "typed.json": json.dumps([{"id": "q", "year": "1999"}]), "empty.json": "[]"}
    papers, rejected = D.read_papers(dumps_df(spark, bodies))
    assert sorted(r.id for r in papers.collect()) == ["p1", "p2", "p3"]
    assert sorted(r.file_name for r in rejected.collect()) == ["cut.json", "typed.json"]
    abstract = papers.where(F.col("id") == "p2").first().indexed_abstract
    assert json.loads(abstract)["InvertedIndex"] == {"The": [0], "the": [1]}


def test_ingest_reruns_replace(spark, scratch):
    full = indented(RECORDS)
    dumps = dumps_df(spark, {"a.json": full, "b.json": full[:-10], "e.json": "[]"})
    for _ in range(2):
        report = {r.file_name: (r.records_ok, r.records_rejected) for r in D.ingest_dumps(dumps, f"{scratch}/p", f"{scratch}/q").collect()}
    assert report == {"a.json": (3, 0), "b.json": (2, 1), "e.json": (0, 0)}
    assert spark.read.parquet(f"{scratch}/p").count() == 5
    assert spark.read.parquet(f"{scratch}/q").count() == 1


def test_repair_json_rule(spark):
    texts = [
        (1, '{"a":1} junk'), (2, "[1,2] x"), (3, '[{"a":1},{"a":'), (4, '[{"a":1}]'),
        (5, '{"a":1},{"b":2}'), (6, "none"), (7, None), (8, '  {"k": "v}"}  \n'),
    ]
    df = spark.createDataFrame(texts, "frag_id bigint, text string")
    got = {r.frag_id: (r.json, r.status) for r in repair_json(df).collect()}
    assert got[1] == ('{"a":1}', "fixed")
    assert got[2] == ("[1,2]", "fixed")
    assert got[3] == ('[{"a":1}', "invalid")
    assert got[4] == ('[{"a":1}', "invalid")
    assert got[5] == ('{"a":1},{"b":2}', "invalid")
    assert got[6] == (None, "no_bracket") and got[7] == (None, "no_bracket")
    assert got[8] == ('  {"k": "v}"}', "fixed")


def test_reshard_keeps_ids_together(spark, scratch):
    rows = [("a", 1), ("a", 2), (None, 3), (None, 4), ("b", 5)] * 3
    papers = spark.createDataFrame(rows, "id string, n int")
    back = D.reshard(papers, f"{scratch}/r", 4)
    assert sorted(map(tuple, back.select("id", "n").collect()), key=repr) == sorted(rows, key=repr)
    files = {}
    for r in back.collect():
        files.setdefault(r.id, set()).add(r.file_no)
    assert all(len(v) == 1 for v in files.values()) and all(0 <= f < 4 for v in files.values() for f in v)


def test_merge_replaces_by_id(spark):
    old = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "id string, n int")
    new = spark.createDataFrame([("a", 10), ("c", 11)], "id string, n int")
    got = sorted(map(tuple, D.merge_into_papers(old, new).collect()), key=repr)
    assert got == sorted([("a", 10), ("b", 3), (None, 4), ("c", 11)], key=repr)


def test_salvage_files_matches_table_salvage_at_any_split(spark, scratch):
    from citeweave.sources.raw_dumps import salvage_files

    many = [dict(r, id=f"{r['id']}-{i}") for i in range(40) for r in RECORDS]
    full = indented(many)
    bodies = {
        "whole.json": full,
        "cut.json": full[: len(full) - 25],
        "junk.json": full + "\n] }junk",
        "bom.json": "﻿" + full,
        "one_line.json": json.dumps(many[:5]),
        "empty.json": "[]",
    }
    for name, body in bodies.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as f:
            f.write(body)
    want = sorted(map(tuple, D.salvage_records(dumps_df(spark, bodies)).collect()), key=repr)
    for split in ("2000", "134217728"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            got = salvage_files(spark, scratch).withColumn("file_name", F.regexp_extract("file_name", r"([^/]+)$", 1))
            assert sorted(map(tuple, got.collect()), key=repr) == want, split
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_run_reads_json_dump_and_exports(spark, scratch):
    from citeweave.plans.run import run

    many = [dict(r, id=f"{r['id']}-{i}", references=[f"p1-{(i + 1) % 60}"]) for i in range(60) for r in RECORDS]
    with open(f"{scratch}/dump.json", "w", encoding="utf-8") as f:
        f.write(indented(many))
    files = {r.file_suffix: r.records for r in run(spark, f"{scratch}/dump.json", f"{scratch}/out/g", min_size=50).collect()}
    assert files == {"_vertices.json": 1, "_edges.json": 0, "_components.json": 1}
    files = {
        r.file_suffix: r.records
        for r in run(spark, f"{scratch}/dump.json", f"{scratch}/out2/g", mode="whole", fmt="csv").collect()
    }
    assert files == {"_edges.csv": 180, "_metadata.csv": 180}


def test_reshard_as_json_keeps_rows(spark, scratch):
    rows = [("a", 1, ["x", None]), (None, 2, None), ("b", 3, [])]
    papers = spark.createDataFrame(rows, "id string, n int, `references` array<string>")
    back = D.reshard(papers, f"{scratch}/j", 2, fmt="json")
    assert sorted(map(tuple, back.select("id", "n", "references").collect()), key=repr) == sorted(
        [(r[0], r[1], r[2]) for r in rows], key=repr
    )


def test_string_fields_must_hold_strings(spark):
    bad = [
        {"id": 5},
        {"id": "a", "title": ["x"]},
        {"id": "a", "venue": {"raw": 7}},
        {"id": "a", "keywords": ["k", 1]},
        {"id": "a", "authors": [{"name": "n", "org": "o"}, {"name": 3}]},
        {"id": "a", "fos": [{"name": ["f"], "w": 0.5}]},
        {"id": "a", "v12_authors": [{"name": "n", "org": 1.5}]},
    ]
    good = [
        {
            "id": "b",
            "title": None,
            "keywords": ["k", None],
            "authors": [{"name": "n", "org": None}, {"id": "x"}],
            "fos": [{"name": "f", "w": 0.5}],
            "indexed_abstract": {"IndexLength": 1, "InvertedIndex": {"w": [0]}},
        }
    ]
    bodies = {f"bad{i}.json": json.dumps([r]) for i, r in enumerate(bad)} | {"good.json": json.dumps(good)}
    rows = {r.file_name: r.status for r in D.salvage_records(dumps_df(spark, bodies)).collect()}
    assert rows == {**{f"bad{i}.json": "rejected" for i in range(len(bad))}, "good.json": "ok"}
    papers, rejected = D.read_papers(dumps_df(spark, bodies))
    assert [r.id for r in papers.collect()] == ["b"]
    assert sorted(r.file_name for r in rejected.collect()) == sorted(f"bad{i}.json" for i in range(len(bad)))


def test_only_standard_json_with_fitting_types_is_accepted(spark):
    # Records made up for the test; the first four fit the paper schema.
    records = [
        '{"id":"a","doi":"1","doi":"2","title":"t"}', '{"id":"a","indexed_abstract":{"a":[1]}}', "{}",
        '{"id":null,"references":["x",null],"fos":[{"name":"x","w":1}]}',
        "{'id':'a'}", '{"fos":[{"w":NaN}]}', '{"fos":[{"w":"NaN"}]}', '{"indexed_abstract":5}', '{"indexed_abstract":[1]}',
        '{"id":"a","doi":"1","doi":"2","title":5}', '{"references":["x",3]}', '{"authors":[{"id":1}]}', '{"year":1.5}',
    ]
    dumps = dumps_df(spark, {str(i): f"[{r}]" for i, r in enumerate(records)})
    good = {"0", "1", "2", "3"}
    assert {r.file_name for r in D.salvage_records(dumps).where("status = 'ok'").collect()} == good
    papers, rejected = D.read_papers(dumps)
    assert {r.file_name for r in papers.collect()} == good
    assert {r.file_name for r in rejected.collect()} == {str(i) for i in range(4, len(records))}
    assert "Join" not in papers._jdf.queryExecution().toString()


def test_repair_json_follows_the_json_standard(spark):
    texts = {
        '{"a":1,"a":2}': "fixed", ' {"a":{"b":1,"b":2}} ': "fixed", '{"a":1} x': "fixed", "{'a':1}": "invalid",
        '{"a":NaN}': "invalid", '{"a":1},{"b":2}': "invalid", '{"a":1} {"b":2}': "invalid", "[1,2] 3": "fixed",
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "frag_id long, text string")
    assert [r.status for r in repair_json(rows).orderBy("frag_id").collect()] == list(texts.values())


def test_run_reads_damaged_dumps_in_splits_and_writes_viewer_documents(spark, scratch):
    from citeweave.plans.run import run

    many = [dict(r, id=f"{r['id']}-{i}", references=[f"p1-{(i + 1) % 60}"]) for i in range(60) for r in RECORDS]
    text = indented(many)
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/cut.json", "w", encoding="utf-8") as f:
        f.write(text[:-60])  # the last record is cut off
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert spark.read.option("lineSep", "\n  {").text(f"{scratch}/in").rdd.getNumPartitions() > 3
        files = run(spark, f"{scratch}/in", f"{scratch}/out/g", mode="whole", viewers=True).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {r.file_suffix: r.records for r in files} == {
        "_vertices.json": 179, "_edges.json": 179, "_sigma.json": 179, "_node_link.json": 179
    }
    rejected = spark.read.parquet(f"{scratch}/out/g_rejected").collect()
    assert len(rejected) == 1 and rejected[0].file_name.endswith("cut.json")
