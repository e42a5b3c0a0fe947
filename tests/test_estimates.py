"""Jobs whose result is not fixed exactly, checked against brute force."""

import json
import os

import duckdb

from citeweave.plans import jobs
from citeweave.plans.sql import ORACLE_SQL


def duck(data_root, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW papers AS SELECT * FROM read_parquet('{os.path.join(data_root, folder)}/papers.parquet')")
    return con


def test_approx_distinct_ids_within_bounds(spark, data_root):
    for folder in ("sf0.001", "sf0.01"):
        con = duck(data_root, folder)
        exact_ids = con.execute("SELECT count(DISTINCT id) FROM papers").fetchall()[0][0]
        exact_vids = len(con.execute(ORACLE_SQL["valid_ids"]).fetchall())
        exact_cited = con.execute(
            'SELECT count(DISTINCT r) FROM (SELECT unnest("references") AS r FROM papers) WHERE r IS NOT NULL'
        ).fetchall()[0][0]
        row = jobs.approx_distinct_ids(spark, os.path.join(data_root, folder)).first()
        for got, exact in ((row.paper_ids, exact_ids), (row.vertex_ids, exact_vids), (row.cited_ids, exact_cited)):
            if exact < 100:
                assert got == exact
            else:
                assert abs(got - exact) <= 0.05 * exact


def test_degree_quantiles_have_the_promised_rank(spark, data_root):
    folder = "sf0.01"
    con = duck(data_root, folder)
    degs = sorted(r[1] for r in con.execute(ORACLE_SQL["degrees"]).fetchall())
    n = len(degs)
    rows = {r.q: r.degree for r in jobs.approx_degree_quantiles(spark, os.path.join(data_root, folder)).collect()}
    assert set(rows) == {0.5, 0.9, 0.99, 1.0}
    assert rows[1.0] == degs[-1]
    for q, d in rows.items():
        assert d in degs
        # Some position holding d lies within 0.01 n of q n.
        lo, hi = degs.index(d) + 1, n - degs[::-1].index(d)
        assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_json_records_parse_in_key_order(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = jobs.json_records(spark, folder).collect()
    labelled = {r.id: r.title for r in jobs.labelled_vertices(spark, folder).collect()}
    assert len(got) == len(labelled)
    for r in got:
        doc = json.loads(r.json)
        assert list(doc) == ["id", "label"] and doc == {"id": r.id, "label": labelled[r.id]}


def test_empty_ids_are_counted(spark, scratch):
    rows = [("", None, None, ["", "x"]), ("a", None, None, ["y"]), ("b", None, None, None), (None, None, None, None)]
    papers = spark.createDataFrame(rows, "id string, title string, year bigint, `references` array<string>")
    papers.write.parquet(f"{scratch}/papers.parquet")
    assert tuple(jobs.approx_distinct_ids(spark, scratch).first()) == (3, 3, 3)
