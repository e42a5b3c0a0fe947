"""Each job with reference SQL gives the same rows as DuckDB on the real tables."""

import os

import duckdb
import pytest

from citeweave.plans import jobs
from citeweave.plans.sql import ORACLE_SQL

FOLDERS = ["sf0.001", "odd"]


def norm(v):
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def rows(seq):
    return sorted((norm(tuple(r)) for r in seq), key=repr)


@pytest.fixture(scope="module")
def views(data_root):
    cons = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        for t in ("papers", "dump_files", "json_fragments"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_root, folder, t)}.parquet')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, data_root, views, folder, name):
    want = rows(views[folder].execute(ORACLE_SQL[name]).fetchall())
    got = rows(getattr(jobs, name)(spark, os.path.join(data_root, folder)).collect())
    assert got == want
