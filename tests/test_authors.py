"""Author and missing-work reports against plain versions, on small and odd tables."""

import os
from collections import defaultdict

import pytest

from citeweave.plans import jobs


def _components(links):
    label = {}

    def find(x):
        label.setdefault(x, x)
        while label[x] != x:
            x = label[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        label[high] = low
    return find


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_author_impact(spark, folder):
    cited, wrote = {}, defaultdict(set)
    for row in spark.read.parquet(f"{folder}/papers.parquet").select("id", "n_citation", "authors").collect():
        if row.id is not None:
            cited[row.id] = max(cited.get(row.id, 0), row.n_citation or 0)
            for author in row.authors or []:
                if author is not None and author.id:
                    wrote[author.id].add(row.id)
    want = set()
    for author, papers in wrote.items():
        counts = sorted((cited[p] for p in papers), reverse=True)
        want.add((author, len(papers), sum(counts), sum(c > i for i, c in enumerate(counts))))
    found = jobs.author_impact(spark, folder)
    assert found.columns == ["author_id", "papers", "citations", "h_index"]
    assert {tuple(r) for r in found.collect()} == want


def test_venue_impact(spark, folder):
    cited, published = {}, defaultdict(set)
    for row in spark.read.parquet(f"{folder}/papers.parquet").select("id", "n_citation", "venue", "year").collect():
        if row.id is not None:
            cited[row.id] = max(cited.get(row.id, 0), row.n_citation or 0)
            if row.venue is not None and row.venue.raw and row.year is not None:
                published[row.venue.raw, row.year].add(row.id)
    want = set()
    for key, papers in published.items():
        counts = sorted((cited[p] for p in papers), reverse=True)
        want.add((*key, len(papers), sum(counts), sum(c >= i for i, c in enumerate(counts, 1))))
    found = jobs.venue_impact(spark, folder)
    assert found.columns == ["venue", "year", "papers", "citations", "h_index"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_collaboration_components(spark, folder):
    lists = [
        [a.id for a in r.authors or [] if a is not None and a.id]
        for r in spark.read.parquet(f"{folder}/bylines.parquet").select("authors").collect()
    ]
    find = _components((ids[0], i) for ids in lists for i in ids)
    members = defaultdict(set)
    for i in {i for ids in lists for i in ids}:
        members[find(i)].add(i)
    want = {(i, c, len(m)) for c, m in members.items() for i in m}
    assert {tuple(r) for r in jobs.author_collaboration_components(spark, folder).collect()} == want


def test_missing_works(spark, folder):
    rows = [r for r in spark.read.parquet(f"{folder}/papers.parquet").select("id", "references").collect() if r.id is not None]
    ids = {r.id for r in rows}
    cites = {(r.id, ref) for r in rows for ref in r.references or [] if ref is not None}
    find = _components(c for c in cites if c[1] in ids)
    want = defaultdict(list)
    for paper, ref in cites:
        if ref not in ids:
            want[ref].append(find(paper))
    found = {tuple(r) for r in jobs.missing_works(spark, folder).collect()}
    assert found == {(ref, len(c), len(set(c))) for ref, c in want.items()}
