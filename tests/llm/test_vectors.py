"""Vector operators against comparing all pairs."""

import numpy as np
from pyspark.sql import functions as F

from citeweave.llm.embedding_dedup import find_near_duplicates
from citeweave.llm.vector_search import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, leaf string, cell string"


def _rows(n=900, size=16):
    random = np.random.default_rng(8)
    base = random.standard_normal((n // 3, size))
    vectors = np.concatenate([base, base + 0.04 * random.standard_normal(base.shape), np.repeat(base[:3], n // 9, axis=0)])
    rows = [(i, v.tolist(), i % 3 if i < len(base) else (i - len(base)) % 3 if i < 2 * len(base) else 0, "x", "y") for i, v in enumerate(vectors)]
    bad = [None, [], [0.0] * size, [float("nan")] + [1.0] * (size - 1), [None] + [1.0] * (size - 1), [float("inf")] * size, [1.0, 2.0]]
    return rows + [(5000 + i, v, 0, "x", "y") for i, v in enumerate(bad)] + [(6000, rows[0][1], None, "x", "y")], len(vectors)


def test_links_and_components(spark):
    rows, good = _rows()
    found = {r.vec_id: r for r in find_near_duplicates(spark.createDataFrame(rows, SCHEMA), cell_rows=60, block_rows=50).collect()}
    x = np.array([r[1] for r in rows[:good]], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    labels = np.array([r[2] for r in rows[:good]])
    near = (x @ x.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    group = np.arange(good)
    for i, j in zip(*np.nonzero(near)):
        if group[i] != group[j]:
            group[group == max(group[i], group[j])] = min(group[i], group[j])
    assert len(found) == len(rows) and near.sum() > 1000
    assert sum(r.n_links for r in found.values()) >= 0.99 * near.sum()
    assert all(found[i].n_links <= near[i].sum() for i in range(good))
    assert np.mean([found[i].component_id == group[i] for i in range(good)]) > 0.99
    assert all(found[i].n_links == 0 and found[i].kept for i in found if i >= 5000)


def test_nothing_usable(spark):
    empty = spark.createDataFrame([(1, None, 1, "x", "y")], SCHEMA)
    assert [tuple(r) for r in find_near_duplicates(empty).collect()] == [(1, 0, 1, True)]
    assert nearest_neighbours(empty, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [1.0, 0.0], 1, "x", "y")], SCHEMA)
    assert find_near_duplicates(one).count() == 1 and nearest_neighbours(one, F.lit(True)).count() == 0


def test_nearest_neighbours(spark):
    rows, good = _rows()
    table = spark.createDataFrame(rows, SCHEMA)
    found = nearest_neighbours(table, F.col("vec_id") % 10 == 0, leaf_rows=40, block_rows=30).collect()
    ids = np.array([*range(good), 6000])
    x = np.array([rows[i][1] for i in range(good)] + [rows[0][1]], np.float32).astype(float)
    x /= np.sqrt((x * x).sum(axis=1))[:, None]
    hits = total = 0
    for at in np.flatnonzero(ids % 10 == 0):
        cosine = (x * x[at]).sum(axis=1)
        cosine[at] = -9
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == ids[at])
        assert [r for r, *_ in own] == [1, 2, 3, 4, 5]
        assert all(abs(s - cosine[np.flatnonzero(ids == v)[0]]) < 1e-12 for _, v, s in own)
        assert own == sorted(own, key=lambda r: (-r[2], r[1]))
        hits += len({v for _, v, _ in own} & set(ids[np.lexsort((ids, -cosine))[:5]].tolist()))
        total += 5
    assert hits >= 0.9 * total
