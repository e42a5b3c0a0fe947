"""Periodic runs equal those of a plain search over all starts and periods."""

import random

import pytest

from citeweave.llm.periodic_runs import find_runs, summarise_runs


def plain_runs(words, min_length):
    """Every run as (start, length, period); each stretch is listed with its shortest period."""
    shortest = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                length = i - start + q
                if length >= max(min_length, 2 * q):
                    shortest.setdefault((start, length), q)
                start = i + 1
    return sorted((start, length, q) for (start, length), q in shortest.items())


def plain_collapse(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def texts():
    """Made-up word sequences over few words, so that they repeat in many ways."""
    rng = random.Random(5)
    made = ["", " \t\n", "a " * 11, "a " * 12, "a " * 700, "a b " * 300 + "b " * 50, "a A " * 6]
    for n in [12, 13, 30, 60, 200, 500] * 12:
        made.append(" ".join(rng.choice("ab" if n < 100 else "abcdefgh") for _ in range(n)))
    for n in [40, 90, 333, 1500] * 8:  # a stretch that recurs, with few words changed
        cycle = [rng.choice("abcde") for _ in range(rng.randint(1, n // 3))]
        words = [str(i) for i in range(rng.randint(0, 20))] + (cycle * n)[:n] + ["end"] * rng.randint(0, 20)
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "x"
        made.append("\x0b".join(words))
    a, b = "a", "ab"
    while len(b) < 2000:  # Fibonacci words have the most runs
        a, b = b, b + a
    return made + [" ".join(b)]


@pytest.mark.parametrize("min_length", [4, 7, 12])
def test_runs_equal_a_plain_search(spark, min_length):
    rows = [(i, t, "x") for i, t in enumerate(texts())]
    found = find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"), min_length=min_length).collect()
    assert len(found) == len(rows)
    for row in found:
        words = rows[row.doc_id][1].encode().split()
        words = [w.decode() for w in words]
        want = plain_runs(words, min_length)
        assert [tuple(r) for r in row.runs] == sorted(want, key=lambda r: (r[0], r[2])), rows[row.doc_id][1][:200]
        assert row.collapsed == plain_collapse(words, want)


def test_a_run_over_many_tiles_is_one_run(spark):
    long = " ".join(["start"] + [f"w{i}" for i in range(1000)] * 150 + ["end"])
    row = find_runs(spark.createDataFrame([(1, long)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row.runs] == [(1, 150_000, 1000)]
    assert len(row.collapsed.split()) == 1002


def test_null_and_repeated_rows_and_an_empty_table(spark):
    twice = "a b c " * 5
    rows = [(1, twice), (1, twice), (1, "other"), (None, twice), (None, None), (2, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_runs, r.length, r.exponent_milli) for r in summarise_runs(find_runs(table)).collect())
    assert found == sorted(
        [(1, 1, 15, 5000), (1, 1, 15, 5000), (1, 0, None, None), (0, 1, 15, 5000), (0, 0, None, None), (2, 0, None, None)],
        key=lambda r: (r[0], r[1]),
    )
    assert find_runs(table.limit(0)).count() == 0


def test_the_longest_run_leads_the_summary(spark):
    text = "x y " * 6 + "q " + "a b c " * 4 + "r " + "d " * 12
    row = summarise_runs(find_runs(spark.createDataFrame([(1, text)], "doc_id long, text string"))).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 0, 12, 2, 6000)
