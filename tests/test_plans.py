"""Physical-plan checks: graph jobs stay in the JVM and never funnel into one task."""

import contextlib
import io
import os

import pytest

from citeweave.operators import components as C
from citeweave.operators import graph as G
from citeweave.plans import jobs
from tests.fixtures import hand_made


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "name", ["well_linked_papers", "citation_edges", "degrees", "titled_edges", "contract_edges", "graph_summary"]
)
def test_graph_jobs_use_no_python_and_prune_columns(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "Python" not in text and "ArrowEval" not in text
    # Only the four graph columns are read from the paper table.
    for line in text.splitlines():
        if line.strip().startswith("ReadSchema"):
            assert "abstract" not in line and "authors" not in line
    assert "PushedFilters: [IsNotNull(id)" in text


def test_edge_numbering_has_no_single_partition_step(spark, data_root):
    text = plan_text(jobs.number_edges(spark, os.path.join(data_root, "sf0.001")))
    assert "SinglePartition" not in text


def test_components_do_not_depend_on_partitioning(spark):
    papers = hand_made(spark)
    results = []
    for n in ("1", "16"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(sorted(map(tuple, C.graph_components(G.open_graph(papers)).collect())))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
