"""citeweave: citation-graph analytics on Spark DataFrames.

Load paper dumps, recover damaged ones, build the citation graph, filter it by
degree, find and rank connected components, and export viewer files, all as
DataFrame jobs that Catalyst plans and a cluster runs.
"""

from citeweave.graph import Graph

__all__ = ["Graph"]
