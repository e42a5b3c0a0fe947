"""The immutable graph pair passed between operators."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame


class Graph:
    """A property multigraph as two DataFrames.

    vertices: one row per vertex, ``id bigint`` plus attributes
    (``paper_id``, ``title``, ``year`` for citation graphs).
    edges: ``src bigint, dst bigint, relationship string``; repeats allowed.

    The edge set may be given as a function; it is then built on first use, so
    a job that reads only vertices runs none of the edge work (such as finding
    hot keys for skew-safe joins).
    """

    def __init__(self, vertices: DataFrame, edges: DataFrame | Callable[[], DataFrame]):
        self.vertices = vertices
        self._edges = edges

    @property
    def edges(self) -> DataFrame:
        if callable(self._edges):
            self._edges = self._edges()
        return self._edges
