"""Cluster near-duplicate pairs into connected components without storing every edge of a cluster."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill.operators.frames import lookup
from shelfmill.operators.graphs import connected_components
from shelfmill.scratch import materialize
from shelfmill.session import overriding


class UnionFind:
    """Vectorized, task-local union-find over the elements ``0`` to ``size - 1``."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def _roots(self, elements: np.ndarray) -> np.ndarray:
        roots = self._parent[elements]
        while np.any((parents := self._parent[roots]) != roots):
            self._parent[elements] = roots = parents
        return roots

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while len(left):
            left = self._roots(left)
            right = self._roots(right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )

    def roots(self) -> np.ndarray:
        """Return the root of each element, which is the smallest element in its set."""
        return self._roots(np.arange(len(self._parent)))


def with_component_min(
    nodes: DataFrame, edges: DataFrame, value: Column | str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the minimum ``value`` in each ``node``'s connected component.

    ``edges`` has the columns ``source`` and ``target``. Broadcast joins are disabled because nodes and edges
    grow with the corpus and take many times their on-disk size in memory.
    """
    with overriding(nodes.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        components = connected_components(edges)
    labelled = nodes.join(components.hint("merge"), "node", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    component_mins = labelled.groupBy("component").agg(F.min(value).alias(output_col))
    return lookup(labelled, component_mins.hint("merge"), ["component"]).drop(
        "component"
    )
