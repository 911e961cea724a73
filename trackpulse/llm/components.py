"""Connected components over edges discovered within tasks.

Each task keeps only a spanning forest of its edges, so a cluster of n near-duplicates produces O(n) edges instead
of O(n^2). Spark then merges the forests from all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackpulse.operators.graph import connected_components

_EDGES_PER_TASK = 1_000_000


class UnionFind:
    """Vectorised union-find over the indices of ``ids``. Indices with the same id map to the same node."""

    def __init__(self, ids: np.ndarray) -> None:
        self._ids, self._node = np.unique(ids, return_inverse=True)
        self._root = np.arange(len(self._ids))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        a = self._root[self._node[left]]
        b = self._root[self._node[right]]
        while (is_disjoint := a != b).any():
            a, b = a[is_disjoint], b[is_disjoint]
            np.minimum.at(self._root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents
            a, b = self._root[a], self._root[b]

    def roots(self) -> np.ndarray:
        """Return the smallest id in each element's set."""
        return self._ids[self._root[self._node]]

    def edges(self) -> pa.Table:
        """Return an edge from each non-root id ``a`` to its root ``b``, the smallest id in its set."""
        is_non_root = self._root != np.arange(len(self._root))
        return pa.table(
            {"a": self._ids[is_non_root], "b": self._ids[self._root[is_non_root]]}
        )


def components(edges: DataFrame) -> DataFrame:
    """Label each non-root ``node`` of materialized ``a``-``b`` edges with its ``component`` (smallest reachable id)."""

    def build_spanning_forest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if edge_arrays := [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()], axis=1)
            for batch in batches
        ]:
            endpoints = np.concatenate(edge_arrays).ravel()
            forest = UnionFind(endpoints)
            forest.link(
                np.arange(0, len(endpoints), 2), np.arange(1, len(endpoints), 2)
            )
            yield from forest.edges().to_batches()

    # Contracting edges within bounded-size partitions first avoids most of the distributed iterations.
    num_partitions = max(math.ceil(edges.count() / _EDGES_PER_TASK), 1)
    return connected_components(
        edges.repartition(num_partitions).mapInArrow(
            build_spanning_forest, "a long, b long"
        )
    )
