"""Distributed connected components over an edge table. No component needs to fit in a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.corpus import stored
from encore.operators.joins import Lookup, join_lookups

EDGE_SCHEMA = "node long, parent long"


class UnionFind:
    """Task-local union-find over an array of ids sorted in ascending order."""

    def __init__(self, ids: np.ndarray):
        self._ids = ids
        self._parent = np.arange(len(ids))

    def unite(self, a: np.ndarray, b: np.ndarray) -> None:
        """Union the ids at indices ``a`` pairwise with the ids at indices ``b``."""
        while len(a):
            a, b = self._roots(a), self._roots(b)
            a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
            np.minimum.at(self._parent, a, b)

    def links(self) -> pa.Table:
        """Return one edge from each non-root id to the smallest id in its set, regardless of the number of unions."""
        root_ids = self._ids[self._roots(np.arange(len(self._ids)))]
        is_non_root = root_ids != self._ids
        return pa.table(
            {"node": self._ids[is_non_root], "parent": root_ids[is_non_root]}
        )

    def _roots(self, nodes: np.ndarray) -> np.ndarray:
        roots = self._parent[nodes]
        while not np.array_equal(parents := self._parent[roots], roots):
            self._parent[nodes] = roots = parents
        return roots


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root node to the smallest id in its component, given edges from ``node`` to a smaller ``parent``.

    Each iteration first contracts edges locally within each task. It then links a node's other parents
    to its smallest parent, and points the node at its grandparent (pointer jumping). The edge count never
    grows, path lengths halve in each iteration, and the joins spread skewed parents across several tasks.
    """
    while True:
        contracted = stored(
            edges.select("node", "parent")
            .distinct()
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        min_parents = stored(
            contracted.rows.groupBy("node").agg(F.min("parent").alias("smallest"))
        )
        grandparents = min_parents.rows.toDF("parent", "above")
        joined = stored(
            join_lookups(
                contracted.rows,
                Lookup(min_parents.rows, "node"),
                Lookup(grandparents, "parent"),
            )
        )
        min_parents.discard()
        is_min_parent = F.col("parent") == F.col("smallest")
        if joined.rows.filter(~is_min_parent | F.isnotnull("above")).isEmpty():
            return contracted.rows
        contracted.discard()
        edges = joined.rows.select(
            F.when(is_min_parent, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("node"),
            F.when(is_min_parent, F.coalesce("above", "parent"))
            .otherwise(F.col("smallest"))
            .alias("parent"),
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, indices = np.unique(
            [batch["node"].to_numpy(), batch["parent"].to_numpy()], return_inverse=True
        )
        union_find = UnionFind(ids)
        union_find.unite(*indices.reshape(2, -1))
        yield from union_find.links().to_batches()
