"""Connected components of a near-duplicate graph.

Tasks contract bounded chunks of edges into stars using union-find. Stars that still share nodes are
merged in a polylogarithmic number of large-star rounds (Kiveris et al., SoCC 2014). No task needs
to hold all neighbors of a node.
"""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from comeback.llm.batches import coalesce_batches
from comeback.operators.frames import aggregate
from comeback.operators.joins import join_lookup_salted
from comeback.sources.workspace import materialize

EDGES_PER_TASK = 500_000


def label_local_components(
    left: np.ndarray, right: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node from 0 to ``num_nodes - 1`` with the smallest node in its component."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its ``component_id``, the smallest node reachable from it.

    ``edges`` has two non-null ``bigint`` columns; order, duplicates and self-loops do not matter.
    The result excludes isolated nodes and the smallest node of each component.
    """
    edges = materialize(edges.toDF("node", "parent").filter("node <> parent"), "links")
    num_partitions = max(1, ceil(edges.count() / links_per_task))
    # Edges in the same partition tend to share a component, so the first pass skips the shuffle.
    edges = _contract_locally(edges.coalesce(num_partitions), links_per_task)
    while not _has_converged(edges):
        edges = _contract_locally(
            _large_star(edges).repartition(num_partitions, "node"), links_per_task
        )
    return edges.toDF("node", "component_id")


def _contract_locally(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Replace each chunk of edges with stars centered on each local component's smallest node."""

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, links_per_task):
            endpoints = np.concatenate([chunk["node"], chunk["parent"]])
            nodes, local_ids = np.unique(endpoints, return_inverse=True)
            parents = nodes[label_local_components(*np.split(local_ids, 2), len(nodes))]
            yield pa.record_batch({"node": nodes, "parent": parents}).filter(
                nodes != parents
            )

    return materialize(
        edges.mapInArrow(contract_partition, "node long, parent long"), "stars"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, parent, parent, node) AS (center, neighbor)"
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node is a star center with no parent or a leaf with exactly one."""
    aggregations = {"degree": "count(*)", "has_parent": "bool_or(neighbor < center)"}
    nodes = aggregate(_symmetrize_edges(edges), ["center"], aggregations)
    return nodes.filter("has_parent AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node to its parent's smallest neighbor, unless the parent is a root."""
    grandparents = aggregate(edges, ["node"], {"above": "min(parent)"}).toDF(
        "parent", "above"
    )
    joined = join_lookup_salted(edges, grandparents, ["parent"], spread_by="node")
    return joined.selectExpr("node", "coalesce(above, parent) AS parent")
