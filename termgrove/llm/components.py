"""Connected components of an edge list with integer node ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termgrove.sources.scratch import Checkpoint, save, save_afresh

_PASSES_PER_TABLE = 4


def spanning_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an in-memory edge list to at most one edge per node, pointing to the smallest node in its component."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    src, dst = np.split(indices, 2)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    is_child = nodes != nodes[root]
    return nodes[is_child], nodes[root[is_child]]


def merge_roots(
    roots: np.ndarray, queries: np.ndarray, targets: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Merge the components connected by an adjacency matrix block, using one unmerged edge per node per iteration."""
    while (unmerged := adjacency & (roots[queries, None] != roots[targets])).any():
        row_mask = unmerged.any(axis=1)
        column_mask = unmerged.any(axis=0)
        src = np.append(
            queries[row_mask], queries[unmerged.argmax(axis=0)[column_mask]]
        )
        dst = np.append(
            targets[unmerged.argmax(axis=1)[row_mask]], targets[column_mask]
        )
        old_roots, new_roots = spanning_links(roots[src], roots[dst])
        roots[old_roots] = new_roots
        roots = roots[roots]
    return roots


def component_roots(edges: DataFrame) -> Checkpoint:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two columns, the larger node first. Each iteration rewires a node's edges to its smallest
    neighbour and points the node at that neighbour's smallest (pointer jumping), until every component is a star.
    The edge count never grows, and paths shrink by a constant factor per iteration.
    """
    current = save(edges.toDF("node", "root"))
    iteration = 0
    while current.count:
        iteration += 1
        parents = save(current.rows.groupBy("node").agg(F.min("root").alias("parent")))
        rewired = current.rows.join(parents.lookup, "node").filter("root <> parent")
        rewired = rewired.selectExpr(
            "root AS node", "parent AS root", "true AS moved"
        ).distinct()
        grandparents = parents.view(parents.rows.toDF("parent", "above"))
        shortcuts = parents.rows.join(grandparents.lookup, "parent", "left")
        shortcuts = shortcuts.selectExpr(
            "node", "coalesce(above, parent) AS root", "above IS NOT NULL AS moved"
        )
        save_fn = save if iteration % _PASSES_PER_TABLE else save_afresh
        current = save_fn(shortcuts.unionByName(rewired), moved=F.count_if("moved"))
        if not current.metrics["moved"]:
            break
    return current.view(current.rows.select("node", "root"))
