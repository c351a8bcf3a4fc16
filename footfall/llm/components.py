"""Connected components: local to a task with NumPy, or distributed with iterative joins."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from footfall.sources.scratch import materialize


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components in ``roots`` along new edges, mapping each node to the smallest root."""
    while True:
        left, right = roots[left], roots[right]
        roots_differ = left != right
        if not roots_differ.any():
            return roots
        left = left[roots_differ]
        right = right[roots_differ]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the smallest node in its component.

    Each row of ``edges`` has a ``node`` and a smaller ``other``. A node's parent is its smallest
    neighbour. Each iteration redirects the parent edge to the grandparent and replaces every other
    edge with one between the parents of its endpoints. Path lengths halve and the edge count never
    grows, so the components converge to star graphs in a few iterations.

    Both sides of each join are materialized, which lets adaptive query execution split the skewed
    partitions of a large component, and limits recomputation after executor loss to one iteration.
    """
    edges = materialize(edges.distinct(), "links")
    node = col("node")
    other = col("other")
    parent = col("parent")
    new_src = when(other == parent, node).otherwise(parent)
    new_dst = coalesce("others_parent", other)
    while True:
        parents = materialize(
            edges.groupBy(node).agg(F.min(other).alias("parent")), "parents"
        )
        updated_edges = (
            edges.join(parents, "node")
            .join(parents.toDF("other", "others_parent"), "other", "left")
            .filter(new_src != new_dst)
            .groupBy(
                greatest(new_src, new_dst).alias("high"),
                least(new_src, new_dst).alias("low"),
            )
            .agg(bool_or((new_src != node) | (new_dst != other)))
        )
        edges = materialize(updated_edges.toDF("node", "other", "moved"), "links")
        if edges.filter("moved").isEmpty():
            return edges.select(node, other.alias("root"))
