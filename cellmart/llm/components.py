"""Distributed connected components using randomized contraction."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmart.llm.tasks import Batches, map_batches
from cellmart.operators.joins import lookup_join
from cellmart.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` in the edge list ``(a, b)`` with its connected component's ``label``.

    Each iteration contracts the edges within each partition, assigns nodes found in multiple
    partitions to their smallest root, and keeps only the edges between different roots. Node IDs
    are first hashed with XXH64, which is a permutation of the 64-bit integers. This randomizes
    their order, so even a long chain shrinks by a constant factor per iteration.
    """
    edges = materialize(edges.select("a", "b"), "edges")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = nodes.withColumn("label", F.col("node"))
    while edge_count := edges.count():
        hashed_edges = edges.select(
            F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")
        )
        partitioned_edges = hashed_edges.repartition(
            math.ceil(edge_count / edges_per_task)
        )
        star_edges = materialize(
            map_batches(partitioned_edges, _contract_edges, "a long, b long"), "stars"
        )
        min_roots = star_edges.groupBy(F.col("a").alias("child")).agg(
            F.min("b").alias("parent")
        )
        parents = materialize(min_roots, "parents")
        labels = _replace_with_parents(
            labels.withColumn("label", F.xxhash64("label")), "label", parents
        )
        labels = materialize(labels, "labels")
        root_edges = _replace_with_parents(
            _replace_with_parents(star_edges, "b", parents), "a", parents
        ).filter("a != b")
        edges = materialize(root_edges.distinct(), "edges")
    return labels.select("node", "label")


def find_min_reachable_nodes(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes in an edge list and the smallest node reachable from each."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = node_indices[: len(src)]
    right = node_indices[len(src) :]
    root = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        left, right = root[left], root[right]
    return nodes, nodes[root]


def _contract_edges(batches: Batches):
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        yield list(
            find_min_reachable_nodes(edges["a"].to_numpy(), edges["b"].to_numpy())
        )


def _replace_with_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    joined = lookup_join(df, parents.withColumnRenamed("child", column), column, "left")
    return joined.withColumn(column, F.coalesce("parent", column)).drop("parent")
