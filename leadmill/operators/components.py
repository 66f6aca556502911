"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.operators.skew import lookup_join
from leadmill.sources.files import materialize

# Once the contracted graph has at most this many edges (4 MB), a single task labels the rest.
MAX_SINGLE_TASK_EDGES = 250_000


def connected_components(
    edges: DataFrame, max_single_task_edges: int = MAX_SINGLE_TASK_EDGES
) -> DataFrame:
    """Return (node, component, size) for each node of the undirected bigint edges (a, b).

    A component's id is its lowest node id. Each iteration merges every node into the neighbour with
    the lowest hash, which shrinks any graph by a constant factor, so even long chains need only a
    logarithmic number of iterations over a shrinking edge set.
    """
    edges = materialize(edges.select("a", "b"))
    group_mappings = []
    while True:
        groups = materialize(_assign_groups(edges, seed=len(group_mappings)))
        group_mappings.append(groups)
        edges = materialize(_contract_edges(groups, edges))
        if edges.count() <= max_single_task_edges:
            break

    labels = _label_in_single_task(edges)
    for groups in reversed(group_mappings):
        group_labels = labels.select(
            F.col("node").alias("group"), F.col("group").alias("final")
        )
        labels = materialize(
            lookup_join(groups, group_labels, "group", "left").select(
                "node", F.coalesce("final", "group").alias("group")
            )
        )
    components = labels.groupBy("group").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, "group").drop("group")


def _assign_groups(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_hash_node = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("group")
    )
    return candidates.groupBy("node").agg(
        F.min_by("group", hash_node("group")).alias("group")
    )


def _contract_edges(groups: DataFrame, edges: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(edges, groups.toDF(endpoint, f"group_{endpoint}"), endpoint)
    group_cols = ("group_a", "group_b")
    group_edges = edges.select(
        F.least(*group_cols).alias("a"), F.greatest(*group_cols).alias("b")
    )
    return group_edges.where(F.col("a") != F.col("b")).distinct()


def _label_in_single_task(edges: DataFrame) -> DataFrame:
    # Nested so that it is pickled by value and executors don't need this package.
    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if not endpoints:
            return
        nodes, indexes = np.unique(np.hstack(endpoints), return_inverse=True)
        a, b = indexes.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "group": nodes[root]})

    return edges.coalesce(1).mapInArrow(label_nodes, "node bigint, group bigint")
