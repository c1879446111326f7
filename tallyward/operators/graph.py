"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyward.runtime import (
    NARROW_ROWS_PER_TASK,
    checkpoint_measured,
    coalesce_by_row_count,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list with its ``component``, identified by a member node.

    ``edges`` has two columns of non-null nodes. Each iteration contracts every batch of edges
    locally to one root per connected subgraph. When a node gets different roots in different
    batches, edges between those roots form the next iteration's graph. Roots are chosen by a hash
    that is reseeded each iteration, so the graph shrinks by a constant factor and even a long chain
    takes O(log n) iterations. No task has to hold an entire component or a node's adjacency list.
    """
    node_type = edges.dtypes[0][1]
    edges, label_history = edges.toDF("a", "b"), []
    while True:
        seed = len(label_history)
        # Sort to make the batches deterministic, so a retried task contracts them the same way.
        ranked_edges = edges.sortWithinPartitions("a", "b").selectExpr(
            "a", "b", f"xxhash64(a, {seed}) AS rank_a", f"xxhash64(b, {seed}) AS rank_b"
        )
        roots_sql = f"array_sort(collect_set((xxhash64(root, {seed}) AS rank, root))).root AS roots"
        roots, metrics = checkpoint_measured(
            ranked_edges.mapInPandas(
                _contract_components, f"node {node_type}, root {node_type}"
            )
            .groupBy("node")
            .agg(F.expr(roots_sql)),
            disputed=F.sum(F.array_size("roots") - 1),
            nodes=F.count("*"),
        )
        roots = coalesce_by_row_count(roots, metrics["nodes"])
        label_history.append(roots.selectExpr("node", "roots[0] AS component"))
        if not metrics["disputed"]:
            break
        edges = (
            roots.selectExpr("roots[0] AS a", "explode(roots) AS b")
            .where("a != b")
            .distinct()
        )
        # Coalesce as the graph shrinks, since partitions with few edges would barely contract.
        edges = edges.coalesce(1 + metrics["disputed"] // NARROW_ROWS_PER_TASK)
    labels = label_history.pop()
    for prev_labels in reversed(label_history):
        joined = prev_labels.join(
            labels.toDF("component", "merged_into"), "component", "left"
        )
        labels = joined.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels


def _contract_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-ranked node of its connected component within the batch."""
    for edges in batches:
        endpoints = pd.concat([edges["a"], edges["b"]], ignore_index=True)
        rank_order = np.argsort(np.concatenate([edges["rank_a"], edges["rank_b"]]))
        nodes = pd.Index(endpoints[rank_order].unique())
        a, b = np.split(nodes.get_indexer(endpoints), 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pd.DataFrame({"node": nodes, "root": nodes[root]})
