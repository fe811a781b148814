"""Connected components by iterative graph contraction.

Each iteration merges every node into its lowest-hash neighbour, which shrinks the graph by a
constant factor regardless of topology (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). It uses only aggregations and joins, so a giant component
never has to fit in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.session import limit, stored, stored_with

_EDGE_SCHEMA = "a bigint, b bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with a ``component`` id, one of the component's nodes."""
    max_edges_per_task = limit(edges.sparkSession, "maxGroupRows")
    parent_mappings = []
    while True:
        edges, metrics = stored_with(
            edges.select("a", "b").mapInArrow(_contract_to_stars, _EDGE_SCHEMA),
            n_links=F.count("*"),
        )
        if metrics["n_links"] <= max_edges_per_task:
            break
        adjacency = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, other)"
        )
        parents = stored(
            adjacency.groupBy("node").agg(
                F.expr(
                    f"min_by(other, xxhash64(other, {len(parent_mappings)})) AS parent"
                )
            )
        )
        parent_mappings.append(parents)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(parents.toDF(endpoint, "parent"), endpoint)
                .withColumn(endpoint, F.col("parent"))
                .drop("parent")
            )
        edges = (
            edges.filter("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )

    star_edges = edges.coalesce(1).mapInArrow(_contract_to_stars, _EDGE_SCHEMA)
    labels = star_edges.selectExpr(
        "stack(2, a, b, b, b) AS (node, component)"
    ).distinct()
    for parents in reversed(parent_mappings):
        labels = parents.join(
            stored(labels).toDF("parent", "component"), "parent", "left"
        )
        labels = labels.selectExpr("node", "coalesce(component, parent) AS component")
    return labels


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column. Isolated nodes use their own id."""
    labelled = nodes.join(
        connected_components(edges).toDF(node_col, "component"), node_col, "left"
    )
    return labelled.withColumn("component", F.coalesce("component", node_col))


def label_local_components(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node in its component.

    ``edges`` has shape ``(2, n_edges)``.
    """
    parent = np.arange(n_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
    return parent


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to the smallest node in its local component."""
    edge_arrays = [np.array([batch["a"], batch["b"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoint_indices = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    parent = label_local_components(len(nodes), endpoint_indices.reshape(2, -1))
    is_non_root = nodes != nodes[parent]
    yield pa.record_batch({"a": nodes[is_non_root], "b": nodes[parent][is_non_root]})
