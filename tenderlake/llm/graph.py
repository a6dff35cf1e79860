"""Cluster near duplicates by finding the connected components of the similarity graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.operators.skew import skew_join
from tenderlake.operators.snapshot import materialize

EDGE_SCHEMA = "node long, other long"
EDGES_PER_TASK = 500_000


def reduce_to_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node in the given edges, paired with the smallest node in its component.

    These pairs preserve connectivity, so a task that finds a million edges among a thousand
    nodes emits only a thousand rows.
    """
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def label_connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign each row of ``nodes`` (unique ``node``, ``label``) its component's smallest label.

    ``edges`` (``node``, ``other``) may contain duplicates and may pass through unlabelled nodes.
    """
    linked_nodes = materialize(
        nodes.join(_find_components(edges, edges_per_task), "node")
    )
    min_labels = materialize(
        linked_nodes.groupBy("component").agg(F.min("label").alias("lowest"))
    )
    node_labels = skew_join(linked_nodes, min_labels, ["component"]).select(
        "node", "lowest"
    )
    label = F.coalesce("lowest", "label").alias("label")
    return materialize(nodes.join(node_labels, "node", "left").select("node", label))


def _find_components(
    edges: DataFrame, edges_per_task: int, depth: int = 0
) -> DataFrame:
    """Map each node to a representative node of its ``component``, using randomised contraction.

    Every node merges into the node with the lowest hash among itself and its neighbours. On
    average this leaves at most three quarters of the nodes, regardless of graph topology. It is
    repeated until the remaining edges fit in one task.
    """
    canonical_edges = edges.select(
        F.greatest("node", "other"), F.least("node", "other")
    )
    edges = materialize(
        canonical_edges.toDF("node", "other").where("node > other").distinct()
    )
    if edges.count() <= edges_per_task:
        return edges.coalesce(1).mapInArrow(
            _find_local_components, "node long, component long"
        )

    def build_priority(endpoint: str):
        return F.struct(
            F.xxhash64(endpoint, F.lit(depth)).alias("draw"),
            F.col(endpoint).alias("id"),
        )

    neighbours = edges.union(edges.select("other", "node"))
    merge_target = F.least(build_priority("node"), F.min(build_priority("other")))["id"]
    merge_mapping = materialize(
        neighbours.groupBy("node").agg(merge_target.alias("into"))
    )
    for endpoint in edges.columns:
        edges = skew_join(edges, merge_mapping.toDF(endpoint, "into"), [endpoint])
        edges = edges.withColumn(endpoint, F.col("into")).drop("into")
    contracted_components = _find_components(edges, edges_per_task, depth + 1).toDF(
        "into", "component"
    )
    node_components = skew_join(
        merge_mapping, materialize(contracted_components), ["into"], "left"
    )
    return node_components.select(
        "node", F.coalesce("component", "into").alias("component")
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        nodes, roots = reduce_to_star_edges(
            edges["node"].to_numpy(), edges["other"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "component": roots})
