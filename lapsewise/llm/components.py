"""Distributed connected components for graphs of any size and degree."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.operators.skew import clear_partitioning
from lapsewise.sources.scratch import materialize
from lapsewise.sources.shipping import ship_library

_MAX_IN_MEMORY_EDGES = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list of 64-bit IDs to `root`, the smallest node in its component.

    Root nodes are omitted from the output. Two steps alternate until every component is a star graph, which takes a
    logarithmic number of iterations (Kiveris et al., 2014): edges are reattached from each node to its smallest
    neighbor, and each task runs union-find on its local edges. The edges of a high-degree node are only co-located
    in a join, where Spark can split skewed partitions. Every iteration is materialized.
    """
    ship_library(edges_df.sparkSession)
    components_df = _merge_components_locally(edges_df.toDF("node", "root"))
    while not _has_converged(components_df):
        parents_df = components_df.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("parent")
        )
        reparented_df = components_df.join(
            clear_partitioning(parents_df), "root", "left"
        ).selectExpr("node", "coalesce(parent, root) AS root")
        components_df = _merge_components_locally(
            reparented_df.repartition("node").sortWithinPartitions("node")
        )
    return components_df


def _has_converged(components_df: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root has a parent."""
    endpoints_df = components_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, is_leaf)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("any(is_leaf) AND count(*) > 1 AS open"))
        .filter("open")
        .count()
        == 0
    )


def _merge_components_locally(edges_df: DataFrame) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_buffer = []
        for batch in batches:
            edge_buffer.append(
                np.stack([column.to_numpy() for column in batch.columns])
            )
            if sum(chunk.shape[1] for chunk in edge_buffer) >= _MAX_IN_MEMORY_EDGES:
                yield _union_find(np.hstack(edge_buffer))
                edge_buffer = []
        if edge_buffer:
            yield _union_find(np.hstack(edge_buffer))

    return materialize(
        edges_df.mapInArrow(merge_partition, "node long, root long"), "components"
    )


def _union_find(edges: np.ndarray) -> pa.RecordBatch:
    """Run vectorized union-find, repeatedly attaching roots to smaller roots and applying path compression."""
    nodes, endpoint_indices = np.unique(edges.ravel(), return_inverse=True)
    src, dst = endpoint_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    is_leaf = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[root][is_leaf]})
