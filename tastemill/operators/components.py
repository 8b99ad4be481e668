"""Connected components by repeated hooking and pointer jumping (Liu and Tarjan, 2019).

The number of iterations is logarithmic in the path length. Each iteration is a per-node minimum and
two joins, so the edges of a high-degree node are never collected in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from tastemill.functions import arrays
from tastemill.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_EDGE_BATCH_SIZE = 500_000


def compute_spanning_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a batch to one edge from each non-root node to the lowest node in its local component."""
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_non_root = nodes != nodes[root]
    return nodes[is_non_root], nodes[root[is_non_root]]


def _reduce_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = (
        (arrays.values(batch, "node"), arrays.values(batch, "root"))
        for batch in batches
    )
    for nodes, roots in arrays.rebatch(endpoints, _EDGE_BATCH_SIZE):
        yield pa.record_batch(
            list(compute_spanning_edges(nodes, roots)), names=["node", "root"]
        )


def _propagate_roots(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Run one hooking and pointer-jumping iteration, flagging changed edges with `has_moved`.

    All edges point to the lower node. The edge from a node to its parent (its lowest root) is
    redirected to the grandparent. Any other edge from that node hooks the two roots together.
    """
    parent = col("own")
    next_root = coalesce("above", "root")
    next_node = when(col("root") == parent, col("node")).otherwise(parent)
    return (
        edges.join(parents.toDF("node", "own"), "node")
        .join(parents.toDF("root", "above"), "root", "left")
        .select(
            next_node.alias("node"),
            next_root.alias("root"),
            ((col("root") != parent) | (next_root != parent)).alias("has_moved"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `root`, the lowest node in its connected component.

    `edges` must have exactly two id columns. Nodes that are their own root are omitted.
    """
    endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("root")
    current_edges, num_changed = materialize_with_count(
        edges.toDF("a", "b").filter("a <> b").select(*endpoints)
    )
    parents = current_edges
    while num_changed:
        # Edge reduction depends on row order, so materialize it immediately. Otherwise a downstream
        # shuffle could mix the outputs of a lost task and its retry.
        reduced_edges = materialize(
            current_edges.mapInArrow(_reduce_edges, "node bigint, root bigint")
        )
        parents = materialize(
            reduced_edges.groupBy("node").agg(F.min("root").alias("root"))
        )
        current_edges, metrics = materialize_with_metrics(
            _propagate_roots(reduced_edges, parents), moves=count_if("has_moved")
        )
        num_changed = metrics["moves"]
    return parents
