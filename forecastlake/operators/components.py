"""Connected components by iterative graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecastlake.operators.skew import lookup_join
from forecastlake.session import checkpoint

# Number of edges a task holds in memory at a time. Larger partitions are contracted in chunks.
EDGES_PER_TASK = 2_000_000


def _min_reachable_nodes(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node index reachable from each node. Indices are zero-based."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        src, dst = roots[src], roots[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return roots


def _contract_partition(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[node_indices] = np.concatenate([edges["a_priority"], edges["b_priority"]])
    priority_order = np.argsort(priority)
    src, dst = np.split(np.argsort(priority_order)[node_indices], 2)
    nodes = endpoints.dictionary.take(priority_order)
    roots = nodes.take(_min_reachable_nodes(src, dst, len(nodes)))
    return pa.record_batch([nodes, roots], names=["node", "root"])


def _contract(
    edges: DataFrame, num_tasks: int, seed: int, edges_per_task: int
) -> DataFrame:
    """Contract each chunk of edges, returning one (``node``, ``root``) row per node and chunk."""

    def contract_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += batch.num_rows
            if num_edges >= edges_per_task:
                yield _contract_partition(chunk)
                chunk, num_edges = [], 0
        if num_edges:
            yield _contract_partition(chunk)

    node_type = edges.schema["a"].dataType.simpleString()
    partitioned = (
        edges.coalesce(1)
        if num_tasks == 1
        else edges.repartitionByRange(num_tasks, "a", "b")
    )
    return (
        partitioned.sortWithinPartitions("a", "b")
        .selectExpr(
            "*",
            f"xxhash64(a, {seed}) AS a_priority",
            f"xxhash64(b, {seed}) AS b_priority",
        )
        .mapInArrow(contract_in_chunks, f"node {node_type}, root {node_type}")
    )


def _compute_components(
    edges: DataFrame, min_tasks: int, depth: int, edges_per_task: int
) -> DataFrame:
    bidirectional_expr = "inline(array(struct(a, b), struct(b AS a, a AS b)))"
    edges = checkpoint(edges).selectExpr(bidirectional_expr)
    num_edges = edges.count()
    if num_edges == 0:
        return edges.toDF("node", "component")
    num_tasks = max(min_tasks, math.ceil(num_edges / edges_per_task))
    local_roots = _contract(edges, num_tasks, depth, edges_per_task)
    if num_tasks == 1:
        return local_roots.toDF("node", "component")

    local_roots = checkpoint(local_roots)
    parents = local_roots.groupBy("node").agg(F.min("root").alias("parent"))
    root_edges = local_roots.join(parents, "node").filter("root != parent")
    root_edges = root_edges.selectExpr("root AS a", "parent AS b").distinct()
    merged = _compute_components(root_edges, 1, depth + 1, edges_per_task).toDF(
        "parent", "component"
    )
    return lookup_join(parents, merged, ["parent"], "left").selectExpr(
        "node", "coalesce(component, parent) AS component"
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` of the undirected edges ``a``-``b`` to its ``component`` representative.

    Edges are range-partitioned, which co-locates a node's edges but still splits high-degree nodes.
    Each task contracts each of its local components to a root. Nodes shared by several tasks link
    those roots into a smaller graph, which is processed recursively until its edge count fits in
    one task. Roots are chosen by a hash that is reseeded on every pass, so even a long chain
    shrinks by a constant factor per pass (Bögeholz, Brand and Todor, "In-database connected
    component analysis").
    """
    min_tasks = edges.sparkSession.sparkContext.defaultParallelism
    return _compute_components(edges.select("a", "b"), min_tasks, 0, edges_per_task)
