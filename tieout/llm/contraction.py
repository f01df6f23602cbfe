"""Compute connected components in few iterations by contracting a batch of edges in each task.

Star steps alone shorten a path by only one or two hops per shuffle. This module replaces the
small-star step with a per-batch union-find, which subsumes that step and also compresses every
path within the batch (Park et al., "Partition Aware Connected Component Computation", 2016).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tieout.llm.shared_keys import settle
from tieout.operators.components import large_star, is_star_forest, ordered_links

# A task needs about 250 bytes of memory per edge.
EDGES_PER_TASK = 2**19


def contract_components(
    edges: DataFrame, src_col: str, dst_col: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. A component's root is its smallest node.

    Nodes are numbers or structs of numbers. Self-loops and edges with a null endpoint are ignored.
    The edges are read twice, so materialise them first if they are expensive to compute.

    Edges are partitioned by their higher endpoint to avoid skew from large stars. After each
    iteration, a node is the higher endpoint of at most one edge per batch.
    """
    links = ordered_links(edges, src_col, dst_col)
    stars = _contract_edges(links, math.ceil(links.count() / edges_per_task))
    while not is_star_forest(stars):
        stars = _contract_edges(
            large_star(stars), math.ceil(stars.count() / edges_per_task)
        )
    return stars.select(col("high").alias("node"), col("low").alias("root"))


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Union each ``(src, dst)`` pair and return the smallest node in each node's component."""
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def _contract_edges(links: DataFrame, n_batches: int) -> DataFrame:
    node_type = links.schema["high"].dataType.simpleString()
    batch_id = pmod(xxhash64("high"), lit(max(n_batches, 1)))
    batches = links.withColumn("batch", batch_id).groupBy("batch")
    return settle(
        batches.applyInArrow(_link_to_local_roots, f"high {node_type}, low {node_type}")
    )


def _link_to_local_roots(links: pa.Table) -> pa.Table:
    """Link each node to the smallest node reachable from it within the batch."""
    endpoints = pa.table(
        {"node": pa.chunked_array(links["high"].chunks + links["low"].chunks)}
    )
    fields = np.stack([field.to_numpy() for field in endpoints.flatten().columns])
    order = np.lexsort(fields[::-1])
    is_new = np.append(True, np.diff(fields[:, order]).any(axis=0))
    node_idx = np.empty(len(endpoints), np.int64)
    node_idx[order] = np.cumsum(is_new) - 1
    nodes = endpoints["node"].take(order[is_new])
    roots = union_components(np.arange(len(nodes)), *node_idx.reshape(2, -1))
    return pa.table({"high": nodes, "low": nodes.take(roots)}).filter(
        roots < np.arange(len(nodes))
    )
