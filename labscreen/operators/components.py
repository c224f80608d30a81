"""Distributed connected components for graphs too large for a single machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, xxhash64

from labscreen.operators.skew import lookup_join, with_salt
from labscreen.sources.scratch import materialize

LINKS_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its connected component.

    ``links`` is an undirected edge list with two integer columns. Edges with a null are ignored.

    Each iteration finds components within each partition. Nodes that appear in several partitions
    connect those local components, forming the contracted graph for the next iteration. Adjacent
    edges are co-located, so the graph shrinks by a constant factor regardless of its diameter.
    """
    edges = links.toDF("node", "other").dropna().repartition("node", "other")
    levels = []
    while True:
        # Sort so that a retried task reads its edges in the same order and gives the same output.
        sorted_edges = edges.sortWithinPartitions("node", "other")
        # Each node gets one row per task that processed it, regardless of its degree.
        local_components = sorted_edges.mapInArrow(
            _find_partition_components, "node long, local long"
        )
        assignments = materialize(
            local_components.withColumn(
                "root", F.min("local").over(Window.partitionBy("node"))
            ).distinct()
        )
        is_resolved = col("local") == col("root")
        levels.append(assignments.filter(is_resolved).select("node", "root"))
        remaining = assignments.filter(~is_resolved)
        n_remaining = remaining.count()
        if not n_remaining:
            break
        edges = _gather_neighbours(
            remaining, math.ceil(n_remaining / links_per_task), len(levels)
        )

    roots = levels.pop()
    for level in reversed(levels):
        root_mapping = roots.selectExpr("node AS root", "root AS final")
        joined = lookup_join(level, root_mapping, "root", "left")
        roots = materialize(
            joined.select("node", coalesce("final", "root").alias("root"))
        )
    return roots


def _gather_neighbours(remaining: DataFrame, n_tasks: int, seed: int) -> DataFrame:
    """Partition edges by one endpoint, chosen by a hash that is reseeded in every iteration."""
    endpoints = col("local"), col("root")
    first_is_key = xxhash64(lit(seed), endpoints[0]) < xxhash64(lit(seed), endpoints[1])
    edges = remaining.select(
        when(first_is_key, endpoints[0]).otherwise(endpoints[1]).alias("node"),
        when(first_is_key, endpoints[1]).otherwise(endpoints[0]).alias("other"),
    )
    if n_tasks == 1:
        return edges.coalesce(1)
    partition_key = xxhash64(lit(-seed), "node", "_salt")
    return with_salt(edges, ["node"]).repartition(n_tasks, partition_key).drop("_salt")


def _find_partition_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each node in a partition with the smallest node in its local component."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= 4 * LINKS_PER_TASK:
            yield _find_local_components(pa.Table.from_batches(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _find_local_components(pa.Table.from_batches(buffer))


def _find_local_components(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["other"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = np.split(node_indices, 2)
    root = np.arange(len(nodes))
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root[root], root):
            root = root[root]
    return pa.record_batch({"node": nodes, "local": nodes[root]})
