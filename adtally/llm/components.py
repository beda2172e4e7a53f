"""Distributed connected components for graphs too large for a single machine.

Edges are rewired into stars around each component's minimum node (Kiveris et al., "Connected
Components in MapReduce and Beyond"). Each iteration redirects every edge from its parent to that
parent's own minimum parent, then contracts the edges locally within each task. Every iteration is
materialized to shared storage, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.workers import ship_library
from adtally.runtime.scratch import materialize


def connected_components(
    edges: DataFrame, scratch_dir: str, lot_size: int = 500_000
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    ``edges`` has two non-null long columns. Direction, duplicate edges and self-loops are ignored.
    A task holds about ``lot_size`` edges at a time. Iterations are written to ``scratch_dir``.
    """
    ship_library(edges.sparkSession)
    edges = _contract_locally(edges, lot_size)
    for iteration in count():
        forest = materialize(
            _contract_by_node(edges, lot_size), f"pass-{iteration}", scratch_dir
        )
        joined = _join_grandparents(forest)
        if joined.where(
            ~F.col("smallest") | F.col("grandparent").isNotNull()
        ).isEmpty():
            return forest.select("node", F.col("parent").alias("root"))
        edges = joined.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )


def _join_grandparents(forest: DataFrame) -> DataFrame:
    """Add ``grandparent``. Both sides are plain scans, so Spark can split skewed partitions."""
    grandparents = forest.where("smallest").selectExpr(
        "node AS parent", "parent AS grandparent"
    )
    return forest.join(grandparents, "parent", "left")


def _contract_by_node(edges: DataFrame, lot_size: int) -> DataFrame:
    """Partition edges by node, contract them, and flag each node's ``smallest`` parent."""
    star_edges = _contract_locally(
        edges.repartition("node").sortWithinPartitions("node"), lot_size
    )
    is_min_parent = F.col("parent") == F.min("parent").over(Window.partitionBy("node"))
    return (
        star_edges.repartition("node").distinct().withColumn("smallest", is_min_parent)
    )


def _contract_locally(edges: DataFrame, lot_size: int) -> DataFrame:
    """Contract each batch of edges into stars without a shuffle, preserving connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_edge = np.empty((0, 2), np.int64)
        for edge_batch in _rebatch_edges(batches, lot_size):
            # Overlap batches by one edge to connect a node's edges across the batch boundary.
            yield _build_star_edges(np.concatenate([last_edge, edge_batch]))
            last_edge = edge_batch[-1:]

    return edges.mapInArrow(contract_partition, "node long, parent long")


def _rebatch_edges(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[np.ndarray]:
    buffer: list[np.ndarray] = []
    for batch in batches:
        buffer.append(np.column_stack([column.to_numpy() for column in batch.columns]))
        if sum(map(len, buffer)) >= batch_size:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the minimum node of its component in ``edges``."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        endpoints = root[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    is_child = nodes[root] != nodes
    return pa.record_batch([nodes[is_child], nodes[root[is_child]]], ["node", "parent"])
