"""Resolve the root of each node in a parent-child hierarchy."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.frames import union_by_name
from adtally.operators.joins import lookup
from adtally.runtime.scratch import materialize, temporary_folder


def find_roots(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return each node's ``root`` and ``depth``; both are null if its ancestry contains a cycle.

    ``nodes`` must have one row per node. A node whose parent is not in ``nodes`` is a root.

    Uses pointer doubling: each unresolved node jumps to its ancestor's ancestor, so chains of
    length n take about log2(n) iterations. Each iteration processes only unresolved nodes and is
    materialized in the shared scratch directory. An iteration resolves at least one node while any
    are resolvable, so if it resolves none, the remaining nodes are in a cycle or lead into one.
    """
    with temporary_folder(nodes.sparkSession, "ancestry") as scratch_dir:
        edges = materialize(
            nodes.select(node_col, parent_col).toDF("node", "parent"),
            "links",
            scratch_dir,
        )
        return materialize(
            _resolve_roots(edges, scratch_dir).withColumnRenamed("node", node_col),
            "roots",
        )


def _resolve_roots(edges: DataFrame, scratch_dir: str) -> DataFrame:
    pointers = _init_ancestors(edges)
    resolved_dfs = []
    for iteration in count():
        current_df = materialize(pointers, f"pass-{iteration}", scratch_dir)
        resolved_dfs.append(current_df.where("settled"))
        unresolved_df = current_df.where(~F.col("settled"))
        if not current_df.agg(F.bool_or("settled") & ~F.bool_and("settled")).first()[0]:
            break
        pointers = _jump_pointers(
            unresolved_df, union_by_name([*resolved_dfs, unresolved_df])
        )
    return union_by_name([*resolved_dfs, unresolved_df]).select(
        "node",
        F.when(F.col("settled"), F.col("ancestor")).alias("root"),
        F.when(F.col("settled"), F.col("steps")).cast("int").alias("depth"),
    )


def _init_ancestors(edges: DataFrame) -> DataFrame:
    """Initialize ancestor pointers. Parentless nodes join on their own ID to avoid null-key skew."""
    known_nodes = edges.select(
        F.col("node").alias("sought"), F.lit(True).alias("is_known")
    )
    has_parent = F.col("parent").isNotNull() & F.col("is_known").isNotNull()
    keyed_edges = edges.withColumn("sought", F.coalesce("parent", "node"))
    return lookup(keyed_edges, known_nodes, ["sought"]).select(
        "node",
        F.when(has_parent, F.col("parent")).otherwise(F.col("node")).alias("ancestor"),
        has_parent.cast("bigint").alias("steps"),
        (~has_parent).alias("settled"),
    )


def _jump_pointers(unresolved_df: DataFrame, all_nodes: DataFrame) -> DataFrame:
    ancestors = all_nodes.select(
        F.col("node").alias("ancestor"),
        F.struct("ancestor", "steps", "settled").alias("next"),
    )
    steps = F.col("steps") + F.col("next.steps")
    return lookup(unresolved_df, ancestors, ["ancestor"]).select(
        "node", "next.ancestor", steps.alias("steps"), "next.settled"
    )
