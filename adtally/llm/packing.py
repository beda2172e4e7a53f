"""Pack document chunks into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared chunk
lengths). Chunks are processed longest first. Each is assigned to the best-scoring open sequence
with enough capacity in all three dimensions, or to a new sequence if none fits. The two scoring
functions follow Panigrahy et al., "Heuristics for Vector Bin Packing", with residuals normalized
by capacity.

Chunks are hash-partitioned into shards that are packed independently. Each shard therefore has the
same length distribution as the corpus, regardless of input order or skew, and leaves about one
sequence partially filled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtally.llm.workers import ship_library
from adtally.runtime.scratch import materialize


@dataclass(frozen=True)
class PackingRules:
    """Sequence capacities and the scoring function used to choose among candidate sequences.

    ``documents`` and ``attention`` default to the maximum that ``tokens`` allows. Lowering them
    balances cost across sequences but produces more sequences. ``weights`` has one entry per
    capacity. ``residual_norm`` minimizes the weighted norm of the residual after adding the chunk;
    ``dot_product`` minimizes the weighted dot product of the residual and the chunk's demand.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)
    score: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self) -> None:
        if self.score not in ("residual_norm", "dot_product"):
            raise ValueError(f"unknown score '{self.score}'")
        if min(self.capacities) < 1 or min(self.weights) < 0:
            raise ValueError("capacities must be positive, and weights not negative")

    @property
    def capacities(self) -> tuple[int, int, int]:
        """Per-sequence limits on tokens, documents and attention cost."""
        max_docs = self.tokens if self.documents is None else self.documents
        return (
            self.tokens,
            max_docs,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        """Maximum chunk length that fits an empty sequence; longer documents must be split."""
        return min(self.tokens, math.isqrt(self.capacities[2]))


def pack_chunks(
    chunks_df: DataFrame,
    rules: PackingRules = PackingRules(),
    key_cols: Sequence[str] = ("doc_id", "piece"),
    shard_pieces: int = 8192,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    Each chunk must have a ``length`` in tokens; a null, negative or oversized length raises an
    error. ``key_cols`` identify a chunk and are used for sharding and tie-breaking, so the result
    does not depend on partitioning. Null and duplicate keys are packed normally; hot keys are
    salted by row index to spread them across shards. All input columns are preserved, except that
    existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    ship_library(chunks_df.sparkSession)
    staged_df = materialize(chunks_df.drop("sequence_id", "offset"), "pieces")
    num_shards = max(math.ceil(staged_df.count() / shard_pieces), 1)
    sort_keys = [("length", "descending"), *((name, "ascending") for name in key_cols)]

    def pack_shard(shard_key: tuple, rows: pa.Table) -> pa.Table:
        table = pa.Table.from_struct_array(rows["row"]).sort_by(sort_keys)
        local_ids, offsets = pack_best_fit(
            table["length"].fill_null(-1).to_numpy(), rules
        )
        sequence_ids = pa.array(local_ids * num_shards + shard_key[0].as_py())
        return table.append_column("sequence_id", sequence_ids).append_column(
            "offset", [offsets]
        )

    schema = (
        StructType([*staged_df.schema]).add("sequence_id", "long").add("offset", "long")
    )
    sharded_df = _assign_shards(
        staged_df, key_cols, num_shards, hot_above=shard_pieces // 16 + 1
    )
    # Repartition explicitly, or Spark coalesces these small but costly partitions into a few tasks.
    num_partitions = min(
        num_shards, int(chunks_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        sharded_df.repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate ``packed_ids`` per ``sequence_id`` and list chunk offsets as ``boundaries``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "packed_ids")))
    token_ids = F.aggregate(
        sorted_chunks["packed_ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return packed_df.groupBy("sequence_id").agg(
        token_ids.alias("packed_ids"), sorted_chunks["offset"].alias("boundaries")
    )


def pack_best_fit(
    lengths: np.ndarray, rules: PackingRules
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in the given order and return their zero-based sequence ids and offsets."""
    if len(lengths) and not 0 <= lengths.min() <= lengths.max() <= rules.longest_piece:
        raise ValueError(
            f"every piece needs a length between 0 and {rules.longest_piece}"
        )
    capacities = np.array(rules.capacities, np.int64)
    weights = np.array(rules.weights) / capacities.astype(float) ** 2
    residuals = np.repeat(capacities[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    num_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length * length])
        candidates = np.flatnonzero(residuals[0, :num_sequences] >= length)
        remaining = residuals.take(candidates, axis=1) - demand[:, None]
        fits = (remaining >= 0).all(axis=0)
        if fits.any():
            if rules.score == "dot_product":
                scores = (weights * demand) @ remaining
            else:
                scores = weights @ remaining.astype(float) ** 2
            sequence_id = candidates[np.where(fits, scores, np.inf).argmin()]
        else:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        sequence_ids[i], offsets[i] = (
            sequence_id,
            rules.tokens - residuals[0, sequence_id],
        )
        residuals[:, sequence_id] -= demand
    return sequence_ids, offsets


def _assign_shards(
    staged_df: DataFrame, key_cols: Sequence[str], num_shards: int, hot_above: int
) -> DataFrame:
    """Return each materialized chunk as a ``row`` struct with its ``shard``, salting hot keys."""
    row_index = staged_df.metadataColumn("_metadata")["row_index"]
    keyed_df = staged_df.select(F.xxhash64(*key_cols), row_index, F.struct("*")).toDF(
        "key", "place", "row"
    )
    hot_keys_df = materialize(
        keyed_df.groupBy("key").count().where(F.col("count") > hot_above), "hot-keys"
    )
    salt = F.when(F.col("count").isNotNull(), F.col("place"))
    shard = F.pmod(F.xxhash64("key", salt), F.lit(num_shards))
    return keyed_df.join(hot_keys_df, "key", "left").select(shard.alias("shard"), "row")
