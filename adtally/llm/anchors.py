"""Find all pairs of 64-bit fingerprints within a small Hamming distance using anchor points.

Based on Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances". The anchors form
a covering code: one codeword of the perfect Golay code for each of the fingerprint's two lowest
23-bit blocks, 2^24 anchors in total. Every block is within the covering radius (3) of exactly one
codeword, so each fingerprint has a unique nearest anchor. The *index* side of the join
(``resident``) assigns each fingerprint to that anchor. The *probe* side (``visitor``) replicates it
to every anchor within the covering radius plus the threshold, with the threshold shared between the
blocks. By the triangle inequality these include the nearest anchor of each of its neighbours, so it
is enough to compare the two sides within each anchor. At a threshold of 2, a fingerprint probes 61
anchors on average.

With 30 billion fingerprints, each anchor has 1,800 index rows and 110,000 probe rows, too many for
an all-pairs comparison. Each anchor is therefore split into one *bucket* per value of the 18 spare
(high-order) bits. Index rows are replicated to the buckets within one bit of their own, and probe
rows to those within the remaining distance budget minus that bit. Neighbours always share a bucket,
and at that corpus size a bucket averages less than one index row. The query plan is independent of
input size: 98 rows per fingerprint and a single join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import RaggedArray, segment_ids
from adtally.llm.workers import ship_library

# The binary Golay code: its length, check bits, covering radius and generator polynomial.
_BLOCK_BITS = 23
_CHECK_BITS = 11
_COVERING_RADIUS = 3
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101

_SPARE_BITS = 64 - 2 * _BLOCK_BITS
_FINGERPRINT_BATCH_SIZE = 4096
MAX_DISTANCE = 3


def find_similar_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each pair of distinct ``fingerprint`` values within ``max_distance`` bits once.

    The smaller value is returned as ``resident`` and the larger as ``visitor``. The input is
    scanned twice, so it should be materialized.
    """
    indexed = F.col("resident")
    probe = F.col("visitor")
    diff_bits = indexed.bitwiseXOR(probe)
    # A pair can share several buckets. To deduplicate, keep only the bucket reached by flipping the
    # indexed fingerprint's lowest differing spare bit.
    spare_diff = _extract_spare_bits(diff_bits)
    canonical_bucket = _extract_spare_bits(indexed).bitwiseXOR(
        spare_diff.bitwiseAND(-spare_diff)
    )
    return (
        generate_candidate_pairs(fingerprints, max_distance)
        .where((indexed < probe) & (F.bit_count(diff_bits) <= max_distance))
        .where(F.col("place") % (1 << _SPARE_BITS) == canonical_bucket)
        .select(indexed, probe)
    )


def generate_candidate_pairs(fingerprints: DataFrame, threshold: int) -> DataFrame:
    """Return candidate pairs (``resident``, ``visitor``) with their join key, ``place``.

    The join key combines the anchor and the bucket.
    """
    if not 0 <= threshold <= MAX_DISTANCE:
        raise ValueError(f"the bit distance must be between 0 and {MAX_DISTANCE}")

    def explode_to_buckets(
        assignments: DataFrame, radius: Column, output_col: str
    ) -> DataFrame:
        bucket = _extract_spare_bits(F.col("fingerprint")).bitwiseXOR(F.col("flip"))
        join_key = F.shiftleft("anchor", _SPARE_BITS) + bucket
        exploded = assignments.withColumn(
            "flip", F.explode(_build_spare_bit_masks(threshold)[radius.cast("int")])
        )
        return exploded.select(
            join_key.alias("place"), F.col("fingerprint").alias(output_col)
        )

    index_rows = explode_to_buckets(
        _assign_anchors(fingerprints, 0), F.lit(min(threshold, 1)), "resident"
    )
    probe_radius = F.greatest(F.col("slack") - 1, F.lit(0))
    probe_rows = explode_to_buckets(
        _assign_anchors(fingerprints, threshold), probe_radius, "visitor"
    )
    # Force a sort-merge join: the planner cannot estimate the fan-out and might broadcast a side.
    return probe_rows.join(index_rows.hint("merge"), "place")


def find_nearby_anchors(fingerprints: np.ndarray, threshold: int) -> pa.RecordBatch:
    """Return a row per fingerprint and probed anchor, with the unused threshold as ``slack``."""
    anchors = np.zeros(len(fingerprints), np.int64)
    slack = np.full(len(fingerprints), threshold)
    for shift in (0, _BLOCK_BITS):
        blocks = (fingerprints >> shift) & ((1 << _BLOCK_BITS) - 1)
        masks = _build_correction_table(threshold).take(
            (slack << _CHECK_BITS) | _compute_syndromes(blocks)
        )
        row_indices = segment_ids(masks.lengths)
        message_bits = (blocks[row_indices] ^ masks.values) >> _CHECK_BITS
        excess_distance = (
            np.maximum(np.bitwise_count(masks.values), _COVERING_RADIUS)
            - _COVERING_RADIUS
        )
        anchors = (anchors[row_indices] << (_BLOCK_BITS - _CHECK_BITS)) | message_bits
        fingerprints = fingerprints[row_indices]
        slack = slack[row_indices] - excess_distance
    return pa.record_batch(
        [fingerprints, anchors, slack], ["fingerprint", "anchor", "slack"]
    )


def _assign_anchors(fingerprints: DataFrame, threshold: int) -> DataFrame:
    ship_library(fingerprints.sparkSession)
    return fingerprints.select("fingerprint").mapInArrow(
        partial(_replicate_to_anchors, threshold=threshold),
        "fingerprint long, anchor long, slack long",
    )


def _replicate_to_anchors(
    batches: Iterator[pa.RecordBatch], threshold: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch.column(0).to_numpy()
        for start in range(0, len(fingerprints), _FINGERPRINT_BATCH_SIZE):
            yield find_nearby_anchors(
                fingerprints[start : start + _FINGERPRINT_BATCH_SIZE], threshold
            )


def _extract_spare_bits(fingerprint: Column) -> Column:
    return F.shiftrightunsigned(fingerprint, 2 * _BLOCK_BITS)


def _build_spare_bit_masks(threshold: int) -> Column:
    """Return, for each radius up to the threshold, all masks flipping at most that many spare bits."""
    mask_lists = (
        ", ".join(map(str, _generate_bit_masks(_SPARE_BITS, radius)))
        for radius in range(threshold + 1)
    )
    return F.array(*[F.expr(f"array({masks})") for masks in mask_lists])


@cache
def _build_correction_table(threshold: int) -> RaggedArray:
    """Build a lookup table of error patterns, indexed by slack and syndrome.

    Each entry lists the XOR masks that reach a codeword within the covering radius plus that slack.
    """
    values, lengths = [], []
    for slack in range(threshold + 1):
        masks = _generate_bit_masks(_BLOCK_BITS, _COVERING_RADIUS + slack)
        syndromes = _compute_syndromes(masks)
        values.append(masks[np.argsort(syndromes, kind="stable")])
        lengths.append(np.bincount(syndromes, minlength=1 << _CHECK_BITS))
    return RaggedArray(np.concatenate(values), np.concatenate(lengths))


def _generate_bit_masks(width: int, max_weight: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``max_weight`` bits set."""
    bits = [1 << bit for bit in range(width)]
    return np.array(
        [
            sum(subset)
            for weight in range(max_weight + 1)
            for subset in combinations(bits, weight)
        ]
    )


def _compute_syndromes(blocks: np.ndarray) -> np.ndarray:
    """Return each block's remainder modulo the generator polynomial, which is 0 for codewords."""
    for bit in reversed(range(_CHECK_BITS, _BLOCK_BITS)):
        blocks = blocks ^ ((blocks >> bit) & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return blocks
