"""Skew-tolerant exact text deduplication using only built-in DataFrame functions.

Duplicates are aggregated in three stages, each grouping by the full text as well as its digest:
within each input partition, then per digest and salt, then across salts. Only hot digests are
salted. All other texts are fully aggregated in the second stage, which avoids shuffling nearly all
of the corpus a second time.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.runtime.scratch import materialize


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(text, 256))


def find_exact_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalize: Callable[[Column], Column] = lower_ascii,
    digest: Callable[[Column], Column] = sha256,
    salts: int = 64,
    salted_digests: int = 4096,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and normalized text ``digest``.

    Among rows with equal text after ``normalize``, the one with the largest id is kept. Hash
    collisions never merge different texts. ``salts`` and ``salted_digests`` (which bounds the size
    of the only broadcast) control skew handling and do not affect the result.

    Null text is treated as empty. Duplicate rows are each counted and get identical results. A null
    id ranks lowest, so it is kept only if its group has no other id. Other columns are ignored.
    """
    content = normalize(F.coalesce(F.col(text_col), F.lit("")))
    texts = documents.select(F.col(id_col).alias("id"), content.alias("content"))
    texts = texts.withColumn("digest", digest(F.col("content")))
    doc_digests = materialize(texts.drop("content"), "digests")
    groups = _aggregate_by_content(
        texts, _find_hot_digests(doc_digests, salted_digests), salts
    )
    has_collision = F.count("*").over(Window.partitionBy("digest")) > 1
    groups = materialize(groups.withColumn("collides", has_collision), "copies")

    # Both join sides are materialized, so Spark can split the skewed partition of a hot digest.
    matched = doc_digests.join(groups.where(~F.col("collides")), "digest")
    colliding_groups = groups.where("collides")
    if not colliding_groups.isEmpty():
        matched = matched.unionByName(_resolve_hash_collisions(texts, colliding_groups))
    is_kept = F.col("id").eqNullSafe(F.col("keep_id"))
    return matched.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        "digest",
    )


def _find_hot_digests(doc_digests: DataFrame, limit: int) -> DataFrame:
    """Return duplicated digests found in over 1 / ``limit`` of rows (fewer than ``limit``)."""
    row_count = F.col("count")
    total_rows = doc_digests.count()
    hot_digests = (
        doc_digests.groupBy("digest")
        .count()
        .where((row_count > 1) & (row_count * limit > total_rows))
    )
    return hot_digests.select("digest", F.lit(True).alias("salted"))


def _aggregate_by_content(
    texts: DataFrame, hot_digests: DataFrame, salts: int
) -> DataFrame:
    """Return ``digest``, ``keep_id`` and ``group_size`` for each distinct text."""
    salt = F.when(F.col("salted"), F.pmod(F.xxhash64("id"), F.lit(salts)))
    # Spark's map-side partial aggregation provides the per-partition stage.
    salted_groups = (
        texts.join(F.broadcast(hot_digests), "digest", "left")
        .groupBy("digest", salt.alias("salt"), "content")
        .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    # Unsalted groups are already final: drop their text before the shuffle and pass them through.
    salted_content = F.when(F.col("salt").isNotNull(), F.col("content")).alias(
        "content"
    )
    merged_group = F.struct(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    aggregated = salted_groups.groupBy("digest", salted_content).agg(
        F.array(merged_group).alias("merged"),
        F.collect_list(F.struct("keep_id", "group_size")).alias("apart"),
    )
    final_groups = F.when(F.col("content").isNull(), F.col("apart")).otherwise(
        F.col("merged")
    )
    return aggregated.select("digest", F.inline(final_groups))


def _resolve_hash_collisions(
    texts: DataFrame, colliding_groups: DataFrame
) -> DataFrame:
    """Assign rows with colliding digests to duplicate groups by their full text."""
    colliding_rows = texts.join(colliding_groups, "digest", "semi")
    groups = colliding_rows.groupBy("content").agg(
        F.max("id").alias("keep_id"), F.count("*").alias("group_size")
    )
    matched = colliding_rows.join(materialize(groups, "collisions"), "content")
    return matched.drop("content").withColumn("collides", F.lit(True))
