"""Group near-duplicate texts by their SimHash fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from adtally.llm.anchors import find_similar_pairs
from adtally.llm.components import connected_components
from adtally.llm.workers import with_computed_columns
from adtally.runtime.scratch import materialize, temporary_folder

_SEED = 42
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def find_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the component's smallest id).

    Fingerprints within Hamming distance ``max_distance`` are connected. Fingerprints are
    deduplicated before the search, so a group of copies costs the same as a single text.

    Null and blank texts have fingerprint 0 and are matched normally. Duplicate input rows produce
    duplicate output rows. Null ids are ignored when labeling components, so a component with only
    null ids has a null ``component_id``. Other columns are ignored.
    """
    texts_df = docs_df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fingerprints_df = materialize(
        with_fingerprints(texts_df, shingle_words).drop("text"), "fingerprints"
    )
    with temporary_folder(docs_df.sparkSession, "near-duplicates") as scratch_dir:
        distinct_df = fingerprints_df.groupBy("fingerprint").agg(
            F.min("id").alias("id")
        )
        distinct_df = materialize(distinct_df, "distinct", scratch_dir)
        roots_df = connected_components(
            find_similar_pairs(distinct_df, max_distance), scratch_dir
        )
        nodes_df = distinct_df.join(
            roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        nodes_df = nodes_df.withColumn("root", F.coalesce("root", "fingerprint"))
        nodes_df = materialize(nodes_df, "rooted", scratch_dir)
        labels_df = nodes_df.groupBy("root").agg(F.min("id").alias("component_id"))
        # Materialize join inputs so Spark can handle skew from a hot component or fingerprint.
        components_df = nodes_df.join(
            materialize(labels_df, "names", scratch_dir), "root"
        )
        components_df = materialize(
            components_df.select("fingerprint", "component_id"), "components"
        )
    return fingerprints_df.join(components_df, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )


def with_fingerprints(
    docs_df: DataFrame, shingle_words: int = 3, text_col: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column holding the text's 64-bit SimHash as a long.

    A bit is set if it is set in the XXH64 hashes of more than half the shingles, counting
    duplicates. Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_computed_columns(docs_df, text_col, fingerprint_fn, "fingerprint long")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> dict:
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    bits = [
        _compute_majority_bits(text.lower().split(), shingle_words)
        for text in encoded_texts
    ]
    return {"fingerprint": np.packbits(bits).view(np.int64)}


def _compute_majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shifted_words = (
        islice(words, i, None) for i in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return 2 * bit_counts > num_shingles
