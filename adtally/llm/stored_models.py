"""Kneser-Ney models of any size, estimated in Spark, stored as tables and queried with joins.

The estimates match :meth:`CharacterModel.from_counts`. Each n-gram is encoded as the bytes of its
code points. Tables have one row per n-gram, with a map from each language in which it was observed
to its parameter value.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.kneser_ney import ALPHABET_SIZE, CharacterModel
from adtally.runtime.scratch import materialize, temporary_folder

_BYTES_PER_CHAR = 4


@dataclass(frozen=True)
class StoredModels:
    """Discounted probability (share) and backoff tables for all languages, from unigrams up."""

    languages: list[str]
    levels: tuple[tuple[DataFrame, DataFrame], ...]

    @classmethod
    def from_counts(cls, counts_df: DataFrame, order: int) -> StoredModels:
        """Estimate models from distinct (``lang``, ``gram``) rows with a positive ``count``."""
        languages = sorted(
            row["lang"] for row in counts_df.select("lang").distinct().collect()
        )
        levels = []
        with temporary_folder(counts_df.sparkSession, "ngram-levels") as scratch_dir:
            for length in range(order, 0, -1):
                levels.append(_store_level(counts_df, length, scratch_dir))
                if length > 1:
                    continuation_counts_df = counts_df.groupBy(
                        "lang", _slice_ngram(1, length).alias("gram")
                    ).count()
                    counts_df = materialize(
                        continuation_counts_df, f"endings-{length}", scratch_dir
                    )
        return cls(languages, tuple(reversed(levels)))

    def bits(self, ngrams_df: DataFrame) -> DataFrame:
        """Return each ``gram`` with its last character's per-language surprisal as ``bits``."""

        def compute_surprisal(language: Column) -> Column:
            probability = F.lit(1 / ALPHABET_SIZE)
            for level in range(len(self.levels)):
                share, backoff = _get_share_and_backoff(level, language)
                probability = share + backoff * probability
            return -F.log2(probability)

        bits = F.transform(self._names(), compute_surprisal)
        return self._joined(ngrams_df).select("gram", bits.alias("bits"))

    def excerpts(self, ngrams_df: DataFrame) -> dict[str, CharacterModel]:
        """Build in-memory models that match the stored models on the given distinct n-grams."""
        order = len(self.levels)

        def get_params(language: Column) -> Column:
            return F.array(
                *(
                    param
                    for level in range(order)
                    for param in _get_share_and_backoff(level, language)
                )
            )

        flat_params = F.flatten(F.transform(self._names(), get_params)).alias("figures")
        params_table = self._joined(ngrams_df).select("gram", flat_params).toArrow()
        code_points = to_code_points(params_table["gram"], order)
        values = params_table["figures"].combine_chunks().flatten().to_numpy()
        values = values.reshape(len(params_table), len(self.languages), order, 2)
        return {
            language: CharacterModel.excerpt(
                code_points, values[:, i, :, 0], values[:, i, :, 1]
            )
            for i, language in enumerate(self.languages)
        }

    def _names(self) -> Column:
        return F.lit(self.languages).cast("array<string>")

    def _joined(self, ngrams_df: DataFrame) -> DataFrame:
        """Join each n-gram to its suffix's share map and context backoff map at every level."""
        order = len(self.levels)
        for level, (shares_df, backoffs_df) in enumerate(self.levels):
            for lookup_df, prefix, end in (
                (shares_df, "share", order),
                (backoffs_df, "passed", order - 1),
            ):
                keyed_df = ngrams_df.withColumn(
                    "key", _slice_ngram(order - 1 - level, end)
                )
                ngrams_df = keyed_df.join(
                    lookup_df.toDF("key", f"{prefix}_{level}"), "key", "left"
                )
        return ngrams_df


def to_code_points(ngrams: pa.ChunkedArray, order: int) -> np.ndarray:
    """Decode each binary n-gram into a row of code points."""
    return np.frombuffer(b"".join(ngrams.to_numpy()), np.uint32).reshape(-1, order)


def to_binary_array(ngrams: np.ndarray) -> pa.Array:
    """Encode each row of code points as a binary value."""
    binary_type = pa.binary(_BYTES_PER_CHAR * ngrams.shape[1])
    return pa.Array.from_buffers(
        binary_type, len(ngrams), [None, pa.py_buffer(ngrams)]
    ).cast(pa.binary())


def _store_level(
    counts_df: DataFrame, length: int, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    n1, n2 = (F.count_if(F.col("count") == frequency) + 1 for frequency in (1, 2))
    discounts_df = counts_df.groupBy("lang").agg((n1 / (n1 + 2 * n2)).alias("discount"))
    counts_df = counts_df.withColumn("context", _slice_ngram(0, length - 1))
    totals_df = counts_df.groupBy("lang", "context").agg(
        F.sum("count").alias("total"), F.count("*").alias("followers")
    )
    contexts_df = materialize(
        totals_df.join(F.broadcast(discounts_df), "lang"),
        f"totals-{length}",
        scratch_dir,
    )

    def materialize_lookup(df: DataFrame, key_col: str, mass: Column) -> DataFrame:
        entry = F.struct("lang", (mass / F.col("total")).cast("float"))
        lookup_df = df.groupBy(key_col).agg(
            F.map_from_entries(F.collect_list(entry)).alias("figures")
        )
        return materialize(lookup_df, f"language-{key_col}s")

    discount = F.col("discount")
    return (
        materialize_lookup(
            counts_df.join(contexts_df, ["lang", "context"]),
            "gram",
            F.col("count") - discount,
        ),
        materialize_lookup(contexts_df, "context", discount * F.col("followers")),
    )


def _get_share_and_backoff(level: int, language: Column) -> tuple[Column, Column]:
    """Return the share (0 for an unseen n-gram) and backoff weight (1 for an unseen context)."""
    return (
        F.coalesce(
            F.try_element_at(f"share_{level}", language), F.lit(0).cast("float")
        ),
        F.coalesce(
            F.try_element_at(f"passed_{level}", language), F.lit(1).cast("float")
        ),
    )


def _slice_ngram(start: int, end: int) -> Column:
    """Return characters ``start:end`` of the ``gram`` column."""
    return F.substring(
        "gram", start * _BYTES_PER_CHAR + 1, (end - start) * _BYTES_PER_CHAR
    )
