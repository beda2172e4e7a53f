"""Exact distinct counts of IDs using bitmaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A bigint has 2^6 bits, so one bitmap word covers 64 consecutive IDs.
_WORD_BITS = 6


def count_distinct_ids(
    df: DataFrame, keys: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Count the distinct non-null values of the integer column ``id_col`` per key.

    Each ID sets one bit in a 64-bit bitmap word, and only the words are shuffled. For sequentially
    assigned IDs, this shuffles up to 64 times less data than ``count_distinct``, which shuffles
    every ID. For sparse IDs, the cost is about the same.
    """
    bit_position = F.pmod(id_col, F.lit(1 << _WORD_BITS)).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)
    return (
        df.groupBy(*keys, F.shiftright(id_col, _WORD_BITS))
        .agg(F.coalesce(F.bit_count(F.bit_or(bit_mask)), F.lit(0)).alias(output_col))
        .groupBy(*keys)
        .agg(F.sum(output_col).alias(output_col))
    )
