"""Repartition rows before aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Far exceeds the number of shuffle partitions, while adding only two bytes per shuffled row.
_SALT_BUCKETS = 1 << 16


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Co-locate rows with the same key, allowing hot keys to be split across partitions.

    Use between deduplication and aggregation on a high-cardinality key. Deduplication leaves rows
    partitioned by record, so each task would otherwise hold an aggregation buffer for nearly every
    row, in addition to the rows it sorts.

    The shuffle uses a hash of the keys. If it used the keys directly, the aggregation would depend
    on that partitioning, and adaptive query execution could not split skewed partitions.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_SALT_BUCKETS))
    return df.withColumn("_slot", bucket).hint("rebalance", "_slot").drop("_slot")
