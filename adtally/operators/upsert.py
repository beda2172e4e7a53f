"""Storage-independent upsert logic for DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.joins import lookup


def upsert_rows(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch plus target rows whose key is not in it. Key matching is null-safe."""
    return lookup(target_df, batch_df.select(*keys), keys, "left_anti").unionByName(
        batch_df
    )


def may_share_keys(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> bool:
    """Return whether any target row is within the batch's min/max range on every key column.

    If none is, the batch is insert-only. The check does not shuffle input rows. Values are wrapped
    in structs so that nulls are comparable too.
    """
    key_structs = {key: F.struct(key) for key in keys}
    bounds_df = batch_df.agg(
        *(F.min(value).alias(f"_low_{key}") for key, value in key_structs.items()),
        *(F.max(value).alias(f"_high_{key}") for key, value in key_structs.items()),
    )
    in_range = [
        key_structs[key].between(F.col(f"_low_{key}"), F.col(f"_high_{key}"))
        for key in keys
    ]
    return not target_df.join(F.broadcast(bounds_df), in_range, "left_semi").isEmpty()
