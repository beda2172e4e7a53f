"""Joins that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.operators.frames import union_by_name


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must be unique on ``keys``, using null-safe equality.

    No join hint is set: Spark broadcasts ``lookup_df`` if it is small and shuffles it otherwise.
    The null-safe condition matters for shuffle joins even when keys are never null. Adaptive query
    execution splits a skewed key only if both sides read directly from an exchange, and a plain
    ``=`` would reuse the partitioning of a side that was just aggregated by the same key.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def full_outer_join_as_structs(
    sides: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Full outer join two DataFrames that each have unique, non-null join keys.

    The result has the join keys and one struct per side containing its remaining columns. The
    struct is null if that side has no match, which distinguishes a missing row from null values.
    """
    left, right = (
        df.select(*keys, F.struct(*df.drop(*keys).columns).alias(name))
        for name, df in sides.items()
    )
    return left.join(right, list(keys), "full")


def join_as_of_day(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    date_col: str,
    changed_at_col: str,
    into: str,
) -> DataFrame:
    """As-of join each row to its key's latest version on or before its date, as struct ``into``.

    ``df`` should have at most a few rows per key and day. Versions are deduplicated to the latest
    per day, so the size of each key's window partition is bounded by the date range, and no row
    matches more than one version.
    """
    attributes = F.struct(*versions.drop(key, changed_at_col).columns)
    daily_versions = versions.groupBy(
        key, F.col(changed_at_col).cast("date").alias(date_col)
    ).agg(F.max_by(attributes, changed_at_col).alias(into))
    as_of_window = (
        Window.partitionBy(key)
        .orderBy(date_col, F.col("_is_row").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name([df.withColumn("_is_row", F.lit(True)), daily_versions])
        .withColumn(into, F.last(into, ignorenulls=True).over(as_of_window))
        .where("_is_row")
        .drop("_is_row")
    )
