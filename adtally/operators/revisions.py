"""Deduplicate records, keeping the latest version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD_KEY = ("record_id", "report_date")


def get_latest_rows(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the row with the highest ``version_col`` per key. Ties must be exact duplicates.

    Spark runs ``row_number() = 1`` as a partial window group limit: each task keeps only its top
    row per key before the shuffle, so a key with many duplicates or versions cannot overload one
    task. This handles skew as well as ``max_by`` and is much faster with string columns.
    Filters on the keys are pushed down to the scan, and unused columns are pruned. List the most
    selective key first: sorting is fast when that key alone distinguishes rows.
    """
    newest_first = Window.partitionBy(*keys).orderBy(F.desc(version_col))
    return (
        df.withColumn("_nth", F.row_number().over(newest_first))
        .where("_nth = 1")
        .drop("_nth")
    )


def current_rows(deliveries: DataFrame) -> DataFrame:
    """Deduplicate a delivery log, keeping the latest revision of each record."""
    return get_latest_rows(deliveries, RECORD_KEY, "revision")
