"""Fiscal calendar lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.sources.tables import FISCAL_CALENDAR
from adtally.sources.warehouse import Warehouse


def with_fiscal_columns(
    df: DataFrame, warehouse: Warehouse, *columns: str, how: str = "left"
) -> DataFrame:
    """Join fiscal columns on ``report_date``. Unmatched rows get nulls; ``inner`` drops them.

    The calendar is broadcast because it has one row per day, regardless of data volume.
    """
    join_key = F.col("calendar_date").alias("report_date")
    calendar_df = warehouse.read(FISCAL_CALENDAR).select(join_key, *columns)
    return df.join(F.broadcast(calendar_df), "report_date", how)
