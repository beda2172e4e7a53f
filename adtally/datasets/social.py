"""Social channel datasets, built from two feeds with different column names, units and date types."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.datasets.calendar import with_fiscal_columns
from adtally.functions.dates import parse_date
from adtally.functions.measures import sum_measures
from adtally.functions.text import clean_label
from adtally.operators.frames import union_with_label
from adtally.sources.tables import SOCIAL_ENTERPRISE, SOCIAL_NETWORK, SOCIAL_SUMMARY
from adtally.sources.warehouse import Warehouse

_MICRO = Decimal("0.000001")


def read_network_feed(warehouse: Warehouse) -> DataFrame:
    """Read and deduplicate the feed of campaigns that the media network runs for advertisers."""
    return warehouse.read(SOCIAL_NETWORK).distinct()


def read_social_feeds(warehouse: Warehouse) -> DataFrame:
    """Union both feeds in the network feed's schema, adding ``origin`` and normalizing objectives.

    Each feed is deduplicated separately on its raw rows, before any cleaning.
    """
    enterprise_df = (
        warehouse.read(SOCIAL_ENTERPRISE)
        .distinct()
        .select(
            "campaign_id",
            parse_date(F.col("activity_date")).alias("report_date"),
            F.col("campaign_title").alias("campaign_name"),
            "objective",
            "placement",
            F.col("paid_impressions").alias("impressions"),
            F.col("paid_clicks").alias("clicks"),
            _from_micros("spend_micros").alias("spend"),
            _from_micros("revenue_micros").alias("revenue"),
            "loaded_at",
        )
    )
    feeds_df = union_with_label(
        "origin", {"network": read_network_feed(warehouse), "enterprise": enterprise_df}
    )
    return feeds_df.withColumn("objective", clean_label("objective"))


def social_summary(warehouse: Warehouse) -> DataFrame:
    """Aggregate campaign counts and totals by origin, fiscal week and objective.

    Rows with no matching calendar date are kept, with null fiscal columns.
    """
    fiscal_columns = ("fiscal_year", "fiscal_quarter", "fiscal_month", "fiscal_week")
    return (
        with_fiscal_columns(read_social_feeds(warehouse), warehouse, *fiscal_columns)
        .groupBy(*SOCIAL_SUMMARY.keys)
        .agg(
            F.count_distinct("campaign_id").alias("campaigns"),
            *sum_measures("impressions", "clicks", "spend", "revenue"),
        )
    )


def _from_micros(column: str) -> Column:
    return F.col(column).cast("decimal(19,0)") * F.lit(_MICRO)
