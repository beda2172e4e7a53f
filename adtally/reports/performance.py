"""Reports on campaign delivery, audiences and conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.datasets.calendar import with_fiscal_columns
from adtally.datasets.facts import media_rows
from adtally.datasets.lines import aggregate_by_setup, with_line_setup
from adtally.functions.measures import (
    CONVERSION_MEASURES,
    ENGAGEMENT_MEASURES,
    MEDIA_MEASURES,
    safe_divide,
    sum_measures,
)
from adtally.operators.frames import union_by_name
from adtally.operators.joins import lookup
from adtally.runtime.scratch import materialize
from adtally.sources.tables import CONVERSIONS, DELIVERY_LOGS, ENGAGEMENT
from adtally.sources.warehouse import Warehouse, LocationsLike

# Rollup levels from coarsest to finest; the level at index n is grouped by the first n ids.
_LEVELS = ["network", "advertiser", "campaign", "line", "ad"]
_LEVEL_IDS = ("advertiser_id", "campaign_id", "line_id", "ad_id")


def campaign_scorecard(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Aggregate delivery, conversions and units by campaign and fiscal week, with media ratios.

    The ratios are clicks per impression, spend per thousand impressions, spend per conversion and
    revenue per spend. Lines without a campaign and days outside the calendar group under null keys.
    """
    warehouse = Warehouse(spark, where)
    week_keys = ("fiscal_year", "fiscal_week")
    delivery = with_fiscal_columns(
        union_by_name(warehouse.current(log) for log in DELIVERY_LOGS),
        warehouse,
        *week_keys,
    )
    weekly = aggregate_by_setup(
        delivery, warehouse, ["campaign_id"], week_keys, (*MEDIA_MEASURES, "units")
    )
    return weekly.withColumns(
        {
            "ctr": safe_divide("clicks", "impressions"),
            "cpm": 1000 * safe_divide("spend", "impressions"),
            "cpa": safe_divide("spend", "conversions"),
            "roas": safe_divide("revenue", "spend"),
        }
    )


def advertiser_rollup(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Roll up delivery by ad, line, campaign, advertiser and network, with share of parent spend.

    ``level`` distinguishes an id that is null in the data from one that was rolled up.
    """
    warehouse = Warehouse(spark, where)
    sums = sum_measures(*ENGAGEMENT_MEASURES)
    ad_totals = warehouse.current(ENGAGEMENT).groupBy("line_id", "ad_id").agg(*sums)
    rollup = materialize(
        with_line_setup(ad_totals, warehouse, "advertiser_id", "campaign_id")
        .rollup(*_LEVEL_IDS)
        .agg((len(_LEVEL_IDS) - F.bit_count(F.grouping_id())).alias("depth"), *sums),
        "rollup",
    )

    # Use a join rather than a window to avoid skew: one parent may hold a large share of groups.
    parent_ids = {
        f"parent_{name}": F.when(F.col("depth") > depth, F.col(name))
        for depth, name in enumerate(_LEVEL_IDS[:-1], start=1)
    }
    parents = (
        rollup.where(F.col("depth") < len(_LEVEL_IDS))
        .select(F.col("depth") + 1, *_LEVEL_IDS[:-1], "spend")
        .toDF("depth", *parent_ids, "parent_spend")
    )
    return lookup(
        rollup.withColumns(parent_ids), parents, ["depth", *parent_ids]
    ).select(
        F.lit(_LEVELS)[F.col("depth")].alias("level"),
        *_LEVEL_IDS,
        *ENGAGEMENT_MEASURES,
        safe_divide("spend", "parent_spend").alias("parent_share"),
    )


def audience_mix(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Split each campaign's impressions and conversions by age band and gender.

    A ``conversion_index`` above 1 marks a segment that converts better than the campaign's average.
    """
    warehouse = Warehouse(spark, where)
    media = media_rows(warehouse)
    segments = aggregate_by_setup(
        media,
        warehouse,
        ["campaign_id"],
        ("age_band", "gender"),
        ("impressions", "conversions"),
    )
    campaign_window = Window.partitionBy("campaign_id")
    return segments.withColumns(
        {
            "impression_share": safe_divide(
                "impressions", F.sum("impressions").over(campaign_window)
            ),
            "conversion_share": safe_divide(
                "conversions", F.sum("conversions").over(campaign_window)
            ),
        }
    ).withColumn(
        "conversion_index", safe_divide("conversion_share", "impression_share")
    )


def conversion_lag_curve(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Compute the distribution of days from exposure to purchase, per advertiser and attribution.

    Purchases whose exposure date is unparseable or later than the purchase have a null lag and are
    excluded from the cumulative share.
    """
    warehouse = Warehouse(spark, where)
    lag = F.datediff("report_date", "exposure_date")
    purchases = warehouse.current(CONVERSIONS).withColumn(
        "lag_days", F.when(lag >= 0, lag)
    )
    lag_totals = aggregate_by_setup(
        purchases,
        warehouse,
        ["advertiser_id"],
        ("attribution", "lag_days"),
        CONVERSION_MEASURES,
    )
    curve_window = Window.partitionBy("advertiser_id", "attribution")
    conversions_with_lag = F.sum(
        F.when(F.col("lag_days").isNotNull(), F.col("conversions"))
    )
    running_total = conversions_with_lag.over(
        curve_window.orderBy(F.col("lag_days").asc_nulls_first())
    )
    return lag_totals.withColumn(
        "cumulative_share",
        safe_divide(running_total, conversions_with_lag.over(curve_window)),
    )
