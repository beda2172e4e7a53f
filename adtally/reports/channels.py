"""The channels side by side and year over year, on the fiscal calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.datasets.calendar import with_fiscal_columns
from adtally.datasets.facts import media_rows
from adtally.datasets.lines import aggregate_by_setup
from adtally.datasets.social import read_network_feed, read_social_feeds
from adtally.functions.measures import safe_divide, sum_measures
from adtally.operators.frames import union_with_label
from adtally.sources.warehouse import Warehouse, LocationsLike

_CHANNEL_MEASURES = ("impressions", "spend", "revenue")


def channel_totals(warehouse: Warehouse, period_keys: Sequence[str]) -> DataFrame:
    """Sum impressions, spend and revenue by ``channel``, advertiser and fiscal ``period_keys``."""
    display = with_fiscal_columns(media_rows(warehouse), warehouse, *period_keys)
    social = with_fiscal_columns(read_network_feed(warehouse), warehouse, *period_keys)
    advertiser_keys = ["advertiser_id"]
    channels = {
        "display": aggregate_by_setup(
            display, warehouse, advertiser_keys, period_keys, _CHANNEL_MEASURES
        ),
        "social": social.groupBy(*advertiser_keys, *period_keys).agg(
            *sum_measures(*_CHANNEL_MEASURES)
        ),
    }
    return union_with_label("channel", channels)


def cross_channel_fiscal_summary(
    spark: SparkSession, where: LocationsLike
) -> DataFrame:
    """Summarize each advertiser's display and social measures per fiscal month.

    ``spend_share`` is the channel's share of the advertiser's spend on both channels that month.
    """
    month_keys = ("fiscal_year", "fiscal_month")
    total_spend = F.sum("spend").over(Window.partitionBy("advertiser_id", *month_keys))
    return channel_totals(Warehouse(spark, where), month_keys).select(
        "advertiser_id",
        *month_keys,
        "channel",
        *_CHANNEL_MEASURES,
        safe_divide("spend", total_spend).alias("spend_share"),
    )


def social_year_over_year(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Compare each social feed's weekly spend with the same fiscal week of the prior year.

    ``prior_spend`` is null if that week has no rows or, like week 53, did not exist.
    """
    warehouse = Warehouse(spark, where)
    week_keys = ("fiscal_year", "fiscal_week")
    ytd_window = Window.partitionBy("origin", "fiscal_year").orderBy("fiscal_week")
    same_week_window = Window.partitionBy("origin", "fiscal_week")
    prior_year_window = same_week_window.orderBy("fiscal_year").rangeBetween(-1, -1)
    return (
        with_fiscal_columns(
            read_social_feeds(warehouse), warehouse, *week_keys, how="inner"
        )
        .groupBy("origin", *week_keys)
        .agg(*sum_measures("spend"))
        .withColumn("year_to_date_spend", F.sum("spend").over(ytd_window))
        .withColumn("prior_spend", F.sum("spend").over(prior_year_window))
        .withColumn("growth_ratio", safe_divide("spend", "prior_spend"))
    )
