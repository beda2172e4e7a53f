"""Source data profiles: freshness, measure quality, late arrivals and restatements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.datasets.facts import LINE_DAY_KEYS
from adtally.datasets.lines import with_line_setup
from adtally.functions.measures import (
    CONVERSION_MEASURES,
    ENGAGEMENT_MEASURES,
    MONEY_TYPE,
    subtract_money,
    sum_money,
    safe_divide,
    total,
)
from adtally.operators.counting import count_distinct_ids
from adtally.operators.frames import union_with_label
from adtally.operators.revisions import RECORD_KEY
from adtally.sources.tables import CONVERSIONS, DELIVERY_LOGS, ENGAGEMENT, PRODUCTS
from adtally.sources.warehouse import Warehouse, LocationsLike

_NUMERIC_MEASURES = {
    ENGAGEMENT: ENGAGEMENT_MEASURES,
    CONVERSIONS: CONVERSION_MEASURES,
    PRODUCTS: ("units",),
}


def source_freshness(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Report each source's freshness and flag the sources that limit the common end date.

    An empty source still gets a row; it is flagged as ``holds_back`` and makes ``common_end`` null.
    """
    warehouse = Warehouse(spark, where)
    ranges_by_source = {
        log.name: _summarize_date_range(warehouse.read(log)) for log in DELIVERY_LOGS
    }
    date_ranges_df = union_with_label("source", ranges_by_source)
    all_delivered = F.count("last_date") == len(DELIVERY_LOGS)
    summary_df = date_ranges_df.agg(
        F.collect_list(F.struct("*")).alias("sources"),
        F.max("last_date").alias("furthest"),
        F.when(all_delivered, F.min("last_date")).alias("reached_by_all"),
    )
    return summary_df.select(F.inline("sources"), "furthest", "reached_by_all").select(
        *date_ranges_df.columns,
        F.datediff("furthest", "last_date").alias("days_behind"),
        F.date_add("reached_by_all", 1).alias("common_end"),
        F.col("last_date").eqNullSafe(F.col("reached_by_all")).alias("holds_back"),
    )


def source_measure_profile(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Compute daily null, zero and negative counts and min/max values for each source measure.

    Rows are profiled as delivered, without deduplication, to expose bad data before it is loaded.
    """
    warehouse = Warehouse(spark, where)
    profiles_by_source = {
        log.name: _daily_profile(warehouse.read(log), measures)
        for log, measures in _NUMERIC_MEASURES.items()
    }
    profile_df = union_with_label("source", profiles_by_source)
    leading_cols = ("source", "report_date", "measure", "row_count", "records")
    return profile_df.select(*leading_cols, *profile_df.drop(*leading_cols).columns)


def late_arrival_profile(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Count records by arrival delay in days, for both first arrival and final revision.

    The cumulative share shows the lookback needed to capture a given fraction of the records.
    """
    warehouse = Warehouse(spark, where)

    def compute_delays(df: DataFrame) -> DataFrame:
        delay = F.datediff(F.col("loaded_at").cast("date"), "report_date")
        delays_df = df.groupBy(*RECORD_KEY).agg(
            F.min(delay).alias("first"), F.max_by(delay, "revision").alias("final")
        )
        return delays_df.unpivot([], ["first", "final"], "milestone", "delay_days")

    window_spec = Window.partitionBy("source", "milestone")
    cumulative_share = safe_divide(
        F.sum("records").over(window_spec.orderBy("delay_days")),
        F.sum("records").over(window_spec),
    )
    return (
        union_with_label(
            "source",
            {log.name: compute_delays(warehouse.read(log)) for log in DELIVERY_LOGS},
        )
        .groupBy("source", "milestone", "delay_days")
        .agg(F.count("*").alias("records"))
        .withColumn("cumulative_share", cumulative_share)
    )


def restatement_impact(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Compare each campaign's current daily spend with the originally reported spend.

    Records are attributed to the line in their latest revision. Only days with a restated record
    are returned.
    """
    warehouse = Warehouse(spark, where)
    agg_exprs = [
        total("records").alias("records"),
        total("restated").alias("restated"),
        sum_money("first_spend").alias("first_spend"),
        sum_money("current_spend").alias("current_spend"),
    ]
    records_df = (
        warehouse.read(ENGAGEMENT)
        .groupBy(*RECORD_KEY)
        .agg(
            F.max_by("line_id", "revision").alias("line_id"),
            F.lit(1).alias("records"),
            (F.min("revision") < F.max("revision")).cast("int").alias("restated"),
            F.min_by("spend", "revision").alias("first_spend"),
            F.max_by("spend", "revision").alias("current_spend"),
        )
    )
    return (
        with_line_setup(
            records_df.groupBy(*LINE_DAY_KEYS).agg(*agg_exprs), warehouse, "campaign_id"
        )
        .groupBy("campaign_id", "report_date")
        .agg(*agg_exprs)
        .where(F.col("restated") > 0)
        .withColumn("spend_change", subtract_money("current_spend", "first_spend"))
    )


def _summarize_date_range(df: DataFrame) -> DataFrame:
    daily_df = df.groupBy("report_date").agg(
        F.count("*").alias("rows"), F.max("loaded_at").alias("loaded_at")
    )
    return daily_df.agg(
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.coalesce(F.max_by("rows", "report_date"), F.lit(0)).alias("last_day_rows"),
    )


def _daily_profile(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    profile_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            F.count_if(F.col(name) == 0).alias("zero_count"),
            F.count_if(F.col(name) < 0).alias("negative_count"),
            F.min(name).cast(MONEY_TYPE).alias("min_value"),
            F.max(name).cast(MONEY_TYPE).alias("max_value"),
        )
        for name in measures
    ]
    daily_df = df.groupBy("report_date").agg(
        F.array(*profile_structs).alias("profiles")
    )
    counts_df = count_distinct_ids(df, ["report_date"], "record_id", "records")
    return daily_df.join(counts_df, "report_date").select(
        "report_date", "records", F.inline("profiles")
    )
