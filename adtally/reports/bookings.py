"""Reports on line booking history and delivery against bookings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.datasets.facts import LINE_DAY_KEYS
from adtally.datasets.lines import line_setups, with_line_setup
from adtally.functions.measures import sum_money, safe_divide, sum_measures
from adtally.functions.text import clean_label, normalize_label
from adtally.operators.ancestry import find_roots
from adtally.operators.grouping import repartition_by_keys
from adtally.operators.joins import join_as_of_day, lookup
from adtally.operators.periods import build_validity_periods
from adtally.sources.tables import BOOKINGS, ENGAGEMENT
from adtally.sources.warehouse import Warehouse, LocationsLike


def line_setup_versions(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Build SCD Type 2 validity periods for each line's campaign, status and budget.

    A version that changes none of the three extends the period; reverting to earlier values starts
    a new one. A line's periods have no overlaps or gaps.
    """
    tracked_columns = "campaign_id", normalize_label("status").alias("status"), "budget"
    versions = (
        Warehouse(spark, where)
        .typed(BOOKINGS)
        .select("line_id", "updated_at", *tracked_columns)
    )
    return build_validity_periods(versions, "line_id", "updated_at")


def line_renewal_chains(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Trace each line's renewal chain back to the original booking.

    ``family_size`` counts the lines with the same root. A line whose chain contains a cycle is
    flagged as ``looped`` and has no root.
    """
    setups = line_setups(Warehouse(spark, where), "renews_line_id")
    lines = find_roots(setups, "line_id", "renews_line_id")
    counts_by_root = (
        lines.dropna(subset="root")
        .groupBy("root")
        .agg(F.count("*").alias("family_size"))
    )
    return lookup(lines, counts_by_root, ["root"]).select(
        "line_id",
        F.col("root").alias("root_line_id"),
        "depth",
        "family_size",
        F.col("root").isNull().alias("looped"),
    )


def spend_by_status_in_force(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Attribute each day's delivery to the line's campaign and status as of that day.

    This exposes spend on paused or ended lines. Delivery before any booking is ``no_setup``.
    """
    warehouse = Warehouse(spark, where)
    engagement = repartition_by_keys(warehouse.current(ENGAGEMENT), LINE_DAY_KEYS)
    daily = engagement.groupBy(*LINE_DAY_KEYS).agg(
        *sum_measures("impressions", "spend")
    )
    versions = warehouse.read(BOOKINGS).select(
        "line_id", "updated_at", "campaign_id", clean_label("status").alias("status")
    )
    status = F.coalesce("booking.status", F.lit("no_setup"))
    return (
        join_as_of_day(
            daily, versions, "line_id", "report_date", "updated_at", into="booking"
        )
        .groupBy("booking.campaign_id", status.alias("status"))
        .agg(F.count("*").alias("line_days"), *sum_measures("impressions", "spend"))
    )


def budget_pacing(
    spark: SparkSession, where: LocationsLike, day: date = date(2024, 6, 15)
) -> DataFrame:
    """Compare each in-flight line's spend through ``day`` with even pacing of its budget.

    A ``pace`` of 1 is on plan. Spend before the flight start is excluded.
    """
    warehouse = Warehouse(spark, where)
    as_of_date = F.lit(day)
    in_flight_lines = line_setups(
        warehouse, "campaign_id", "budget", "flight_start", "flight_end"
    ).where(
        (F.col("budget") > 0)
        & as_of_date.between(F.col("flight_start"), F.col("flight_end"))
    )
    daily = (
        repartition_by_keys(warehouse.current(ENGAGEMENT), LINE_DAY_KEYS)
        .where(F.col("report_date") <= as_of_date)
        .groupBy(*LINE_DAY_KEYS)
        .agg(*sum_measures("spend"))
    )
    in_flight_spend = F.when(
        F.col("report_date") >= F.col("flight_start"), F.col("spend")
    )
    return (
        in_flight_lines.join(daily, "line_id", "left")
        .groupBy(
            "line_id",
            "campaign_id",
            "budget",
            (F.datediff("flight_end", "flight_start") + 1).alias("flight_days"),
            (F.datediff(as_of_date, "flight_start") + 1).alias("elapsed_days"),
        )
        .agg(sum_money(in_flight_spend).alias("spend"))
        .withColumn(
            "pace",
            safe_divide("spend", "budget") * safe_divide("flight_days", "elapsed_days"),
        )
    )


def out_of_flight_delivery(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Find impressions delivered before a line's booked start or after its end.

    A missing or unparseable flight date is treated as unbounded.
    """
    warehouse = Warehouse(spark, where)
    daily = (
        repartition_by_keys(warehouse.current(ENGAGEMENT), LINE_DAY_KEYS)
        .where(F.col("impressions") > 0)
        .groupBy(*LINE_DAY_KEYS)
        .agg(*sum_measures("impressions", "spend"))
    )
    days_early = F.datediff("flight_start", "report_date")
    days_late = F.datediff("report_date", "flight_end")
    side = F.when(days_early > 0, "before").when(days_late > 0, "after")
    return (
        with_line_setup(daily, warehouse, "campaign_id", "flight_start", "flight_end")
        .where(side.isNotNull())
        .groupBy("line_id", side.alias("side"), "campaign_id")
        .agg(
            F.count("*").alias("day_count"),
            F.max(F.when(days_early > 0, days_early).otherwise(days_late)).alias(
                "max_days_out"
            ),
            *sum_measures("impressions", "spend"),
        )
    )
