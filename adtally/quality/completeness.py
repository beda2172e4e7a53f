"""Completeness checks for dates, line metadata, bookings and source deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.datasets.facts import LINE_DAY_KEYS
from adtally.datasets.lines import lacks
from adtally.functions.measures import safe_divide, total
from adtally.operators.frames import union_by_name, union_with_label
from adtally.sources.tables import (
    BOOKINGS,
    DELIVERY_LOGS,
    DUE_AFTER_DAYS,
    FACT_TABLES,
    GOLD_META,
)
from adtally.sources.warehouse import Warehouse, LocationsLike

_DESCRIPTION_ATTRIBUTES = tuple(
    name for name in GOLD_META.columns if name not in LINE_DAY_KEYS
)


def check_report_date_rows(
    spark: SparkSession, where: LocationsLike, report_date: date = date(2024, 4, 21)
) -> DataFrame:
    """Check that each curated fact table has rows, and no duplicate keys, on the report date.

    Returns one row per table, including empty tables. For other days, only the date column is read.
    """
    warehouse = Warehouse(spark, where)
    key_dfs = {
        name: warehouse.read(table).select(*table.keys)
        for name, table in FACT_TABLES.items()
    }
    all_keys_df = union_with_label("dataset", key_dfs)
    counts_df = (
        all_keys_df.where(F.col("report_date") == F.lit(report_date))
        .groupBy(*all_keys_df.columns)
        .agg(F.count("*").alias("times"))
        .groupBy("dataset")
        .agg(
            F.sum("times").alias("row_count"),
            F.sum(F.col("times") - 1).alias("copy_count"),
            F.count_distinct("line_id").alias("line_count"),
        )
    )
    latest_date = F.max("report_date").alias("latest_date")
    latest_date_dfs = {name: df.agg(latest_date) for name, df in key_dfs.items()}
    status = (
        F.when(F.col("row_count") == 0, "missing")
        .when(F.col("copy_count") > 0, "repeated")
        .otherwise("ok")
    )
    return (
        union_with_label("dataset", latest_date_dfs)
        .join(counts_df, "dataset", "left")
        .fillna(0)
        .select(
            "dataset",
            F.lit(report_date).alias("report_date"),
            "row_count",
            "copy_count",
            "line_count",
            "latest_date",
            status.alias("status"),
        )
    )


def check_meta_completeness(
    spark: SparkSession, where: LocationsLike, report_date: date = date(2024, 4, 21)
) -> DataFrame:
    """Check that every line with curated facts on the report date has one complete metadata row.

    Returns one row per finding: missing metadata, duplicate metadata, metadata older than the
    report date, and each attribute that may be missing from the latest metadata row.
    """
    warehouse = Warehouse(spark, where)
    facts_df = union_by_name(
        warehouse.read(table).select(*LINE_DAY_KEYS) for table in FACT_TABLES.values()
    )
    active_lines_df = (
        facts_df.where(F.col("report_date") == F.lit(report_date))
        .select("line_id")
        .distinct()
    )
    findings_df = (
        warehouse.read(GOLD_META)
        .groupBy("line_id")
        .agg(
            F.lit(False).alias("no_meta"),
            (F.count("*") > 1).alias("repeated_meta"),
            (F.max("report_date") < F.lit(report_date)).alias("stale_meta"),
            *(
                F.max_by(lacks(name), "report_date").alias(name)
                for name in _DESCRIPTION_ATTRIBUTES
            ),
        )
    )
    failure_counts = [
        F.count_if(finding).alias(finding)
        for finding in findings_df.drop("line_id").columns
    ]
    return (
        active_lines_df.join(findings_df, "line_id", "left")
        .fillna({"no_meta": True})
        .agg(F.count("*").alias("lines_checked"), *failure_counts)
        .unpivot("lines_checked", None, "finding", "lines_failing")
        .select(
            "finding",
            "lines_checked",
            "lines_failing",
            F.when(F.col("lines_failing") == 0, "ok")
            .otherwise("failed")
            .alias("status"),
        )
    )


def check_missing_days(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Find date gaps in each line's curated history, distinguishing missed loads from pauses.

    ``unloaded_days`` counts the days in a gap on which the table has no rows for any line. It is
    computed from the ranks of the two dates bounding the gap, to avoid exploding gaps into days.
    """
    warehouse = Warehouse(spark, where)
    fact_dfs = {
        name: warehouse.read(FACT_TABLES[name]) for name in ("line", "age", "gender")
    }
    line_days_df = union_with_label("dataset", fact_dfs).select(
        "dataset", *LINE_DAY_KEYS
    )

    previous_date = F.lag("report_date").over(
        Window.partitionBy("dataset", "line_id").orderBy("report_date")
    )
    gaps_df = (
        line_days_df.distinct()
        .withColumn("before", previous_date)
        .withColumnRenamed("report_date", "after")
        .withColumn("missing_days", F.datediff("after", "before") - 1)
        .where(F.col("missing_days") > 0)
    )

    rank = F.row_number().over(Window.partitionBy("dataset").orderBy("report_date"))
    loaded_days_df = (
        line_days_df.select("dataset", "report_date")
        .distinct()
        .withColumn("rank", rank)
    )
    for side in ("before", "after"):
        date_ranks_df = F.broadcast(
            loaded_days_df.toDF("dataset", side, f"{side}_rank")
        )
        gaps_df = gaps_df.join(date_ranks_df, ["dataset", side])
    loaded_days_in_gap = F.col("after_rank") - F.col("before_rank") - 1
    return gaps_df.select(
        "dataset",
        "line_id",
        F.date_add("before", 1).alias("gap_start"),
        F.date_sub("after", 1).alias("gap_end"),
        "missing_days",
        (F.col("missing_days") - loaded_days_in_gap).alias("unloaded_days"),
    )


def check_unknown_lines(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Find source records that have no matching booking or predate their line's first booking."""
    warehouse = Warehouse(spark, where)
    current_dfs = {
        log.name: warehouse.current(log).select(*LINE_DAY_KEYS) for log in DELIVERY_LOGS
    }
    line_days_df = (
        union_with_label("source", current_dfs)
        .groupBy("source", *LINE_DAY_KEYS)
        .count()
    )
    first_bookings_df = (
        warehouse.read(BOOKINGS)
        .groupBy("line_id")
        .agg(F.min("updated_at").cast("date").alias("booked_on"))
    )
    problem = F.when(F.col("booked_on").isNull(), "unknown_line").when(
        F.col("report_date") < F.col("booked_on"), "before_setup"
    )
    return (
        line_days_df.join(first_bookings_df, "line_id", "left")
        .where(problem.isNotNull())
        .groupBy("source", "line_id", problem.alias("problem"))
        .agg(
            total("count").alias("row_count"),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
        )
    )


def check_held_up_lines(
    spark: SparkSession, where: LocationsLike, tolerated_share: float = 0.1
) -> DataFrame:
    """Flag the days for which a source had not delivered all of its lines by the due date.

    A day is loaded as soon as it has any rows, so these days need reloading. A line is late if none
    of its rows arrived by the due date; ``max_days_late`` is the delay of the last line to arrive.
    A day is ``held_up`` if more than ``tolerated_share`` of its lines were late, ``silent`` if all.
    """
    warehouse = Warehouse(spark, where)
    delay = F.datediff(F.min("loaded_at").cast("date"), "report_date")
    lateness_dfs = {
        log.name: warehouse.read(log)
        .groupBy(*LINE_DAY_KEYS)
        .agg((delay - sla_days).alias("days_late"))
        for log, sla_days in DUE_AFTER_DAYS.items()
    }
    status = (
        F.when(F.col("late_lines") == F.col("line_count"), "silent")
        .when(F.col("late_share") > tolerated_share, "held_up")
        .otherwise("ok")
    )
    return (
        union_with_label("source", lateness_dfs)
        .groupBy("source", "report_date")
        .agg(
            F.max("days_late").alias("max_days_late"),
            F.count("*").alias("line_count"),
            F.count_if(F.col("days_late") > 0).alias("late_lines"),
        )
        .withColumn("late_share", safe_divide("late_lines", "line_count"))
        .withColumn("status", status)
    )
