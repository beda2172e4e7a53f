"""Sandbox runs of recovery scenarios: interrupted loads, backlogs and late-arriving data."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.measures import (
    MONEY_TYPE,
    subtract_money,
    sum_money,
    total,
    sum_measures,
)
from adtally.jobs.compact import compact
from adtally.jobs.load import Loader, LoadResult
from adtally.jobs.recovery import backfill, reload_days_changed_since, remove_copies
from adtally.operators.frames import literal_frame, union_by_name, union_with_label
from adtally.plans.window import LoadWindow
from adtally.runtime.concurrency import run_concurrently
from adtally.sinks.curated import CuratedTable
from adtally.sources.tables import (
    COMPACTED_LOGS,
    DATED_TABLES,
    DELIVERY_LOGS,
    ENGAGEMENT,
    GOLD_LINE,
)
from adtally.sources.warehouse import Warehouse, LocationsLike
from adtally.trials.sandbox import daily_dataset, create_sandbox


def restart_after_stop(
    spark: SparkSession, where: LocationsLike, first_end: date = date(2024, 5, 16)
) -> DataFrame:
    """Interrupt a line load between staging and upsert, rerun it twice, and summarize each run.

    Staging uses append mode, so the interrupted batch remains there but is never upserted.
    ``gold_rows`` and ``gold_spend`` are computed from the curated table after each run.
    """
    warehouse = create_sandbox(spark, where, [GOLD_LINE])
    dataset = replace(daily_dataset("line"), write_mode="append")

    def summarize_run(run_no: int, window: LoadWindow, outcome: str) -> tuple:
        gold_df = warehouse.read(GOLD_LINE).select(*GOLD_LINE.keys, "spend").distinct()
        gold_totals = gold_df.agg(F.count("*"), sum_money("spend")).first()
        return (
            run_no,
            window.start,
            window.end,
            outcome if window.has_days else "skipped",
            *gold_totals,
        )

    interrupted_loader = Loader(warehouse)
    window = interrupted_loader.window(dataset, end=first_end)
    if window.has_days:
        interrupted_loader.stage(dataset, window)
    summaries = [summarize_run(1, window, "stopped")]
    for run_no in (2, 3):
        (result,) = Loader(warehouse).run([dataset])
        summaries.append(summarize_run(run_no, result.window, "loaded"))
    return literal_frame(
        spark,
        summaries,
        "run_no int, start_date date, end_date date, outcome string, gold_rows bigint, "
        f"gold_spend {MONEY_TYPE}",
    )


def catch_up_in_slices(
    spark: SparkSession, where: LocationsLike, slice_days: int = 14
) -> DataFrame:
    """Backfill the line table in date slices and return a summary row per slice.

    Each slice is written before the next starts. Slices only add new dates, so the totals after
    each one can be computed in a single scan of the final table.
    """
    warehouse = create_sandbox(spark, where, [GOLD_LINE])
    results = list(backfill(warehouse, daily_dataset("line"), slice_days))
    gold_df = warehouse.read(GOLD_LINE).select(*GOLD_LINE.keys, "spend").distinct()
    daily_totals_df = gold_df.groupBy("report_date").agg(
        F.count("*").alias("rows"), *sum_measures("spend")
    )

    def summarize_slice(slice_no: int, result: LoadResult) -> Column:
        slice_date = F.when(result.window.holds_row(), F.col("report_date"))
        in_cumulative_window = LoadWindow(None, result.window.end).holds_row()
        return F.struct(
            F.lit(slice_no),
            F.min(slice_date),
            F.max(slice_date),
            F.lit(result.staged_rows).cast("bigint"),
            sum_money(F.when(slice_date.isNotNull(), F.col("spend"))),
            total(F.when(in_cumulative_window, F.col("rows"))),
        )

    summaries = F.array(
        *(
            summarize_slice(*indexed_result)
            for indexed_result in enumerate(results, start=1)
        )
    ).cast(
        "array<struct<slice_no int, first_date date, last_date date, staged_rows bigint, "
        f"staged_spend {MONEY_TYPE}, gold_rows bigint>>"
    )
    return daily_totals_df.agg(summaries.alias("slices")).select(F.inline("slices"))


def successive_daily_loads(
    spark: SparkSession,
    where: LocationsLike,
    first_run: datetime = datetime(2024, 6, 23, 12),
    runs: int = 5,
) -> DataFrame:
    """Replay consecutive daily line loads and measure the spend missed without a lookback window.

    Each run reads the sources as of its run time. Returns one row per newly loaded date, where
    ``missed_spend`` is the net change that late-arriving rows and revisions would make.
    """
    warehouse = create_sandbox(spark, where, [GOLD_LINE])
    dataset = daily_dataset("line")
    run_date = F.lit(None).cast("date")
    in_load_window = F.lit(False)
    for run_time in (first_run + timedelta(days=offset) for offset in range(runs)):
        (result,) = Loader(Warehouse(spark, warehouse.locations, as_of=run_time)).run(
            [dataset]
        )
        run_date = F.when(result.window.holds_row(), run_time.date()).otherwise(
            run_date
        )
        in_load_window |= result.window.holds_row()

    gold_df = warehouse.read(GOLD_LINE).select(
        "report_date", F.col("spend").alias("stored")
    )
    source_df = warehouse.current(ENGAGEMENT).select("report_date", "spend")
    return (
        union_by_name([gold_df, source_df])
        .where(in_load_window)
        .groupBy("report_date")
        .agg(
            run_date.alias("run_date"),
            F.count("stored").alias("gold_rows"),
            sum_money("stored").alias("gold_spend"),
            sum_money("spend").alias("final_spend"),
        )
        .where(F.col("gold_rows") > 0)
        .withColumn("missed_spend", subtract_money("final_spend", "gold_spend"))
    )


def reload_changed_days(
    spark: SparkSession, where: LocationsLike, since: datetime = datetime(2024, 4, 28)
) -> DataFrame:
    """Overwrite loaded partitions with source arrivals since ``since``; return the line table."""
    warehouse = create_sandbox(spark, where, [GOLD_LINE])
    reload_days_changed_since(warehouse, daily_dataset("line"), since)
    return warehouse.read(GOLD_LINE).distinct()


def repair_gold_copies(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Deduplicate the curated tables and return daily row counts before and after.

    Removes duplicates left by retried loads and keeps only the latest metadata row per line.
    """
    sandbox = create_sandbox(spark, where, DATED_TABLES.values())
    targets = [CuratedTable.of(sandbox, table) for table in DATED_TABLES.values()]
    run_concurrently(spark, remove_copies, targets)

    def read_report_dates(warehouse: Warehouse) -> DataFrame:
        gold_dfs = {name: warehouse.read(table) for name, table in DATED_TABLES.items()}
        return union_with_label("dataset", gold_dfs).select("dataset", "report_date")

    snapshots = {
        "before": read_report_dates(Warehouse(spark, where)),
        "after": read_report_dates(sandbox),
    }
    return (
        union_with_label("state", snapshots)
        .groupBy("dataset", "report_date")
        .agg(
            *(
                F.count_if(F.col("state") == state).alias(f"rows_{state}")
                for state in snapshots
            )
        )
        .withColumn("rows_removed", F.col("rows_before") - F.col("rows_after"))
    )


def compact_delivery_logs(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Compact the three delivery logs to their current rows and return daily row counts.

    ``revised_rows`` counts current rows above revision 1. ``rows_shed`` counts the duplicates and
    superseded revisions that reports no longer have to scan.
    """
    warehouse = create_sandbox(spark, where, empty=COMPACTED_LOGS.values())
    run_concurrently(spark, lambda log: compact(warehouse, log), DELIVERY_LOGS)
    raw_and_compacted_dfs = {
        log.name: union_by_name(
            [warehouse.read(log).select("report_date"), warehouse.read(compacted)]
        )
        for log, compacted in COMPACTED_LOGS.items()
    }
    return (
        union_with_label("source", raw_and_compacted_dfs)
        .groupBy("source", "report_date")
        .agg(
            F.count_if(F.col("revision").isNull()).alias("delivered_rows"),
            F.count("revision").alias("current_rows"),
            F.count_if(F.col("revision") > 1).alias("revised_rows"),
        )
        .withColumn("rows_shed", F.col("delivered_rows") - F.col("current_rows"))
    )
