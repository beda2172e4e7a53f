"""Sandbox runs of the streaming jobs. Each processes all available files and returns its output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adtally.runtime.scratch import new_scratch_path
from adtally.sources.warehouse import Warehouse, LocationsLike
from adtally.streaming import alerts, facts, monitors
from adtally.streaming.progress import StreamSettings
from adtally.streaming.totals import RECORD_COUNT_COLUMN
from adtally.trials.sandbox import create_sandbox


def stream_line_facts(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Stream the engagement and conversion feeds and return line facts for all dates."""
    return (
        _drain_stream(spark, where, facts.start_line_facts)
        .read(facts.LIVE_LINE)
        .drop(RECORD_COUNT_COLUMN)
    )


def stream_sku_facts(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Stream the product feed and return SKU facts for all dates, with invalid amount counts."""
    return (
        _drain_stream(spark, where, facts.start_sku_facts)
        .read(facts.LIVE_SKU)
        .drop(RECORD_COUNT_COLUMN)
    )


def stream_source_frontier(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Return when each of the three feeds reached each date, and which feed lagged."""
    return _drain_stream(spark, where, monitors.start_source_frontier).read(
        monitors.SOURCE_FRONTIER
    )


def stream_arrival_monitor(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Return hourly engagement feed volume, including duplicate, revised and late arrivals."""
    return _drain_stream(spark, where, monitors.start_arrival_monitor).read(
        monitors.HOURLY_ARRIVALS
    )


def stream_budget_alerts(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Return the dates on which lines reached 50%, 90% and 100% of their budget."""
    return alerts.read_active_alerts(
        _drain_stream(spark, where, alerts.start_budget_alerts)
    )


def _drain_stream(
    spark: SparkSession,
    where: LocationsLike,
    start_query: Callable[[Warehouse, StreamSettings], StreamingQuery],
) -> Warehouse:
    warehouse = create_sandbox(spark, where)
    start_query(
        warehouse, StreamSettings(new_scratch_path(spark, "stream"))
    ).awaitTermination()
    return warehouse
