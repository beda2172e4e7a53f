"""Repair curated tables after an outage, late-arriving data or retried loads."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.datasets.facts import Inputs
from adtally.errors import ConfigError
from adtally.functions.dates import timestamp_literal
from adtally.jobs.load import Loader, LoadResult
from adtally.operators.revisions import get_latest_rows
from adtally.plans.load_config import Dataset
from adtally.plans.window import LoadWindow, day_after, distinct_days, report_dates
from adtally.runtime.concurrency import run_concurrently
from adtally.runtime.files import has_data
from adtally.sinks.catalog_tables import open_target
from adtally.sinks.curated import CuratedTable
from adtally.sources.tables import Table
from adtally.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def backfill(
    warehouse: Warehouse, dataset: Dataset, slice_days: int
) -> Iterator[LoadResult]:
    """Backfill in batches of at most ``slice_days`` calendar days, yielding after each write.

    Each batch starts at the earliest pending day, so gaps in the data are skipped. The watermark is
    read from the target table, so a restart resumes at the first missing batch.
    """
    if slice_days < 1:
        raise ConfigError("a slice must hold at least one day")
    _require_daily_facts(dataset)
    dataset = replace(dataset, lookback_days=0)
    loader = Loader(warehouse)
    backlog = loader.window(dataset).restrict(
        report_dates(loader.warehouse, dataset.sources)
    )
    pending_days = distinct_days(backlog)
    while pending_days:
        batch_days = [
            day for day in pending_days if (day - pending_days[0]).days < slice_days
        ]
        yield loader.load(
            dataset, loader.window(dataset, end=day_after(batch_days[-1]))
        )
        pending_days = pending_days[len(batch_days) :]


def reload_days_changed_since(
    warehouse: Warehouse, dataset: Dataset, since: datetime
) -> list[date]:
    """Rebuild and return the loaded days that received source rows at or after ``since``.

    Unlike an upsert, this overwrites each day in full, removing rows that the sources no longer
    report. Files for all other days are left untouched.
    """
    _require_daily_facts(dataset)
    if dataset.start:
        raise ConfigError(
            f"dataset '{dataset.name}' fills only a part of its target's days"
        )
    if missing_loaded_at := [
        source.name for source in dataset.sources if "loaded_at" not in source.columns
    ]:
        raise ConfigError(
            f"there is no arrival time 'loaded_at' in {', '.join(missing_loaded_at)}"
        )
    watermark = open_target(warehouse, dataset.target).loaded_through()
    if watermark is None:
        return []
    loader = Loader(warehouse)
    is_new = F.col("loaded_at") >= timestamp_literal(since)
    changed_dates = report_dates(loader.warehouse, dataset.sources, only=is_new)
    reload_window = LoadWindow.of_days_in(
        LoadWindow(None, day_after(watermark)).restrict(changed_dates)
    )

    def build_changed_days(context: Inputs) -> DataFrame:
        # A query template only receives the window bounds, so it also builds the days in between.
        return reload_window.restrict(dataset.build(context), dataset.target.dated_by)

    if reload_window.has_days:
        loader.load(
            replace(dataset, build=build_changed_days, publish="replace_days"),
            reload_window,
        )
    logger.info(
        "%s: replaced %d day(s) changed since %s",
        dataset.name,
        len(reload_window.only),
        since,
    )
    return list(reload_window.only)


def remove_copies(target: CuratedTable) -> int:
    """Deduplicate by key, keeping the latest row if dates differ; return the number removed.

    Only partitions that contain duplicate keys are rewritten.
    """
    target.finish_rewrite()
    table = target.table
    key_counts = (
        target.read().groupBy(*table.keys).agg((F.count("*") - 1).alias("_surplus"))
    )
    duplicate_counts = (
        key_counts.where(F.col("_surplus") > 0)
        .groupBy(target.partition)
        .sum("_surplus")
    )
    duplicates_per_partition = dict(duplicate_counts.collect())
    if duplicates_per_partition:
        rows = target.read_partitions(duplicates_per_partition)
        is_versioned = table.is_dated and not table.is_daily
        deduplicated_rows = (
            get_latest_rows(rows, table.keys, table.dated_by)
            if is_versioned
            else rows.distinct()
        )
        target.rewrite_partitions(deduplicated_rows)
    removed_count = sum(duplicates_per_partition.values())
    logger.info("%s: removed %d row(s)", table.name, removed_count)
    return removed_count


def adopt(source: Warehouse, destination: Warehouse, tables: Iterable[Table]) -> None:
    """Copy curated tables from any storage layout to the one loads use, leaving rows unchanged.

    Tables missing from ``source`` are skipped. Nothing is copied if any of the remaining tables
    already has data in ``destination``.
    """
    spark = source.spark
    source_tables = [table for table in tables if source.has(table)]
    targets = [CuratedTable.of(destination, table) for table in source_tables]
    if nonempty_paths := [
        target.path for target in targets if has_data(spark, target.path)
    ]:
        raise ConfigError(f"there is data already at {', '.join(nonempty_paths)}")
    run_concurrently(
        spark,
        lambda target: target.replace_partitions(source.read(target.table)),
        targets,
    )
    for target in targets:
        logger.info("%s: copied to %s", target.table.name, target.path)


def _require_daily_facts(dataset: Dataset) -> None:
    if not (dataset.sources and dataset.target and dataset.target.is_daily):
        raise ConfigError(
            f"dataset '{dataset.name}' needs sources and a target keyed by day"
        )
