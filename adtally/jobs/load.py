"""Daily incremental load: find each dataset's new days, then build, coerce, stage and upsert."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, nullcontext
from dataclasses import dataclass
from datetime import date
from functools import partial
from operator import call

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adtally.config.reader import Config
from adtally.datasets.campaigns import campaign_summary
from adtally.datasets.facts import (
    IntermediateBuilder,
    Inputs,
    partition_media_by_line_day,
    media_rows,
)
from adtally.operators.coercion import conversions, enforce, count_lenient_outcomes
from adtally.operators.frames import union_with_label
from adtally.plans.load_config import Dataset, parse_datasets, select_datasets
from adtally.plans.window import (
    DERIVE,
    DateParameter,
    LoadWindow,
    common_end,
    day_after,
    days_before,
    earliest_date,
    parse_date_parameter,
    latest_dates,
)
from adtally.runtime.concurrency import run_concurrently
from adtally.runtime.scratch import temporary_table
from adtally.sinks.catalog_tables import open_target
from adtally.sinks.staging import stage
from adtally.sinks.targets import Extent, Target
from adtally.sources.tables import GOLD_LINE, Table
from adtally.sources.warehouse import Locations, Snapshot, Warehouse

logger = logging.getLogger(__name__)

_PREVIEW_ROWS = 5


@dataclass(frozen=True)
class LoadResult:
    """The result of loading one dataset."""

    dataset: Dataset
    window: LoadWindow
    staged_rows: int

    @property
    def ran(self) -> bool:
        """False if the dataset was skipped because its load window is empty."""
        return self.window.has_days


@dataclass(frozen=True)
class Batch:
    """Staged rows, with batch statistics if the rows are known to be unique on the target's keys."""

    rows: DataFrame
    extent: Extent | None = None


def run_load(
    spark: SparkSession,
    config: Config,
    locations: Locations,
    datasets: str | Iterable[str] | None = None,
    start_date: DateParameter = DERIVE,
    end_date: DateParameter = DERIVE,
) -> list[LoadResult]:
    """Load the requested datasets sequentially in configured order.

    Both date bounds are exclusive. The start defaults to the curated table's watermark (its last
    loaded day), so each run resumes where the previous one stopped. The end defaults to the day
    after the latest date that all of the dataset's sources have reached. Loaded days are
    reprocessed only if an earlier start is given or the dataset has a lookback. Datasets with an
    empty window are skipped. An error aborts the run without rolling back earlier datasets.
    """
    start = parse_date_parameter(start_date)
    end = parse_date_parameter(end_date)
    selected = select_datasets(parse_datasets(config), datasets)
    return list(Loader(Warehouse(spark, locations)).run(selected, start, end))


class Loader:
    """Runs the steps of one load against a snapshot of the source files taken on first access."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = Snapshot(warehouse)
        self._source_dates: dict[Table, date | None] = {}
        self._shared = _IntermediateCache()

    def run(
        self,
        datasets: Sequence[Dataset],
        start: date | None = None,
        end: date | None = None,
    ) -> Iterator[LoadResult]:
        """Load the datasets sequentially, yielding each result as soon as its data is written."""
        for target in {dataset.target for dataset in datasets} - {None}:
            open_target(self.warehouse, target).finish_rewrite()
        with _IntermediateCache(
            self._worth_sharing(datasets, start, end)
        ) as self._shared:
            for index, dataset in enumerate(datasets):
                window = self.window(dataset, start, end)
                self._pass_media_on(dataset, window, datasets[index + 1 :])
                yield self.load(dataset, window)

    def window(
        self, dataset: Dataset, start: date | None = None, end: date | None = None
    ) -> LoadWindow:
        """Return the dataset's load window, deriving any bound that is not provided."""
        if start is None:
            start = days_before(self._loaded_through(dataset), dataset.lookback_days)
        if end is None:
            # Always refresh curated sources, which may have been loaded earlier in this run.
            source_dates = self._source_dates
            stale_sources = [
                source
                for source in dataset.sources
                if source.curated or source not in source_dates
            ]
            source_dates.update(
                latest_dates(self.warehouse, stale_sources, likely_from=start)
            )
            query_dates = [
                earliest_date(query.run(self.warehouse, {}))
                for query in dataset.reached
            ]
            end = common_end(
                [*(source_dates[source] for source in dataset.sources), *query_dates]
            )
        return LoadWindow(start, end)

    def load(self, dataset: Dataset, window: LoadWindow) -> LoadResult:
        """Stage and publish the window's rows; do nothing if the window is empty."""
        if not window.has_days:
            logger.info("%s: no day to load %s", dataset.name, window)
            return LoadResult(dataset, window, 0)
        logger.info("%s: loading rows %s", dataset.name, window)
        row_count = self.publish(dataset, window, self.stage(dataset, window))
        logger.info("%s: loaded %d row(s)", dataset.name, row_count)
        return LoadResult(dataset, window, row_count)

    def stage(self, dataset: Dataset, window: LoadWindow) -> Batch:
        """Build the window's rows, enforce the schema, write them to staging and return the batch.

        Rows that need type coercion are materialized first, so that validation, staging and reject
        reporting do not each recompute them.
        """
        raw_rows = dataset.build(Inputs(self.warehouse, window, self._shared.get))
        path = self.warehouse.locations.staging_path(dataset.name)
        coerced_columns = {
            conversion.column for conversion in conversions(raw_rows, dataset.schema)
        }
        with (
            temporary_table(raw_rows, "untyped")
            if coerced_columns
            else nullcontext(raw_rows)
        ) as rows:
            typed_rows, get_stats = enforce(rows, dataset.schema), lambda: None
            if _has_unique_keys(dataset, coerced_columns):
                typed_rows, get_stats = self._target(dataset).observed(typed_rows)
            write_tasks = [
                partial(stage, typed_rows, path, dataset.write_mode),
                partial(self._report_rejects, dataset, window, rows),
            ]
            batch, _ = run_concurrently(self.warehouse.spark, call, write_tasks)
        if logger.isEnabledFor(logging.DEBUG):
            logger.debug(
                "%s: built as %s, staged as %s",
                dataset.name,
                raw_rows.dtypes,
                batch.dtypes,
            )
            logger.debug("%s: first rows %s", dataset.name, batch.take(_PREVIEW_ROWS))
        return Batch(batch, get_stats())

    def publish(self, dataset: Dataset, window: LoadWindow, batch: Batch) -> int:
        """Write a batch to the dataset's curated table, if any, and return the staged row count."""
        if not dataset.target:
            return batch.rows.count()
        if dataset.target is GOLD_LINE:
            self._shared.forget(campaign_summary)
        write = getattr(self._target(dataset), dataset.way)
        if not dataset.merge:
            return write(batch.rows, batch.extent)
        merged_rows = dataset.merge.run(
            self.warehouse, window.parameters(), staged=batch.rows
        )
        with temporary_table(merged_rows, "merged") as rows:
            write(rows)
        return batch.rows.count()

    def _target(self, dataset: Dataset) -> Target:
        return open_target(
            self.warehouse, dataset.target, dataset.name if dataset.start else None
        )

    def _loaded_through(self, dataset: Dataset) -> date | None:
        if dataset.start:
            watermark = earliest_date(dataset.start.run(self.warehouse, {}))
            unfinished_day = (
                dataset.target and self._target(dataset).first_unfinished_day()
            )
            watermark = (
                days_before(unfinished_day, 1)
                if watermark and unfinished_day and unfinished_day <= watermark
                else watermark
            )
        else:
            watermark = dataset.target and self._target(dataset).loaded_through()
        if watermark and watermark > day_after(date.today()):
            logger.warning(
                "%s is loaded through %s, in the future, so no new day will be; "
                "remove that day and keep such rows out with reached_sql",
                dataset.name,
                watermark,
            )
        return watermark

    def _worth_sharing(
        self, datasets: Sequence[Dataset], start: date | None, end: date | None
    ) -> dict[IntermediateBuilder, Callable[[], DataFrame]]:
        """Return a factory for each intermediate DataFrame used by more than one dataset.

        The deduplicated engagement and conversion rows require the run's largest shuffle, so they
        are restricted to the span of their consumers' windows. If the windows cannot be determined
        up front, ``_pass_media_on`` handles caching instead.
        """
        usage_counts = Counter(
            builder for dataset in datasets for builder in dataset.ingredients
        )
        factories = {
            builder: partial(builder, self.warehouse)
            for builder in usage_counts
            if usage_counts[builder] > 1
        }
        consumers = [
            dataset for dataset in datasets if media_rows in dataset.ingredients
        ]
        if factories.pop(media_rows, None) and not any(
            dataset.may_wait_for_gold for dataset in consumers
        ):
            windows = [self.window(dataset, start, end) for dataset in consumers]
            if (
                len(
                    nonempty_windows := [
                        window for window in windows if window.has_days
                    ]
                )
                > 1
            ):
                factories[media_rows] = Inputs(
                    self.warehouse, LoadWindow.spanning(nonempty_windows)
                ).media
        return factories

    def _pass_media_on(
        self, current: Dataset, window: LoadWindow, remaining: Sequence[Dataset]
    ) -> None:
        """Cache the first non-empty window's media rows when windows are not known up front.

        Later datasets then compute only the days outside this window.
        """
        consumers = [
            dataset
            for dataset in (current, *remaining)
            if media_rows in dataset.ingredients
        ]
        needs_media = window.has_days and media_rows in current.ingredients
        if (
            needs_media
            and len(consumers) > 1
            and any(dataset.may_wait_for_gold for dataset in consumers)
        ):
            uncached_rows = partition_media_by_line_day(self.warehouse).where(
                ~window.holds_row()
            )
            self._shared.offer_part(
                media_rows, Inputs(self.warehouse, window).media, uncached_rows
            )

    def _report_rejects(
        self, dataset: Dataset, window: LoadWindow, raw_rows: DataFrame
    ) -> None:
        """Count the values nulled by lenient coercion and stage them as ``<dataset>_rejects``."""
        audit_inputs = {dataset.name: (raw_rows, dataset.schema)}
        for source in dataset.audit:
            audit_inputs[source.name] = (
                window.restrict(self.warehouse.read(source)),
                source.text_tags,
            )
        lenient_columns = [
            (name, conversion.column)
            for name, (rows, schema) in audit_inputs.items()
            for conversion in conversions(rows, schema)
            if not conversion.strict
        ]
        if not lenient_columns:
            return
        outcomes = {
            name: count_lenient_outcomes(*audit_inputs[name])
            for name in dict(lenient_columns)
        }
        rejects = union_with_label("table_name", outcomes).where(
            F.col("raw_value").isNotNull()
        )
        qualified_name = F.concat_ws(".", "table_name", "column_name")
        observation = Observation()
        metrics = [
            F.sum(F.when(qualified_name == name, F.col("occurrences"))).alias(name)
            for name in map(".".join, lenient_columns)
        ]
        path = self.warehouse.locations.staging_path(f"{dataset.name}_rejects")
        stage(rejects.observe(observation, *metrics), path, dataset.write_mode)
        for name, reject_count in observation.get.items():
            if reject_count:
                logger.warning("%d value(s) of %s became null", reject_count, name)


class _IntermediateCache(ExitStack):
    """Materializes intermediate DataFrames on first use and keeps them until the context exits."""

    def __init__(
        self,
        factories: Mapping[IntermediateBuilder, Callable[[], DataFrame]] | None = None,
    ) -> None:
        super().__init__()
        self._recipes = dict(factories or {})
        self._stored: dict[IntermediateBuilder, DataFrame] = {}
        self._rests: dict[IntermediateBuilder, DataFrame] = {}
        self.callback(self._recipes.clear)

    def offer_part(
        self,
        builder: IntermediateBuilder,
        build_subset: Callable[[], DataFrame],
        uncached_rows: DataFrame,
    ) -> None:
        """Register a partially cached intermediate, unless it is already registered.

        Only the result of ``build_subset`` is materialized; ``uncached_rows`` is unioned on read.
        """
        if builder not in self._recipes:
            self._recipes[builder], self._rests[builder] = build_subset, uncached_rows

    def get(self, builder: IntermediateBuilder) -> DataFrame | None:
        if builder not in self._recipes:
            return None
        if builder not in self._stored:
            table = temporary_table(self._recipes[builder](), builder.__name__)
            self._stored[builder] = self.enter_context(table)
        cached_rows = self._stored[builder]
        uncached_rows = self._rests.get(builder)
        return (
            cached_rows
            if uncached_rows is None
            else cached_rows.unionByName(uncached_rows)
        )

    def forget(self, builder: IntermediateBuilder) -> None:
        self._stored.pop(builder, None)


def _has_unique_keys(dataset: Dataset, coerced_columns: set[str]) -> bool:
    """Return whether the rows were grouped by the target's keys and keep those keys unchanged."""
    has_builtin_target = dataset.built_in and dataset.built_in.shape is dataset.target
    return bool(
        has_builtin_target
        and not dataset.merge
        and coerced_columns.isdisjoint(dataset.target.keys)
    )
