"""A Parquet ledger of every row a stream has delivered.

Revisions and duplicates can arrive arbitrarily late, so records can never be evicted. A state store
would keep one key per record on the executors indefinitely. The ledger keeps old days in shared
storage instead, where they add no lookup cost until a late row affects them.

Each micro-batch is written as a sorted *run*, and every four runs of the same size are merged into
one, sorted by day and record ID. After n micro-batches there are at most 3 log4(n) runs to read,
and filtering on the incoming IDs prunes the scan to a few row groups in each.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adtally.errors import DataLossError
from adtally.operators.joins import lookup
from adtally.plans.window import LoadWindow
from adtally.runtime.files import exists, join_path, read_text, write_text
from adtally.sinks.partitions import rebalance_for_write, overwrite_table

_RUNS_PER_MERGE = 4
_RECORD_COLUMN = "record_id"

# Late rows spread a micro-batch over many days. Weekly partitions keep the file count per task low.
_WEEK_COLUMN = "week_of"

# Manifest file listing a run's days, written only after the run is complete.
_DAYS = "_DAYS"

# Marker file holding the ID of the most recently started micro-batch.
_LAST_BEGUN = "_LAST_BEGUN"


@dataclass(frozen=True)
class LedgerEntry:
    """A micro-batch recorded in the ledger.

    Attributes:
        arrived: The rows in this micro-batch.
        day: The name of the date column that the ledger is organized by.
        days: The distinct dates in this micro-batch.
        known_days: The subset of ``days`` that also appears in earlier micro-batches.
        earlier: The rows from earlier micro-batches for ``known_days``.
        follows_on: Whether the stream's tables are unchanged since the previous micro-batch.
            False for the first micro-batch and for a retry after a failure.
    """

    arrived: DataFrame
    day: str
    days: Collection[date]
    known_days: Collection[date]
    earlier: DataFrame
    follows_on: bool

    def earlier_with_same(self, keys: Sequence[str]) -> DataFrame:
        """Return the earlier rows that match a row in this micro-batch on ``keys``."""
        candidates_df = (
            self.earlier.where(self._among_arrived_ids)
            if _RECORD_COLUMN in keys
            else self.earlier
        )
        return lookup(
            candidates_df, self.arrived.select(*keys).distinct(), keys, "left_semi"
        )

    @cached_property
    def _among_arrived_ids(self) -> Column:
        """A filter on each day's incoming ID range, using literal bounds for predicate pushdown."""
        bounds = (
            self.arrived.groupBy(self.day)
            .agg(F.min(_RECORD_COLUMN), F.max(_RECORD_COLUMN))
            .collect()
        )
        return _any_of(
            [
                LoadWindow.of_days([day]).holds_row(self.day)
                & F.col(_RECORD_COLUMN).between(min_id, max_id)
                for day, min_id, max_id in bounds
                if day in self.known_days
            ]
        )


def record_batch(
    batch_df: DataFrame, batch_id: int, ledger_path: str, day: str = "report_date"
) -> LedgerEntry:
    """Add a micro-batch to the ledger. Call this before modifying any of the stream's tables.

    The batch is read once and rebalanced by day, so a backlog is sorted in evenly sized partitions.
    A batch retried after a restart overwrites its own run and any merged runs it produced, so no
    rows are duplicated.
    """
    spark = batch_df.sparkSession
    is_consecutive = _mark_batch_started(spark, ledger_path, batch_id)

    def read_runs(days_by_run: Mapping[str, Collection[date]]) -> DataFrame:
        week_paths = {
            join_path(
                run_path, f"{_WEEK_COLUMN}={run_day - timedelta(run_day.weekday())}"
            )
            for run_path, run_days in days_by_run.items()
            for run_day in run_days
        }
        return (
            spark.read.schema(batch_df.schema).parquet(*sorted(week_paths))
            if week_paths
            else batch_df.limit(0)
        )

    def add_week_column(df: DataFrame) -> DataFrame:
        return df.withColumn(_WEEK_COLUMN, F.date_sub(day, F.weekday(day)))

    for merged_path, input_paths in _merges_before(ledger_path, batch_id):
        merged_df = add_week_column(
            read_runs({path: _read_run_days(spark, path) for path in input_paths})
        )
        _write_run(
            merged_df.orderBy(_WEEK_COLUMN, day, _RECORD_COLUMN), merged_path, day
        )

    batch_path = _run_path(ledger_path, 1, batch_id)
    sorted_df = add_week_column(
        rebalance_for_write(batch_df, day)
    ).sortWithinPartitions(_WEEK_COLUMN, day, _RECORD_COLUMN)
    batch_days = _write_run(sorted_df, batch_path, day)
    overlap_by_run = {
        path: _read_run_days(spark, path) & batch_days
        for path in _runs_before(ledger_path, batch_id)
    }
    known_days = set().union(*overlap_by_run.values())
    earlier_df = LoadWindow.of_days(known_days).restrict(read_runs(overlap_by_run), day)
    return LedgerEntry(
        read_runs({batch_path: batch_days}),
        day,
        batch_days,
        known_days,
        earlier_df,
        is_consecutive,
    )


def _run_path(ledger_path: str, run_size: int, run_index: int) -> str:
    """Return the path of the run with the given size and index.

    Directories are reused round-robin, so runs that have been merged are eventually overwritten.
    One spare directory preserves the latest merge's inputs while that merge may still be retried.
    """
    return join_path(
        ledger_path, f"run-of-{run_size}-{run_index % (_RUNS_PER_MERGE + 1)}"
    )


def _runs_before(ledger_path: str, batch_id: int) -> Iterator[str]:
    """Yield the paths of the runs that together cover each earlier micro-batch exactly once."""
    run_size = 1
    while run_count := batch_id // run_size:
        unmerged_indices = range(run_count - run_count % _RUNS_PER_MERGE, run_count)
        yield from (
            _run_path(ledger_path, run_size, index) for index in unmerged_indices
        )
        run_size *= _RUNS_PER_MERGE


def _merges_before(ledger_path: str, batch_id: int) -> Iterator[tuple[str, list[str]]]:
    """Yield (output path, input paths) for merges ending at the previous batch, smallest first."""
    run_size = 1
    while batch_id and batch_id % (run_size * _RUNS_PER_MERGE) == 0:
        end = batch_id // run_size
        input_paths = [
            _run_path(ledger_path, run_size, index)
            for index in range(end - _RUNS_PER_MERGE, end)
        ]
        run_size *= _RUNS_PER_MERGE
        yield _run_path(ledger_path, run_size, batch_id // run_size - 1), input_paths


def _mark_batch_started(spark: SparkSession, ledger_path: str, batch_id: int) -> bool:
    """Mark the batch as started and return whether the last one started was ``batch_id - 1``."""
    marker_path = join_path(ledger_path, _LAST_BEGUN)
    last_started_id = read_text(spark, marker_path)
    write_text(spark, marker_path, str(batch_id))
    return last_started_id == str(batch_id - 1)


def _write_run(df: DataFrame, run_path: str, day: str) -> set[date]:
    """Overwrite the run with ``df`` and return the distinct dates written."""
    observation = Observation()
    observed_df = df.observe(
        observation, F.collect_set(day).cast("array<string>").alias("days")
    )
    overwrite_table(observed_df, _WEEK_COLUMN).parquet(run_path)
    write_text(
        df.sparkSession,
        join_path(run_path, _DAYS),
        "\n".join(sorted(observation.get["days"])),
    )
    return set(map(date.fromisoformat, observation.get["days"]))


def _read_run_days(spark: SparkSession, run_path: str) -> set[date]:
    if not exists(spark, join_path(run_path, _DAYS)):
        raise DataLossError(
            f"the ledger lacks {run_path}; start the stream with a new state folder"
        )
    return set(
        map(date.fromisoformat, read_text(spark, join_path(run_path, _DAYS)).split())
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    """OR the conditions as a balanced tree, which stays shallow even with thousands of days."""
    if len(conditions) < 2:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return _any_of(conditions[:middle]) | _any_of(conditions[middle:])
