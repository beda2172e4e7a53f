"""Storage-independent interface for loading curated tables."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtally.errors import ConfigError, DuplicateKeyError
from adtally.plans.window import LoadWindow
from adtally.sources.tables import Table

logger = logging.getLogger(__name__)


class Extent(NamedTuple):
    """A batch's row count, partitions and dates. Both sets are bounded by the date range."""

    rows: int
    partitions: set[str]
    days: set[date]


class Target(ABC):
    """A curated table that is loaded in batches. Only one job may write to it at a time.

    A batch is read more than once, so it should be materialized. If it contains duplicate keys,
    :class:`DuplicateKeyError` is raised before anything is written. Callers that guarantee unique
    keys can skip this check by passing the stats from :meth:`observed`.

    A write spanning multiple dates is not atomic, so its new dates are kept in a recovery marker
    until it completes, and the next load retries them if it does not. Each writer that loads only
    its own subset of the table has a separate marker, identified by ``writer_id``.
    """

    def __init__(
        self, spark: SparkSession, table: Table, writer_id: str | None = None
    ) -> None:
        self.spark = spark
        self.table = table
        self._writer = writer_id
        self._days_note = (
            f"UNFINISHED_DAYS_{writer_id}" if writer_id else "UNFINISHED_DAYS"
        )

    @property
    @abstractmethod
    def partition(self) -> Column:
        """The partition that must be rewritten to update a row."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist yet."""

    def finish_rewrite(self) -> None:
        """Recover from an interrupted write if the storage layer does not do so itself."""

    def first_unfinished_day(self) -> date | None:
        """Return the earliest date of an incomplete write, if any."""
        first_pending = min(self._unfinished_days(), default=None)
        if first_pending:
            logger.warning(
                "%s: a load from %s on did not finish", self.table.name, first_pending
            )
        return first_pending

    def loaded_through(self) -> date | None:
        """Return the high-water mark: the latest stored date before any incomplete one, or None."""
        return (
            self._latest_day(self.first_unfinished_day())
            if self.table.is_dated
            else None
        )

    def observed(self, df: DataFrame) -> tuple[DataFrame, Callable[[], Extent]]:
        """Return ``df`` with an observation attached, and a getter for its stats once written."""
        observation = Observation()
        return df.observe(observation, *self._measures()), lambda: _parse_batch_stats(
            **observation.get
        )

    def upsert(self, batch: DataFrame, stats: Extent | None = None) -> int:
        """Upsert the batch by key and return its row count."""
        return self._publish(self._upsert, batch, stats)

    def replace_days(self, batch: DataFrame, stats: Extent | None = None) -> int:
        """Like :meth:`upsert`, but replace all existing rows for the dates in the batch."""
        if not self.table.is_daily:
            raise ConfigError(f"'{self.table.name}' is not keyed by day")
        return self._publish(self._replace_days, batch, stats)

    def replace_all(self, batch: DataFrame, stats: Extent | None = None) -> int:
        """Like :meth:`upsert`, but also delete rows whose keys are not in the batch."""
        return self._publish(self._replace_all, batch, stats)

    @abstractmethod
    def _upsert(self, batch: DataFrame, stats: Extent) -> None: ...

    @abstractmethod
    def _replace_days(self, batch: DataFrame, stats: Extent) -> None: ...

    @abstractmethod
    def _replace_all(self, batch: DataFrame, stats: Extent) -> None: ...

    @abstractmethod
    def _read_note(self, name: str) -> list[str]: ...

    @abstractmethod
    def _write_note(self, name: str, values: Iterable[str]) -> None: ...

    def _latest_day(self, before: date | None) -> date | None:
        loaded_df = LoadWindow(None, before or date.max).restrict(
            self.read(), self.table.dated_by
        )
        return loaded_df.agg(F.max(self.table.dated_by)).first()[0]

    def _publish(
        self,
        write: Callable[[DataFrame, Extent], None],
        batch: DataFrame,
        stats: Extent | None,
    ) -> int:
        batch = self._conform(batch)
        stats = stats or self._checked_extent(batch)
        self.finish_rewrite()
        with self._noting(stats.days):
            write(batch, stats)
        return stats.rows

    @contextmanager
    def _noting(self, days: set[date]) -> Iterator[None]:
        latest = (
            self._latest_day(None) if self.table.is_daily and not self._writer else None
        )
        pending_days = self._unfinished_days() | {
            day for day in days if day > (latest or date.min)
        }
        if pending_days:
            self._write_note(self._days_note, map(str, pending_days))
        yield
        if pending_days:
            max_day = max(days, default=date.min)
            self._write_note(
                self._days_note, (str(day) for day in pending_days if day > max_day)
            )

    def _unfinished_days(self) -> set[date]:
        return set(map(date.fromisoformat, self._read_note(self._days_note)))

    def _checked_extent(self, batch: DataFrame) -> Extent:
        agg_exprs = [(F.count("*") > 1).alias("_repeated")]
        if self.table.is_dated and not self.table.is_daily:
            agg_exprs.append(F.max(self.table.dated_by).alias(self.table.dated_by))
        keys_df = batch.groupBy(*self.table.keys).agg(*agg_exprs)
        duplicate_count, *metrics = keys_df.agg(
            F.count_if("_repeated"), *self._measures()
        ).first()
        if duplicate_count:
            raise DuplicateKeyError(self.table.name, self.table.keys, duplicate_count)
        return _parse_batch_stats(*metrics)

    def _measures(self) -> list[Column]:
        date_col = F.col(self.table.dated_by) if self.table.is_dated else F.lit(None)
        return [
            F.count("*").alias("rows"),
            F.collect_set(self.partition).alias("partitions"),
            F.collect_set(date_col.cast("date")).cast("array<string>").alias("days"),
        ]

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select, reorder and cast columns to match the declared schema."""
        if missing := [name for name in self.table.columns if name not in df.columns]:
            raise ConfigError(f"rows for '{self.table.name}' lack {', '.join(missing)}")
        return df.to(StructType.fromDDL(self.table.ddl))


def _parse_batch_stats(
    rows: int, partitions: Iterable[str], days: Iterable[str]
) -> Extent:
    return Extent(rows, set(partitions), set(map(date.fromisoformat, days)))
