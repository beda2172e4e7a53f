"""Curated tables stored as plain partitioned Parquet and updated at partition granularity."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.errors import ConfigError, DataLossError
from adtally.operators.frames import literal_frame
from adtally.operators.upsert import may_share_keys, upsert_rows
from adtally.runtime import files
from adtally.sinks.partitions import rebalance_for_write, overwrite_partitions
from adtally.sinks.targets import Extent, Target
from adtally.sources.tables import Table
from adtally.sources.warehouse import Warehouse, read_table

_BUCKET = "key_bucket"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Part of the storage layout: a table written with one bucket count cannot be updated with another.
# It does not limit parallelism, because a large bucket is written and read by many tasks.
_BUCKETS = 8

# Recovery marker that lists the existing partitions while a rewrite is in progress.
_UNFINISHED_REWRITE = "UNFINISHED_REWRITE"

# Prefix of the directory where Spark stages completed partitions until an overwrite commits.
_SPARK_STAGING = ".spark-staging-"

# Holds an append's uncommitted files. The next append would commit any left by a failed one.
_PENDING_APPEND = "_temporary"


class CuratedTable(Target):
    """A path-based curated table.

    The table is partitioned by date if the date is part of its key, and by a hash of the key
    otherwise. An update reads the affected partitions and writes them once. For a daily table the
    cost is independent of history length; other tables are in practice fully rewritten. Spark's
    dynamic partition overwrite commits only after every task has succeeded, so a failed job or a
    lost executor leaves the table unchanged.

    With a ``writer_id``, a batch is appended if its keys do not overlap those stored for its dates.
    """

    def __init__(
        self, spark: SparkSession, path: str, table: Table, writer_id: str | None = None
    ) -> None:
        super().__init__(spark, table, writer_id)
        self.path = path
        self._partition_name = table.dated_by if table.is_daily else _BUCKET

    @classmethod
    def of(
        cls, warehouse: Warehouse, table: Table, writer_id: str | None = None
    ) -> CuratedTable:
        """Open the table at its configured warehouse path."""
        if warehouse.locations.catalog_name(table):
            raise ConfigError(
                f"'{table.name}' is a catalog table, which is read-only for this job"
            )
        if table.name in warehouse.locations.connections:
            raise ConfigError(
                f"'{table.name}' is reached by a connection, which is read-only"
            )
        return cls(warehouse.spark, warehouse.locations.path(table), table, writer_id)

    @property
    def partition(self) -> Column:
        """The row's partition value, in the string form that :meth:`read_partitions` accepts."""
        return F.coalesce(
            self._partition_value().cast("string"), F.lit(_NULL_PARTITION)
        )

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist yet."""
        return read_table(self.spark, self.path, self.table)

    def read_partitions(self, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions without listing the files of any other partition."""
        paths = [
            self._folder(name)
            for name in sorted(self._stored_partitions() & {*partitions})
        ]
        if not paths:
            return literal_frame(self.spark, [], self.table.ddl)
        reader = self.spark.read.schema(self.table.ddl).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.table.columns)

    def stored_days(self) -> set[date]:
        """Return the partition dates of a table keyed by date."""
        return set(
            map(date.fromisoformat, self._stored_partitions() - {_NULL_PARTITION})
        )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, without checking for duplicate keys."""
        self._stored_partitions()  # Raises if the table has a different partition layout.
        partitioned = self._conform(df).withColumn(
            self._partition_name, self._partition_value()
        )
        rebalanced = rebalance_for_write(partitioned, self._partition_name)
        overwrite_partitions(rebalanced, self._partition_name).parquet(self.path)

    def rewrite_partitions(self, df: DataFrame) -> None:
        """Like :meth:`replace_partitions`, for rows derived from the table's existing data.

        That data cannot be reloaded from a source, so a marker is kept for :meth:`finish_rewrite`.
        """
        self._write_note(_UNFINISHED_REWRITE, self._stored_partitions())
        self.replace_partitions(df)
        self._write_note(_UNFINISHED_REWRITE, ())

    def finish_rewrite(self) -> None:
        """Recover partitions deleted by an interrupted rewrite from Spark's staging directory."""
        expected_partitions = set(self._read_note(_UNFINISHED_REWRITE))
        if not expected_partitions:
            return
        for name in sorted(expected_partitions - self._stored_partitions()):
            staging_dir = files.find_latest_folder(
                self.spark, self.path, _SPARK_STAGING
            )
            staged = staging_dir and files.join_path(
                staging_dir, f"{self._partition_name}={name}"
            )
            if not staged or not files.exists(self.spark, staged):
                raise DataLossError(
                    f"an interrupted write lost {self._folder(name)}; restore it, or accept the "
                    f"loss by emptying the file _{_UNFINISHED_REWRITE} beside it"
                )
            files.commit_path(self.spark, staged, self._folder(name))
        self._write_note(_UNFINISHED_REWRITE, ())

    def _upsert(self, batch: DataFrame, stats: Extent) -> None:
        if stats.partitions.isdisjoint(self._stored_partitions()):
            self.replace_partitions(batch)
            return
        existing_df = self.read_partitions(stats.partitions)
        if self._can_append() and not may_share_keys(
            existing_df, batch, self.table.keys
        ):
            rebalanced = rebalance_for_write(batch, self._partition_name)
            rebalanced.write.mode("append").partitionBy(self._partition_name).parquet(
                self.path
            )
        else:
            self.rewrite_partitions(upsert_rows(existing_df, batch, self.table.keys))

    def _can_append(self) -> bool:
        """Return whether appending is safe. Only named writers record all their dates for retry."""
        if not (self._writer and self.table.is_daily):
            return False
        return not files.exists(self.spark, files.join_path(self.path, _PENDING_APPEND))

    def _replace_days(self, batch: DataFrame, stats: Extent) -> None:
        self.replace_partitions(batch)

    def _replace_all(self, batch: DataFrame, stats: Extent) -> None:
        """Overwrite all buckets, clearing those without new rows, which dynamic overwrite skips."""
        if self.table.is_daily:
            raise ConfigError(
                f"'{self.table.name}' is keyed by day, so replace its days instead"
            )
        self.replace_partitions(batch)
        for name in self._stored_partitions() - stats.partitions:
            batch.limit(0).write.mode("overwrite").parquet(self._folder(name))

    def _latest_day(self, before: date | None) -> date | None:
        if not self.table.is_daily:
            return super()._latest_day(before)
        return max(
            (day for day in self.stored_days() if not before or day < before),
            default=None,
        )

    def _partition_value(self) -> Column:
        if self.table.is_daily:
            return F.col(self.table.dated_by)
        key_cols = [F.col(key).cast(self.table.columns[key]) for key in self.table.keys]
        return F.pmod(F.xxhash64(*key_cols), F.lit(_BUCKETS))

    def _folder(self, partition: str) -> str:
        return files.join_path(self.path, f"{self._partition_name}={partition}")

    def _stored_partitions(self) -> set[str]:
        """Return the existing partition values. Raise if the table has a different layout."""
        prefix = f"{self._partition_name}="
        entries = files.list_data(self.spark, self.path)
        if not all(entry.startswith(prefix) for entry in entries):
            raise ConfigError(
                f"{self.path} is not partitioned by {self._partition_name}; "
                "copy it into a new gold location with the 'adopt' command first"
            )
        return {entry.removeprefix(prefix) for entry in entries}

    def _read_note(self, name: str) -> list[str]:
        return files.read_text(
            self.spark, files.join_path(self.path, f"_{name}")
        ).split()

    def _write_note(self, name: str, values: Iterable[str]) -> None:
        marker_path = files.join_path(self.path, f"_{name}")
        files.write_text(self.spark, marker_path, "\n".join(sorted(values)))
