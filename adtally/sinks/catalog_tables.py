"""Curated tables in the session catalog, loaded without changing their existing layout."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager, nullcontext
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.text import quoted
from adtally.operators.frames import union_by_name
from adtally.operators.joins import lookup
from adtally.plans.window import LoadWindow
from adtally.runtime.scratch import recovery_table
from adtally.sinks.curated import CuratedTable
from adtally.sinks.partitions import rebalance_for_write
from adtally.sinks.targets import Extent, Target
from adtally.sources.tables import Table
from adtally.sources.warehouse import Warehouse

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
_NO_DAY = "none"
_overwrite_mode_lock = Lock()


def open_target(
    warehouse: Warehouse, table: Table, writer_id: str | None = None
) -> Target:
    """Return the catalog-backed or path-based target for a curated table."""
    if warehouse.locations.catalog_name(table):
        return CatalogTable(warehouse, table, writer_id)
    return CuratedTable.of(warehouse, table, writer_id)


class CatalogTable(Target):
    """A curated table accessed by catalog name. Loads keep its format, schema and partitioning.

    If the table is partitioned by the date column in its key, a load rewrites only the affected
    dates; otherwise it rewrites the whole table. Undeclared columns are null in loaded rows. A
    missing table is created on the first load. Recovery markers are stored as table properties.
    """

    def __init__(
        self, warehouse: Warehouse, table: Table, writer_id: str | None = None
    ) -> None:
        super().__init__(warehouse.spark, table, writer_id)
        self.name = warehouse.locations.catalog_name(table)
        self._warehouse = warehouse

    @property
    def partition(self) -> Column:
        """The row's date key as a string, or a placeholder if it has none."""
        date_col = F.col(self.table.dated_by) if self.table.is_daily else F.lit(None)
        return F.coalesce(date_col.cast("string"), F.lit(_NO_DAY))

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist yet."""
        return self._warehouse.read(self.table)

    def _upsert(self, batch: DataFrame, stats: Extent) -> None:
        self._replace_matching(batch, batch.select(*self.table.keys), stats)

    def _replace_days(self, batch: DataFrame, stats: Extent) -> None:
        self._replace_matching(
            batch, batch.select(self.table.dated_by).distinct(), stats
        )

    def _replace_all(self, batch: DataFrame, stats: Extent) -> None:
        self._overwrite(batch, "static")

    def _replace_matching(
        self, batch: DataFrame, keys_df: DataFrame, stats: Extent
    ) -> None:
        """Replace the existing rows that match ``keys_df`` with the batch."""
        if not stats.rows:
            return
        target = self._stored()
        date_col = self.table.dated_by
        partition_cols = {name.lower() for name in self._partitioning()}
        by_date = (
            date_col.lower()
            in partition_cols
            <= {name.lower() for name in keys_df.columns}
        )
        if by_date:
            null_date_match = F.col(date_col).isNull() & F.lit(
                _NO_DAY in stats.partitions
            )
            target = target.where(
                LoadWindow.of_days(stats.days).holds_row(date_col) | null_date_match
            )
        merged = union_by_name(
            [lookup(target, keys_df, keys_df.columns, "left_anti"), batch]
        )
        # On a full overwrite, Spark truncates the table before it reads the new rows.
        with (
            nullcontext(merged) if by_date else recovery_table(merged, self.table.name)
        ) as df:
            self._overwrite(df, "dynamic" if by_date else "static")

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        source_cols = {name.lower(): F.col(quoted(name)) for name in df.columns}
        target_cols = self._stored().columns
        exprs = [
            source_cols.get(name.lower(), F.lit(None)).alias(name)
            for name in target_cols
        ]
        rebalanced = rebalance_for_write(df.select(exprs), *self._partitioning())
        with _overwrite_mode(self.spark, mode):
            rebalanced.write.insertInto(self.name, overwrite=True)

    def _stored(self) -> DataFrame:
        """Return the table with all of its columns, creating it if it does not exist."""
        if not self.spark.catalog.tableExists(self.name):
            partition_cols = [self.table.dated_by] if self.table.is_daily else []
            self.read().write.partitionBy(*partition_cols).saveAsTable(self.name)
        return self.spark.table(self.name)

    def _partitioning(self) -> list[str]:
        return [
            col.name
            for col in self.spark.catalog.listColumns(self.name)
            if col.isPartition
        ]

    def _read_note(self, name: str) -> list[str]:
        if not self.spark.catalog.tableExists(self.name):
            return []
        properties = self.spark.sql(
            "SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": self.name}
        )
        return dict(properties.collect()).get(_property_key(name), "").split()

    def _write_note(self, name: str, values: Iterable[str]) -> None:
        self._stored()
        if property_value := " ".join(sorted(values)):
            clause = f"SET TBLPROPERTIES ('{_property_key(name)}' = '{property_value}')"
        else:
            clause = f"UNSET TBLPROPERTIES IF EXISTS ('{_property_key(name)}')"
        self.spark.sql(f"ALTER TABLE IDENTIFIER(:name) {clause}", {"name": self.name})


def _property_key(marker_name: str) -> str:
    return f"adtally.{marker_name.lower()}"


@contextmanager
def _overwrite_mode(spark: SparkSession, mode: str) -> Iterator[None]:
    """Temporarily set the overwrite mode under a lock, as inserts only read it from the session."""
    with _overwrite_mode_lock:
        previous_mode = spark.conf.get(_OVERWRITE_MODE)
        spark.conf.set(_OVERWRITE_MODE, mode)
        try:
            yield
        finally:
            spark.conf.set(_OVERWRITE_MODE, previous_mode)
