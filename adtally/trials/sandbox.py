"""Helpers for running jobs in an isolated sandbox warehouse."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.config.reader import read_packaged_config
from adtally.functions.dates import date_literal
from adtally.jobs.recovery import adopt
from adtally.plans.load_config import Dataset, parse_datasets, select_datasets
from adtally.runtime.files import join_path
from adtally.runtime.scratch import new_scratch_path
from adtally.sinks.curated import CuratedTable
from adtally.sources.tables import BUILT_IN_TABLES, Table
from adtally.sources.warehouse import Locations, Warehouse, LocationsLike


def create_sandbox(
    spark: SparkSession,
    where: LocationsLike,
    tables_to_copy: Collection[Table] = (),
    empty: Collection[Table] = (),
    declared: Mapping[str, Table] = BUILT_IN_TABLES,
) -> Warehouse:
    """Create a sandbox warehouse with its own staging and gold directories.

    Writable tables are either copied from ``where`` (``tables_to_copy``) or start with no data
    (``empty``). All other ``declared`` tables are read from their original locations.
    """
    base_warehouse = Warehouse(spark, where)
    base_locations = base_warehouse.locations
    writable_names = {table.name for table in (*tables_to_copy, *empty)}
    sandbox_dir = new_scratch_path(spark, "trial")
    locations = Locations(
        base_locations.source,
        gold=join_path(sandbox_dir, "gold"),
        staging=join_path(sandbox_dir, "staging"),
        paths={
            name: base_locations.path(table)
            for name, table in declared.items()
            if name not in writable_names
        },
        connections={
            name: conn
            for name, conn in base_locations.connections.items()
            if name not in writable_names
        },
    )
    sandbox = Warehouse(spark, locations)
    adopt(base_warehouse, sandbox, tables_to_copy)
    return sandbox


def daily_dataset(name: str) -> Dataset:
    """Return the named dataset from the packaged daily load config."""
    (dataset,) = select_datasets(
        parse_datasets(read_packaged_config("daily_load")), [name]
    )
    return dataset


def latest_partition_date(warehouse: Warehouse, table: Table) -> date | None:
    """Return the date of the latest partition directory, or None if not keyed by date."""
    if not table.is_daily:
        return None
    return max(CuratedTable.of(warehouse, table).stored_days(), default=date.min)


def deduplicate_loaded_rows(df: DataFrame, watermark: date | None) -> DataFrame:
    """Deduplicate a table, using its pre-load :func:`latest_partition_date` as ``watermark``.

    A load never writes duplicate keys, so rows after the watermark can skip the shuffle.
    """
    if watermark is None:
        return df.distinct()
    is_new = (F.col("report_date") > date_literal(watermark)).eqNullSafe(True)
    return df.where(~is_new).distinct().unionByName(df.where(is_new))
