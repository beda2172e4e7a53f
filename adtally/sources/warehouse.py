"""Read declared tables from their configured locations."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.errors import ConfigError
from adtally.functions.dates import timestamp_literal
from adtally.functions.text import quoted
from adtally.operators.coercion import coerce
from adtally.operators.frames import literal_frame
from adtally.operators.revisions import current_rows
from adtally.runtime.files import exists, footprint, is_file, join_path, read_text
from adtally.sources.connections import Connection
from adtally.sources.tables import COMPACTED_LOGS, Table

logger = logging.getLogger(__name__)

# Prefix that marks a location as a catalog namespace or table rather than a filesystem path.
CATALOG = "catalog:"

# Marker file in a compacted table that stores the source log's footprint at the last compaction.
COMPACTED_FROM = "_COMPACTED_FROM"


@dataclass(frozen=True)
class Locations:
    """Root directories of the three layers. Table ``name`` is at ``<directory>/<name>.parquet``.

    A layer configured as ``catalog:<namespace>`` resolves to ``<namespace>.<name>`` instead.

    Attributes:
        source: Raw data delivered by the ad platforms. Read-only.
        gold: The curated tables.
        staging: Intermediate batches between source and gold; required only for loads.
        paths: Full path overrides, by table name, for tables outside their layer's directory.
        connections: Connections, by table name, for tables not stored as Parquet in these
            directories.
        use_compacted: Whether checks and reports read current source rows from the last
            compaction instead of the delivery logs. Loads always read the logs.
    """

    source: str
    gold: str
    staging: str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)
    connections: Mapping[str, Connection] = field(default_factory=dict)
    use_compacted: bool = False

    @classmethod
    def in_one_folder(cls, directory: str | PathLike) -> Locations:
        """Use a single directory for source and curated tables, with no staging layer."""
        return cls(str(directory), str(directory))

    def path(self, table: Table) -> str:
        """Return the location of a source or curated table."""
        layer_root = self.gold if table.curated else self.source
        return self.paths.get(table.name) or _table_location(layer_root, table.name)

    def connection(self, table: Table) -> Connection | None:
        """Return the table's connection, or None if it is read as Parquet from its path."""
        name = catalog_name(self.path(table))
        return self.connections.get(table.name) or (name and Connection(table=name))

    def catalog_name(self, table: Table) -> str | None:
        """Return the table's name in the session catalog, or None if it is not a catalog table."""
        connection = self.connection(table)
        return connection and connection.table

    def staging_path(self, name: str) -> str:
        """Return the location of the staging table ``name``."""
        if self.staging is None:
            raise ConfigError("this job needs a staging location")
        return _table_location(self.staging, f"staged_{name}")


def catalog_name(path: str) -> str | None:
    """Extract the namespace or table from a catalog location; return None for a plain path."""
    return path.removeprefix(CATALOG) if path.startswith(CATALOG) else None


def _table_location(layer: str, name: str) -> str:
    return (
        f"{layer}.{quoted(name)}"
        if catalog_name(layer)
        else join_path(layer, f"{name}.parquet")
    )


# A plain path is shorthand for one directory containing both source and curated tables.
LocationsLike = Locations | str


class Warehouse:
    """Reads tables from a set of locations, always applying their declared schemas.

    If ``as_of`` is set, source rows loaded after that timestamp are filtered out.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: LocationsLike,
        as_of: datetime | None = None,
    ) -> None:
        self.spark = spark
        self.locations = (
            locations
            if isinstance(locations, Locations)
            else Locations.in_one_folder(locations)
        )
        self.as_of = as_of

    def has(self, table: Table) -> bool:
        """Return whether the table exists. Non-catalog connections are assumed to exist."""
        if name := self.locations.catalog_name(table):
            return self.spark.catalog.tableExists(name)
        has_connection = table.name in self.locations.connections
        return has_connection or exists(self.spark, self.locations.path(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table as stored. A curated table that does not exist yet is read as empty."""
        connection = self.locations.connection(table)
        if not connection:
            df = read_table(self.spark, self.locations.path(table), table)
        elif table.curated and not self.has(table):
            df = literal_frame(self.spark, [], table.ddl)
        else:
            df = connection.open(self.spark.read, table)
        if (
            self.as_of is not None
            and not table.curated
            and "loaded_at" in table.columns
        ):
            return df.where(F.col("loaded_at") <= timestamp_literal(self.as_of))
        return df

    def typed(self, table: Table) -> DataFrame:
        """Read the table and parse amount and date strings; unparseable values become null."""
        return coerce(self.read(table), table.text_tags)

    def current(self, table: Table) -> DataFrame:
        """Return a delivery log's typed rows, deduplicated to the latest revision per record."""
        if not self.locations.use_compacted or self.as_of is not None:
            return current_rows(self.typed(table))
        if not self.has(COMPACTED_LOGS[table]):
            raise ConfigError(f"'{table.name}' has not been compacted yet")
        marker_path = join_path(
            self.locations.path(COMPACTED_LOGS[table]), COMPACTED_FROM
        )
        if read_text(self.spark, marker_path) != self.footprint(table):
            logger.warning("%s has changed since it was last compacted", table.name)
        return self.typed(COMPACTED_LOGS[table])

    def footprint(self, table: Table) -> str:
        """Return the table's file count and size, or an empty string if it uses a connection."""
        connection = self.locations.connection(table)
        return "" if connection else footprint(self.spark, self.locations.path(table))

    def stream(
        self, table: Table, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read a source table as a stream of incoming files."""
        reader = self.spark.readStream.options(**(options or {}))
        if connection := self.locations.connection(table):
            return connection.open(reader, table)
        path = self.locations.path(table)
        if is_file(self.spark, path):
            # File streams require a directory or a glob, so convert the file name to a glob.
            path = re.sub(r"[^/]+\Z", r"{\g<0>}", path)
        return (
            reader.schema(table.ddl).parquet(path).select(*map(quoted, table.columns))
        )


class Snapshot(Warehouse):
    """A warehouse scoped to a single run that lists each source's files only once.

    Every step of the run sees the same source data, even if new files arrive. Curated tables are
    always re-read because the run modifies them. Compacted logs are not used: they may be missing
    days that the run finds in the logs and treats as complete.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        uncompacted_locations = replace(warehouse.locations, use_compacted=False)
        super().__init__(warehouse.spark, uncompacted_locations, warehouse.as_of)
        self._sources: dict[Table, DataFrame] = {}

    def read(self, table: Table) -> DataFrame:
        if table.curated:
            return super().read(table)
        if table not in self._sources:
            self._sources[table] = super().read(table)
        return self._sources[table]


def read_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the Parquet table at ``path``: a single file, a directory or a partitioned directory."""
    if table.curated and not exists(spark, path):
        return literal_frame(spark, [], table.ddl)
    return (
        spark.read.schema(table.ddl).parquet(path).select(*map(quoted, table.columns))
    )
