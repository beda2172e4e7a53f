"""Sources other than Parquet in the source directory: catalog tables, other formats, warehouses."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from adtally.errors import ConfigError
from adtally.functions.text import quoted
from adtally.sources.tables import Table

# File formats that accept an explicit schema, with reader options that prevent malformed rows
# from being parsed as nulls and misaligned columns from being read under the wrong name.
_FILE_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {"mode": "FAILFAST", "header": "true", "enforceSchema": "false"},
}


@dataclass(frozen=True)
class Connection:
    """Connection settings for one source table.

    Attributes:
        table: Table name in the session catalog, such as ``lake.silver.engagement``.
        format: Spark data source used when ``table`` is not set; any on the classpath is supported.
        path: Location of the data, for data sources that take a path.
        options: Additional data source options.
    """

    table: str | None = None
    format: str = "parquet"
    path: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def open(
        self, reader: DataFrameReader | DataStreamReader, spec: Table
    ) -> DataFrame:
        """Read the source as a batch or a stream and cast it to the declared schema."""
        if self.table:
            df = reader.options(**self.options).table(self.table)
        else:
            if self.format in _FILE_OPTIONS:
                reader = reader.schema(spec.ddl).options(**_FILE_OPTIONS[self.format])
            df = reader.format(self.format).options(**self.options).load(self.path)
        source_cols = {name.lower() for name in df.columns}
        if missing := [
            name for name in spec.columns if name.lower() not in source_cols
        ]:
            raise ConfigError(f"the source of '{spec.name}' lacks {', '.join(missing)}")
        return df.select(
            [
                F.col(quoted(name)).cast(dtype).alias(name)
                for name, dtype in spec.columns.items()
            ]
        )
