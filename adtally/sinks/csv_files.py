"""CSV export with lossless round-tripping.

Files are UTF-8 with a header and use RFC 4180 quoting. Nulls are written as empty fields, empty
strings as ``""``, and decimals at full scale without scientific notation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from adtally.errors import ConfigError
from adtally.functions.text import format_decimal, quoted
from adtally.runtime.files import list_data
from adtally.sinks.partitions import (
    rebalance_for_write,
    overwrite_partitions,
    overwrite_table,
)
from adtally.sources.tables import Table

_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_daily_csv(df: DataFrame, path: str, keep_other_days: bool) -> None:
    """Write CSV partitioned by ``report_date``, overwriting the affected partitions or all of them.

    A full overwrite requires that the directory contain only ``report_date`` partitions.
    """
    unexpected = [
        x for x in list_data(df.sparkSession, path) if not x.startswith("report_date=")
    ]
    if unexpected and not keep_other_days:
        raise ConfigError(
            f"{path} holds more than an earlier export, such as '{unexpected[0]}'"
        )
    formatted_decimals = {
        field.name: format_decimal(df[quoted(field.name)], field.dataType)
        for field in df.schema
        if isinstance(field.dataType, DecimalType)
    }
    formatted_df = rebalance_for_write(df, "report_date").withColumns(
        formatted_decimals
    )
    overwrite = overwrite_partitions if keep_other_days else overwrite_table
    overwrite(formatted_df, "report_date").options(**_CSV_OPTIONS).csv(path)


def read_daily_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read the output of :func:`write_daily_csv` using the table's declared schema."""
    # The default nullValue is the empty string, which would also parse a quoted "" as null.
    reader = spark.read.schema(table.ddl).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex, multiLine="true", mode="FAILFAST"
    )
    return reader.csv(path).select(*table.columns)
