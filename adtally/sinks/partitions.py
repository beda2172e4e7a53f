"""Partitioned writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter


def overwrite_partitions(rows: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``rows`` (dynamic mode)."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*columns)


def overwrite_table(rows: DataFrame, *columns: str) -> DataFrameWriter:
    """Return a writer that overwrites the entire partitioned table with ``rows`` (static mode)."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*columns)


def rebalance_for_write(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance rows so a small partition yields one file and a large one evenly sized files."""
    return rows.hint("rebalance", *columns)
