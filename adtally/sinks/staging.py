"""Staging tables that store typed batches before they are merged into a curated table."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtally.errors import ConfigError
from adtally.operators.frames import literal_frame
from adtally.runtime.files import exists, join_path
from adtally.sources.warehouse import catalog_name

WRITE_MODES = ("overwrite", "append")

_BATCH = "staged_batch"


def check_write_mode(mode: str) -> str:
    """Validate that ``mode`` is one of :data:`WRITE_MODES` and return it."""
    if mode not in WRITE_MODES:
        raise ConfigError(f"write mode '{mode}' is not one of {', '.join(WRITE_MODES)}")
    return mode


def stage(rows: DataFrame, path: str, mode: str) -> DataFrame:
    """Write one batch to the staging table at ``path`` and read that batch back.

    ``overwrite`` replaces the whole table and ``append`` keeps earlier batches. Each batch has its
    own partition, so data left by an interrupted run is never mistaken for the current batch.
    """
    batch_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    writer = (
        rows.withColumn(_BATCH, F.lit(batch_id))
        .write.mode(check_write_mode(mode))
        .option("partitionOverwriteMode", "static")
        .partitionBy(_BATCH)
    )
    save(writer, path)
    spark = rows.sparkSession
    batch_path = join_path(path, f"{_BATCH}={batch_id}")
    if table_name := catalog_name(path):
        return spark.table(table_name).where(F.col(_BATCH) == batch_id).drop(_BATCH)
    if not exists(spark, batch_path):
        return literal_frame(spark, [], rows.schema.toNullable().toDDL())
    return spark.read.schema(rows.schema).parquet(batch_path)


def read_staged(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all batches in the staging table."""
    name = catalog_name(path)
    return (
        spark.table(name) if name else spark.read.schema(schema).parquet(path)
    ).drop(_BATCH)


def save(writer: DataFrameWriter, path: str) -> None:
    """Save as a catalog table if ``path`` refers to one; otherwise write Parquet to ``path``."""
    if table_name := catalog_name(path):
        writer.saveAsTable(table_name)
    else:
        writer.parquet(path)
