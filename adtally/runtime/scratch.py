"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Whatever is kept there outlives the loss of any executor.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from adtally.errors import ConfigError
from adtally.runtime.files import join_path, resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, for data that must outlive the call."""
    return join_path(_shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    path = new_scratch_path(spark, purpose)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def materialize(
    frame: DataFrame, purpose: str, parent_dir: str | None = None
) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage and gives the planner accurate size statistics. The table is written
    under ``parent_dir`` if given; otherwise it is left in the shared directory.
    """
    spark = frame.sparkSession
    path = (
        join_path(parent_dir, purpose)
        if parent_dir
        else new_scratch_path(spark, purpose)
    )
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def temporary_table(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table on exit."""
    with temporary_folder(frame.sparkSession, purpose) as temp_dir:
        yield materialize(frame, purpose, temp_dir)


@contextmanager
def recovery_table(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`temporary_table`, but on failure keep the table and add its path to the error."""
    recovery_dir = new_scratch_path(frame.sparkSession, purpose)
    materialized_df = materialize(frame, "rows", recovery_dir)
    try:
        yield materialized_df
    except Exception as error:
        error.add_note(f"the rows are saved in {join_path(recovery_dir, 'rows')}")
        raise
    file_system, hadoop_path = resolve_hadoop_path(frame.sparkSession, recovery_dir)
    file_system.delete(hadoop_path, True)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ConfigError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="adtally-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()
