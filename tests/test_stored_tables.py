"""Tests for staging tables, curated tables and scratch storage."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adtally.errors import ConfigError, DataLossError, DuplicateKeyError
from adtally.operators.frames import literal_frame
from adtally.runtime.scratch import materialize, new_scratch_path, temporary_table
from adtally.sinks.curated import CuratedTable
from adtally.sinks.partitions import overwrite_partitions
from adtally.sinks.staging import read_staged, stage
from adtally.sources.tables import Table
from tests.support import get_file_mtimes, to_sorted_rows, settings

COLUMNS = {"label": "string", "report_date": "date", "n": "bigint"}
DAILY_TABLE = Table("daily", COLUMNS, ("label", "report_date"), curated=True)
PER_LABEL_TABLE = Table("per_label", COLUMNS, ("label",), curated=True)
DAY_1, DAY_2, DAY_3 = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def rows(spark):
    return lambda *values: literal_frame(spark, values, DAILY_TABLE.ddl)


@pytest.fixture
def daily(spark, tmp_path):
    return CuratedTable(spark, str(tmp_path / "daily"), DAILY_TABLE)


def test_missing_table_reads_as_empty(daily):
    assert (daily.read().columns, daily.read().count()) == (list(COLUMNS), 0)
    assert daily.loaded_through() is None


def test_upsert_merges_rows_and_is_idempotent(daily, rows):
    daily.upsert(
        rows(("a", DAY_1, 1), ("a", DAY_2, 2), ("", DAY_2, 3), (None, DAY_2, 4))
    )
    batch_df = rows(
        (None, DAY_2, 40), ("b", DAY_2, 50), ("a", DAY_3, 60), ("a", None, 70)
    )
    for _ in range(2):
        assert daily.upsert(batch_df) == 4
        assert to_sorted_rows(daily.read().select("n")) == [
            (n,) for n in (1, 2, 3, 40, 50, 60, 70)
        ]
    assert daily.loaded_through() == DAY_3


def test_upsert_does_not_rewrite_other_partitions(daily, rows):
    daily.upsert(rows(("a", DAY_1, 1)))
    mtimes_before = get_file_mtimes(daily.path)
    daily.upsert(rows(("a", DAY_2, 2)))
    daily.upsert(rows())
    assert mtimes_before.items() < get_file_mtimes(daily.path).items()


def test_upsert_replaces_rows_across_dates_when_key_excludes_date(
    spark, tmp_path, rows
):
    table = CuratedTable(spark, str(tmp_path / "table"), PER_LABEL_TABLE)
    table.replace_partitions(rows(("a", DAY_1, 1), ("a", DAY_2, 2), ("b", DAY_1, 3)))
    table.upsert(rows(("a", DAY_3, 4)))
    assert to_sorted_rows(table.read()) == [("a", DAY_3, 4), ("b", DAY_1, 3)]
    assert table.loaded_through() == DAY_3


def test_narrower_key_type_maps_to_same_partition(spark, tmp_path):
    table_spec = Table("per_n", COLUMNS, ("n",), curated=True)
    table = CuratedTable(spark, str(tmp_path / "table"), table_spec)
    for label, key_type in (("old", "bigint"), ("new", "int")):
        ddl = f"n {key_type}, report_date date, label string"
        table.upsert(literal_frame(spark, [(n, DAY_1, label) for n in range(9)], ddl))
    assert to_sorted_rows(table.read()) == [("new", DAY_1, n) for n in range(9)]


def test_upsert_rejects_duplicate_keys_before_writing(daily, rows):
    daily.upsert(rows(("a", DAY_1, 1)))
    mtimes_before = get_file_mtimes(daily.path)
    with pytest.raises(DuplicateKeyError, match="1 key"):
        daily.upsert(rows((None, DAY_2, 1), (None, DAY_2, 1), ("a", DAY_1, 9)))
    assert get_file_mtimes(daily.path) == mtimes_before


def test_task_failure_leaves_table_unchanged(daily, rows):
    daily.upsert(rows(("a", DAY_1, 1)))
    failing_df = rows(("a", DAY_1, 2), ("a", DAY_2, 3)).withColumn(
        "n", F.when(F.col("n") == 3, F.raise_error("lost")).otherwise(F.col("n"))
    )
    with pytest.raises(PySparkException, match="lost"):
        daily.upsert(failing_df)
    assert (to_sorted_rows(daily.read()), daily.loaded_through()) == (
        [("a", DAY_1, 1)],
        DAY_1,
    )


def test_interrupted_commit_does_not_advance_high_water_mark(daily, rows, monkeypatch):
    daily.upsert(rows(("a", DAY_1, 1)))
    batch_df = rows(("a", DAY_2, 2), ("a", DAY_3, 3))
    original_replace_partitions = daily.replace_partitions

    def write_last_partition_and_fail(merged_df):
        original_replace_partitions(merged_df.where("n = 3"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(daily, "replace_partitions", write_last_partition_and_fail)
        daily.upsert(batch_df)
    assert daily.loaded_through() == DAY_1
    daily.upsert(rows(("b", DAY_1, 0)))
    assert daily.loaded_through() == DAY_1
    daily.upsert(batch_df)
    assert (daily.read().count(), daily.loaded_through()) == (4, DAY_3)


@pytest.mark.parametrize(
    "declared", [DAILY_TABLE, PER_LABEL_TABLE], ids=lambda table: table.name
)
def test_recovers_rows_after_interrupted_partition_swap(
    spark, tmp_path, rows, monkeypatch, declared
):
    table = CuratedTable(spark, str(tmp_path), declared)
    table.upsert(rows(*((str(n), DAY_1, n) for n in range(20))))

    def fail_during_partition_swap(merged_df):
        CuratedTable(
            spark, str(tmp_path / ".spark-staging-1"), declared
        ).replace_partitions(merged_df)
        for partition in tmp_path.glob("*=*"):
            shutil.rmtree(partition)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(table, "replace_partitions", fail_during_partition_swap)
        table.upsert(rows(*((str(n), DAY_1, -n) for n in range(10, 60))))
    table.upsert(rows(("next", DAY_2, 99)))
    assert to_sorted_rows(table.read().select("n")) == [
        (n,) for n in (*range(-59, -9), *range(10), 99)
    ]


def test_unrecoverable_partition_blocks_further_writes(daily, rows, monkeypatch):
    daily.upsert(rows(("a", DAY_1, 1)))

    def delete_partition_and_fail(_):
        shutil.rmtree(f"{daily.path}/report_date={DAY_1}")
        raise OSError

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(daily, "replace_partitions", delete_partition_and_fail)
        daily.upsert(rows(("b", DAY_1, 2)))
    with pytest.raises(DataLossError, match=str(DAY_1)):
        daily.upsert(rows(("b", DAY_2, 3)))


def test_spark_overwrite_uses_staging_directory_expected_by_recovery(daily, rows):
    table_path = daily.path

    def add_staging_dir_count(batches):
        for batch in batches:
            yield batch.set_column(
                2, "n", [len(list(Path(table_path).glob(".spark-staging-*")))]
            )

    staging_count_df = rows(("a", DAY_1, 0)).mapInArrow(
        add_staging_dir_count, DAILY_TABLE.ddl
    )
    overwrite_partitions(staging_count_df, "report_date").parquet(table_path)
    assert to_sorted_rows(daily.read()) == [("a", DAY_1, 1)]


def test_replace_all_clears_buckets_absent_from_batch(spark, tmp_path, rows):
    table = CuratedTable(spark, str(tmp_path / "table"), PER_LABEL_TABLE)
    table.replace_all(rows(*((str(n), DAY_1, n) for n in range(20))))
    for replacement_rows in ([("3", DAY_2, -3)], [], [("new", DAY_1, 0)]):
        assert table.replace_all(rows(*replacement_rows)) == len(replacement_rows)
        assert to_sorted_rows(table.read()) == replacement_rows


def test_successful_rewrite_leaves_no_temporary_files(daily, rows):
    daily.upsert(rows(("a", DAY_1, 1)))
    daily.upsert(rows(("b", DAY_1, 2)))
    assert {Path(name).parent.name for name in get_file_mtimes(daily.path)} == {
        f"report_date={DAY_1}"
    }


def test_table_with_different_partition_layout_is_read_only(daily, rows):
    rows(("a", DAY_1, 1)).write.parquet(daily.path)
    assert daily.read().count() == 1
    for write in (daily.upsert, daily.replace_partitions):
        with pytest.raises(ConfigError, match="adopt"):
            write(rows(("a", DAY_2, 2)))


def test_upsert_rejects_missing_columns(daily, rows):
    with pytest.raises(ConfigError, match="lack n"):
        daily.upsert(rows(("a", DAY_1, 1)).drop("n"))


def test_large_partition_is_written_by_multiple_tasks(spark, daily):
    report_date = F.when(F.col("id") > 0, DAY_1).otherwise(DAY_2)
    skewed_df = spark.range(40_000, numPartitions=8).select(
        F.expr("sha1(string(id))"), report_date, "id"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        daily.replace_partitions(skewed_df.toDF(*COLUMNS))
    assert len(get_file_mtimes(f"{daily.path}/report_date={DAY_1}")) == 8
    assert len(get_file_mtimes(f"{daily.path}/report_date={DAY_2}")) == 1


@pytest.mark.parametrize(("mode", "kept"), [("overwrite", [2]), ("append", [1, 2])])
def test_stage_returns_current_batch_and_respects_write_mode(
    spark, tmp_path, rows, mode, kept
):
    path = str(tmp_path / "staged")
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        stage(rows(("a", DAY_1, 1)), path, mode)
        assert stage(rows(), path, mode).count() == 0
        batch_df = stage(rows(("a", DAY_2, 2)), path, mode)
    assert (batch_df.dtypes, to_sorted_rows(batch_df)) == (
        list(COLUMNS.items()),
        [("a", DAY_2, 2)],
    )
    assert [
        n for _, _, n in to_sorted_rows(read_staged(spark, path, batch_df.schema))
    ] == kept


def test_scratch_tables_use_session_checkpoint_directory(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "kept").inputFiles()
    )
    with temporary_table(spark.range(3), "fleeting") as temp_df:
        assert temp_df.count() == 3
    assert not list(Path(checkpoint_dir).glob("fleeting*"))


def test_scratch_path_requires_checkpoint_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "anything")
