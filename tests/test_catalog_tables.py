"""Test loads that write staging and gold tables to the Spark session catalog."""

import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from adtally.jobs.load import run_load
from adtally.sinks.catalog_tables import CatalogTable
from adtally.sources.tables import GOLD_DISCREPANCY, GOLD_LINE, LOADED_TABLES
from adtally.sources.warehouse import Locations, Warehouse
from tests.support import get_file_mtimes, to_sorted_rows, write_tables
from tests.test_load_job import (
    DAILY_LOAD_CONFIG,
    TABLES,
    make_line_config,
    line_spend,
    load,
)


@pytest.fixture
def namespace(spark, tmp_path):
    name = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {name} LOCATION '{tmp_path / 'catalog'}'")
    return name


@pytest.fixture
def warehouse(spark, tmp_path, namespace):
    source = write_tables(tmp_path / "source", **TABLES)
    return Warehouse(
        spark, Locations(source, f"catalog:{namespace}", f"catalog:{namespace}")
    )


def create_gold_line(warehouse, *partition_columns, file_format="parquet"):
    df = Warehouse(warehouse.spark, warehouse.locations.source).read(GOLD_LINE)
    writer = df.select(F.lit("old").alias("note"), *reversed(df.columns)).write
    table_name = warehouse.locations.catalog_name(GOLD_LINE)
    writer.format(file_format).partitionBy(*partition_columns).saveAsTable(table_name)
    return table_name


@pytest.mark.parametrize(
    "partitioning", [["report_date"], [], ["report_date", "campaign_id"]]
)
def test_load_preserves_existing_table_definition(spark, warehouse, partitioning):
    table_name = create_gold_line(warehouse, *partitioning, file_format="orc")
    original_columns = spark.catalog.listColumns(table_name)
    assert [load(warehouse, "line")[0].staged_rows for _ in range(2)] == [2, 0]
    for _ in range(2):
        load(warehouse, "line", "2023-12-31", "2024-01-02")
        assert line_spend(warehouse) == [(1, 1, 1), (1, 9, 900), (2, 1, 2), (3, 1, 3)]
    assert to_sorted_rows(
        spark.table(table_name).where("note = 'old'").select("line_id")
    ) == [(9,)]
    assert spark.catalog.listColumns(table_name) == original_columns
    assert spark.sql(f"SHOW TBLPROPERTIES {table_name}").count() == 0


def test_lookback_overwrites_only_partitions_in_window(spark, warehouse, tmp_path):
    table_name = create_gold_line(warehouse, "report_date")
    spark.sql(
        f"INSERT INTO {table_name} (line_id, spend, report_date) VALUES (7, 7, DATE '2024-01-02')"
    )
    first_partition = tmp_path / "catalog" / "gold_line" / "report_date=2024-01-01"
    original_mtimes = get_file_mtimes(first_partition)
    for _ in range(2):
        load(warehouse, config=make_line_config(lookback_days=1, write_mode="append"))
        assert line_spend(warehouse) == [(1, 1, 100), (1, 9, 900), (2, 1, 2), (3, 1, 3)]
    assert get_file_mtimes(first_partition) == original_mtimes != {}
    assert spark.table(table_name.replace("gold_line", "staged_line")).count() == 3


def test_new_catalog_tables_match_path_based_tables(spark, warehouse, tmp_path):
    path_locations = Locations(
        warehouse.locations.source, str(tmp_path / "gold"), str(tmp_path / "staging")
    )
    run_load(spark, DAILY_LOAD_CONFIG, path_locations)
    load(warehouse, "line,discrepancy")
    assert to_sorted_rows(warehouse.read(GOLD_DISCREPANCY)) == [(10, "no_meta", 1)]
    load(warehouse)
    for table in LOADED_TABLES.values():
        assert (
            to_sorted_rows(warehouse.read(table))
            == to_sorted_rows(Warehouse(spark, path_locations).read(table))
            != []
        )


def test_interrupted_insert_does_not_advance_watermark(warehouse, monkeypatch):
    create_gold_line(warehouse, "report_date")
    original_overwrite = CatalogTable._overwrite

    def write_last_partition_then_interrupt(table, df, mode):
        original_overwrite(table, df.where("spend = 3"), mode)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(CatalogTable, "_overwrite", write_last_partition_then_interrupt)
        load(warehouse, "line")
    assert load(warehouse, "line")[0].window.start == date(2024, 1, 1)
    assert line_spend(warehouse) == [(1, 1, 100), (1, 9, 900), (2, 1, 2), (3, 1, 3)]
