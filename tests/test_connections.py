"""Tests for source connections to catalog tables and files in various formats."""

import pytest
from py4j.protocol import Py4JJavaError

from adtally.config.reader import read_connections
from adtally.errors import ConfigError
from adtally.sinks.curated import CuratedTable
from adtally.sources.tables import ENGAGEMENT, GOLD_LINE
from adtally.sources.warehouse import Locations, Warehouse
from tests.support import make_arrow_table, assert_same_result, delivery

ROWS = make_arrow_table(
    ENGAGEMENT,
    [
        delivery(1, "2024-03-09", spend="1.000001", device="a,b"),
        delivery(2, "2024-03-10"),
    ],
)


@pytest.fixture
def connected(spark, tmp_path):
    """Return a factory for an otherwise empty warehouse that reads one table via a connection."""

    def make_warehouse(table_def=ENGAGEMENT, **connection_config):
        connections = read_connections({table_def.name: connection_config})
        return Warehouse(
            spark, Locations(str(tmp_path), str(tmp_path), connections=connections)
        )

    return make_warehouse


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_reads_each_file_format_with_declared_schema(
    spark, tmp_path, connected, file_format
):
    path = str(tmp_path / "elsewhere")
    spark.createDataFrame(ROWS, ENGAGEMENT.ddl).write.save(
        path, file_format, header=True
    )
    warehouse = connected(format=file_format, path=path)
    assert_same_result(warehouse.read(ENGAGEMENT), ROWS)
    assert warehouse.stream(ENGAGEMENT).isStreaming


def test_catalog_table_is_projected_and_cast_to_declared_schema(spark, connected):
    df = spark.createDataFrame(ROWS, ENGAGEMENT.ddl)
    wider_df = df.selectExpr(
        "'x' AS extra", "* EXCEPT (line_id)", "int(line_id) AS LINE_ID"
    )
    wider_df.createOrReplaceTempView("wider")
    assert_same_result(connected(table="wider").read(ENGAGEMENT), ROWS)
    df.drop("spend").createOrReplaceTempView("narrower")
    with pytest.raises(ConfigError, match="lacks spend"):
        connected(table="narrower").read(ENGAGEMENT)


def test_malformed_record_raises_instead_of_returning_nulls(tmp_path, connected):
    # This record is intentionally malformed.
    (tmp_path / "rows.json").write_text('{"record_id": "one"}')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        connected(format="json", path=str(tmp_path / "rows.json")).read(
            ENGAGEMENT
        ).collect()


def test_table_with_connection_is_read_only(connected):
    with pytest.raises(ConfigError, match="read-only"):
        CuratedTable.of(connected(GOLD_LINE, path="elsewhere"), GOLD_LINE)


@pytest.mark.parametrize(
    "entry", [{}, {"table": "t", "path": "p"}, {"path": "p", "fromat": "csv"}]
)
def test_rejects_invalid_connection_config(entry):
    with pytest.raises(ConfigError, match="the connection of 'orders'"):
        read_connections({"orders": entry})
