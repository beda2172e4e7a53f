"""Shared test helpers for writing small input tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from adtally.crosscheck import prepend_view_definitions
from adtally.functions.measures import MEDIA_MEASURES
from adtally.sources.tables import DATED_TABLES, SOURCE_TABLES, Table

INPUT_TABLES = (*SOURCE_TABLES, *DATED_TABLES.values())

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,6)": pa.decimal128(18, 6),
    "decimal(38,9)": pa.decimal128(38, 9),
}


def make_arrow_table(table: Table, rows: Iterable[Mapping[str, object]]) -> pa.Table:
    """Build an Arrow table with the declared schema.

    Dates and timestamps may be given as ISO strings, and decimals as strings or numbers.
    """

    def coerce_value(value: object, sql_type: str) -> object:
        if value is not None and sql_type.startswith("decimal"):
            return Decimal(str(value))
        if isinstance(value, str) and sql_type in ("date", "timestamp_ntz"):
            return (date if sql_type == "date" else datetime).fromisoformat(value)
        return value

    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in table.columns.items()}
    )
    typed_rows = [
        {name: coerce_value(row[name], table.columns[name]) for name in row}
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def write_tables(folder: Path, **rows_by_table: Iterable[Mapping[str, object]]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    assert rows_by_table.keys() <= {table.name for table in INPUT_TABLES}
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.get(table.name, ()))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def delivery(record_id: int, day: str, **overrides: object) -> dict:
    """Build a delivery log row, defaulting to an on-time first revision for line 1."""
    loaded_at = datetime.fromisoformat(day) + timedelta(hours=30)
    defaults = {"revision": 1, "line_id": 1, "loaded_at": loaded_at}
    return {**defaults, "record_id": record_id, "report_date": day, **overrides}


def make_fact_row(line_id: int, day: str, **overrides: object) -> dict:
    """Build a row for a curated media table, with measures defaulting to 0."""
    return {
        **dict.fromkeys(MEDIA_MEASURES, 0),
        "line_id": line_id,
        "report_date": day,
        **overrides,
    }


def get_file_mtimes(folder: str | Path) -> dict[str, int]:
    """Map the relative path of each non-hidden file under ``folder`` to its modification time."""
    files = (path for path in Path(folder).rglob("[!._]*") if path.is_file())
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def query_duckdb_rows(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query with the library's cross-check views available and return sorted rows."""
    return to_sorted_rows(query_duckdb_table(folder, prepend_view_definitions(sql)))


def query_duckdb_table(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples. Floats are inexact, so the sort key ignores them."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_result(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, comparing doubles with a tolerance."""
    actual_table = actual.toArrow()
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    for actual_row, expected_row in zip(
        to_sorted_rows(actual_table), to_sorted_rows(expected)
    ):
        assert _rows_match(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert actual_table.num_rows == expected.num_rows


def _sort_key(value: object) -> tuple:
    return (0, 0) if value is None or isinstance(value, float) else (1, value)


def _rows_match(left: Sequence[object], right: Sequence[object]) -> bool:
    return left == right or all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right)
    )
