"""Helpers for checking queries on small inputs against hand-computed results written as text."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame

from tests.support import delivery, to_sorted_rows


def assert_rows(actual_df: DataFrame, expected: str) -> None:
    """Assert that a DataFrame matches ``expected``, which lists one row per line in any order.

    Nulls are written as ``-``, dates in 2024 omit the year, and doubles are rounded.
    """
    actual_lines = (
        " ".join(map(_format_cell, row)) for row in to_sorted_rows(actual_df)
    )
    assert sorted(actual_lines) == sorted(
        " ".join(line.split()) for line in expected.strip().splitlines()
    )


def revised(record_id: int, report_date: str, **values: object) -> list[dict]:
    """Build a duplicated current row plus a superseded revision that queries must ignore."""
    current = delivery(record_id, report_date, revision=2, **values)
    stale_values = {name: 999 for name, value in values.items() if type(value) is int}
    return [current, current, current | stale_values | {"revision": 1, "line_id": 999}]


def booking(line_id: int, **values: object) -> list[dict]:
    """Build a line's current booking plus a superseded version that queries must ignore."""
    stale_values = {
        "updated_at": "2023-01-01",
        "campaign_id": 999,
        "advertiser_id": 999,
    }
    return [
        {"line_id": line_id, "updated_at": "2023-06-01", **values},
        {"line_id": line_id, **stale_values},
    ]


def make_calendar(entries: Iterable[tuple[str, int, int, int]]) -> list[dict]:
    """Build calendar rows from (date, fiscal year, fiscal month, fiscal week) tuples."""
    columns = ("calendar_date", "fiscal_year", "fiscal_month", "fiscal_week")
    return [{**dict(zip(columns, entry)), "fiscal_quarter": 1} for entry in entries]


def _format_cell(value: object) -> str:
    if isinstance(value, (date, datetime)):
        return value.isoformat().removeprefix("2024-")
    if isinstance(value, Decimal):
        return f"{value.normalize():f}"
    if isinstance(value, float):
        return f"{round(value, 4):g}"
    return "-" if value is None else str(value)
