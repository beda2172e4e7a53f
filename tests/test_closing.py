"""Tests for closing fiscal months into the spend ledger."""

import pytest

from adtally.errors import ConfigError
from adtally.jobs.closing import FiscalMonth, close_month
from adtally.sources.tables import SPEND_LEDGER
from adtally.sources.warehouse import Locations, Warehouse
from tests.support import delivery, get_file_mtimes, to_sorted_rows, write_tables

DECEMBER = FiscalMonth(2023, 12)
JANUARY = FiscalMonth(2024, 1)
CALENDAR = {"2023-11-30": (2023, 11), "2023-12-31": DECEMBER, "2024-01-31": JANUARY}


@pytest.fixture
def warehouse(spark, tmp_path):
    source = write_tables(
        tmp_path / "source",
        fiscal_calendar=[
            {"calendar_date": day, "fiscal_year": year, "fiscal_month": month}
            for day, (year, month) in CALENDAR.items()
        ],
        engagement_metrics=[
            delivery(0, "2023-11-30", spend=1000),
            delivery(1, "2023-12-31", spend=10, loaded_at="2024-01-02 23:59:59"),
            delivery(1, "2023-12-31", spend=14, revision=2, loaded_at="2024-01-03"),
            delivery(2, "2023-12-31", spend=20, line_id=2),
            delivery(3, "2023-12-31", spend=30, line_id=3),
            delivery(4, "2024-01-31", spend=40),
        ],
        campaign_data=[
            {"line_id": 1, "updated_at": "2023-01-01", "advertiser_id": 7},
            {"line_id": 2, "updated_at": "2024-01-03", "advertiser_id": 8},
            {"line_id": 3, "updated_at": "2023-01-01", "advertiser_id": 9},
        ],
    )
    return Warehouse(spark, Locations(source, str(tmp_path / "gold")))


def test_close_month_posts_late_changes_as_adjustments_and_is_idempotent(warehouse):
    assert close_month(warehouse, DECEMBER, opened=DECEMBER) == 3
    mtimes_before = get_file_mtimes(warehouse.locations.gold)
    assert [
        close_month(warehouse, x, DECEMBER) for x in (JANUARY, JANUARY, DECEMBER)
    ] == [4, 0, 0]
    assert mtimes_before.items() < get_file_mtimes(warehouse.locations.gold).items()
    assert to_sorted_rows(
        warehouse.read(SPEND_LEDGER).drop("month_end", "spend_year")
    ) == [
        (2023, 12, 12, None, "charge", 20, 20),
        (2023, 12, 12, 7, "charge", 10, 10),
        (2023, 12, 12, 9, "charge", 30, 30),
        (2024, 1, 1, 7, "charge", 40, 40),
        (2024, 1, 12, None, "adjustment", 0, -20),
        (2024, 1, 12, 7, "adjustment", 14, 4),
        (2024, 1, 12, 8, "adjustment", 20, 20),
    ]


def test_months_outside_calendar_or_before_ledger_start_are_not_closed(
    warehouse, caplog
):
    assert close_month(warehouse, FiscalMonth(2024, 2), DECEMBER) == 0
    assert "2024-02 is not in the fiscal calendar" in caplog.text
    with pytest.raises(ConfigError, match="before 2024-01"):
        close_month(warehouse, DECEMBER, opened=JANUARY)
