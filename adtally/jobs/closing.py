"""Close fiscal months: post each advertiser's spend once and later changes as adjustments.

Invoices are immutable, but ad platforms restate their metrics for weeks. Each close therefore posts
the spend known at its cutoff minus the amount already posted, for that month and all earlier ones.
"""

from __future__ import annotations

import logging
from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.datasets.calendar import with_fiscal_columns
from adtally.errors import ConfigError
from adtally.functions.dates import date_literal, timestamp_literal
from adtally.functions.measures import subtract_money, sum_money, sum_measures
from adtally.operators.frames import union_by_name
from adtally.operators.joins import lookup
from adtally.operators.revisions import current_rows, get_latest_rows
from adtally.plans.period import Period
from adtally.runtime.scratch import temporary_table
from adtally.sinks.catalog_tables import open_target
from adtally.sources.tables import BOOKINGS, ENGAGEMENT, FISCAL_CALENDAR, SPEND_LEDGER
from adtally.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_ACCOUNT_KEYS = ("spend_year", "spend_month", "advertiser_id")


class FiscalMonth(NamedTuple):
    """A month of the fiscal calendar."""

    year: int
    month: int

    def __str__(self) -> str:
        return f"{self.year}-{self.month:02d}"


def close_month(
    warehouse: Warehouse, month: FiscalMonth, opened: FiscalMonth, grace_days: int = 2
) -> int:
    """Post a month's close to the ledger that starts at ``opened`` and return the entry count.

    Only deliveries and bookings received up to ``grace_days`` after month end are included, so the
    result does not depend on when the job runs. Nothing is posted if the month is missing from the
    fiscal calendar or the ledger already contains this close or a later one.
    """
    if month < opened:
        raise ConfigError(f"{month} lies before {opened}, with which the ledger begins")
    ledger = open_target(warehouse, SPEND_LEDGER)
    period = _get_covered_period(warehouse, opened, month)
    if period is None:
        logger.warning("%s is not in the fiscal calendar and cannot be closed", month)
        return 0
    if period.last <= (ledger.loaded_through() or date.min):
        logger.info("%s is closed already", month)
        return 0

    posted_entries = ledger.read().where(F.col("month_end") < date_literal(period.last))
    is_close_month = (F.col("spend_year") == month.year) & (
        F.col("spend_month") == month.month
    )
    entries = (
        union_by_name(
            [
                _get_spend_as_of_close(warehouse, period, grace_days),
                posted_entries.select(*_ACCOUNT_KEYS, "amount"),
            ]
        )
        .groupBy(*_ACCOUNT_KEYS)
        .agg(
            sum_money("spend").alias("known_spend"), sum_money("amount").alias("booked")
        )
        .withColumns(
            {
                "month_end": date_literal(period.last),
                "close_year": F.lit(month.year),
                "close_month": F.lit(month.month),
                "entry": F.when(is_close_month, "charge").otherwise("adjustment"),
                "amount": subtract_money("known_spend", "booked"),
            }
        )
        .where(F.col("amount") != 0)
    )
    entries, get_stats = ledger.observed(entries)
    with temporary_table(entries, "close") as batch:
        entry_count = ledger.replace_days(batch, get_stats())
    logger.info("closed %s with %d entries", month, entry_count)
    return entry_count


def _get_covered_period(
    warehouse: Warehouse, first_month: FiscalMonth, last_month: FiscalMonth
) -> Period | None:
    month_key = F.col("fiscal_year") * 100 + F.col("fiscal_month")
    day = F.col("calendar_date")
    first_key, last_key = (
        month.year * 100 + month.month for month in (first_month, last_month)
    )
    bounds = F.min(F.when(month_key >= first_key, day)), F.max(
        F.when(month_key == last_key, day)
    )
    first_day, last_day = warehouse.read(FISCAL_CALENDAR).agg(*bounds).first()
    return Period(first_day, last_day) if last_day else None


def _get_spend_as_of_close(
    warehouse: Warehouse, period: Period, grace_days: int
) -> DataFrame:
    """Return spend per line and month with the line's advertiser, both as of the close cutoff."""
    cutoff = timestamp_literal(
        datetime.combine(period.last + timedelta(grace_days + 1), time())
    )
    engagement = period.restrict(warehouse.read(ENGAGEMENT)).where(
        F.col("loaded_at") < cutoff
    )
    bookings = warehouse.read(BOOKINGS).where(F.col("updated_at") < cutoff)
    line_advertisers = get_latest_rows(bookings, ["line_id"], "updated_at").select(
        "line_id", "advertiser_id"
    )
    line_spend = (
        with_fiscal_columns(
            current_rows(engagement),
            warehouse,
            "fiscal_year",
            "fiscal_month",
            how="inner",
        )
        .withColumnsRenamed(
            {"fiscal_year": "spend_year", "fiscal_month": "spend_month"}
        )
        .groupBy("line_id", "spend_year", "spend_month")
        .agg(*sum_measures("spend"))
    )
    return lookup(line_spend, line_advertisers, ["line_id"])
