"""Schemas and keys of the built-in tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from adtally.functions.measures import MONEY_TYPE
from adtally.functions.text import quoted


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    Attributes:
        name: Table name. Data is stored in the file or directory ``<name>.parquet`` at its location.
        columns: Column names and their SQL types, in order.
        keys: Primary key columns, used to match rows in an upsert.
        curated: Whether the table belongs to the curated (gold) layer rather than the source layer.
        text_tags: Type tags for lenient parsing of columns that the source delivers as strings.
        dated_by: Name of the reporting date column, if the table has one.
    """

    name: str
    columns: Mapping[str, str]
    keys: tuple[str, ...] = ()
    curated: bool = False
    text_tags: Mapping[str, str] = field(default_factory=dict)
    dated_by: str = "report_date"

    @property
    def is_dated(self) -> bool:
        """Whether the table has a date column for tracking load progress."""
        return self.dated_by in self.columns

    @property
    def is_daily(self) -> bool:
        """Whether the date column is part of the key, so a row's date never changes."""
        return self.dated_by in self.keys

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{quoted(name)} {sql_type}" for name, sql_type in self.columns.items()
        )


def _delivery_log_table(
    name: str, columns: Mapping[str, str], **text_tags: str
) -> Table:
    base_cols = {
        "record_id": "bigint",
        "revision": "int",
        "report_date": "date",
        "line_id": "bigint",
    }
    return Table(
        name,
        {**base_cols, **columns, "loaded_at": "timestamp_ntz"},
        keys=("record_id", "revision"),
        text_tags=text_tags,
    )


def _daily_fact_table(
    name: str, measures: Mapping[str, str], *dimensions: str
) -> Table:
    base_cols = {"line_id": "bigint", "report_date": "date", "campaign_id": "bigint"}
    return Table(
        name,
        {**base_cols, **dict.fromkeys(dimensions, "string"), **measures},
        keys=("line_id", "report_date", *dimensions),
        curated=True,
    )


ENGAGEMENT = _delivery_log_table(
    "engagement_metrics",
    {
        "ad_id": "bigint",
        "age_band": "string",
        "gender": "string",
        "device": "string",
        "impressions": "bigint",
        "clicks": "bigint",
        "spend": "decimal(18,6)",
    },
)

CONVERSIONS = _delivery_log_table(
    "conversion_metrics",
    {
        "ad_id": "bigint",
        "age_band": "string",
        "gender": "string",
        "attribution": "string",
        "exposure_date": "string",
        "conversions": "bigint",
        "revenue": "decimal(18,2)",
    },
    exposure_date="date",
)

PRODUCTS = _delivery_log_table(
    "product_metrics",
    {
        "sku": "string",
        "product_name": "string",
        "brand": "string",
        "category": "string",
        "promoted": "boolean",
        "units": "bigint",
        "unit_price": "string",
        "sales_amount": "string",
    },
    sales_amount="bignum",
)

BOOKINGS = Table(
    "campaign_data",
    {
        "line_id": "bigint",
        "updated_at": "timestamp_ntz",
        "campaign_id": "bigint",
        "advertiser_id": "bigint",
        "line_name": "string",
        "campaign_name": "string",
        "advertiser_name": "string",
        "objective": "string",
        "status": "string",
        "budget": "string",
        "flight_start": "string",
        "flight_end": "string",
        "bid_price": "string",
        "frequency_cap": "double",
        "auto_renew": "int",
        "created_at": "string",
        "renews_line_id": "bigint",
        "notes": "string",
    },
    keys=("line_id", "updated_at"),
    text_tags={"budget": "bignum", "flight_start": "date", "flight_end": "date"},
)

SOCIAL_NETWORK = Table(
    "social_network_daily",
    {
        "campaign_id": "bigint",
        "report_date": "date",
        "advertiser_id": "bigint",
        "campaign_name": "string",
        "objective": "string",
        "placement": "string",
        "impressions": "bigint",
        "clicks": "bigint",
        "spend": "decimal(18,6)",
        "revenue": "decimal(18,2)",
        "loaded_at": "timestamp_ntz",
    },
)

SOCIAL_ENTERPRISE = Table(
    "social_enterprise_daily",
    {
        "campaign_id": "bigint",
        "activity_date": "string",
        "campaign_title": "string",
        "objective": "string",
        "placement": "string",
        "paid_impressions": "bigint",
        "paid_clicks": "bigint",
        "spend_micros": "bigint",
        "revenue_micros": "bigint",
        "loaded_at": "timestamp_ntz",
    },
    text_tags={"activity_date": "date"},
    dated_by="activity_date",
)

FISCAL_CALENDAR = Table(
    "fiscal_calendar",
    {
        "calendar_date": "date",
        "fiscal_year": "int",
        "fiscal_quarter": "int",
        "fiscal_month": "int",
        "fiscal_week": "int",
    },
    keys=("calendar_date",),
)

_MEDIA_COLUMNS = {
    "impressions": "bigint",
    "clicks": "bigint",
    "spend": MONEY_TYPE,
    "conversions": "bigint",
    "revenue": MONEY_TYPE,
}

GOLD_LINE = _daily_fact_table("gold_line", _MEDIA_COLUMNS)
GOLD_AGE = _daily_fact_table("gold_age", _MEDIA_COLUMNS, "age_band")
GOLD_GENDER = _daily_fact_table("gold_gender", _MEDIA_COLUMNS, "gender")
GOLD_SKU = _daily_fact_table(
    "gold_sku", {"units": "bigint", "sales_amount": MONEY_TYPE}, "sku"
)

GOLD_META = Table(
    "gold_meta",
    {
        "line_id": "bigint",
        "report_date": "date",
        "campaign_id": "bigint",
        "advertiser_id": "bigint",
        "campaign_name": "string",
        "budget": MONEY_TYPE,
        "flight_start": "date",
        "flight_end": "date",
    },
    keys=("line_id",),
    curated=True,
)

GOLD_HISTORY = Table(
    "gold_campaign_history",
    {
        "campaign_id": "bigint",
        "advertiser_id": "bigint",
        "campaign_name": "string",
        "first_date": "date",
        "last_date": "date",
        "reported_days": "bigint",
        "active_days": "bigint",
        "line_count": "bigint",
        "spend": MONEY_TYPE,
        "revenue": MONEY_TYPE,
    },
    keys=("campaign_id",),
    curated=True,
)

GOLD_DISCREPANCY = Table(
    "gold_campaign_discrepancy",
    {"campaign_id": "bigint", "kind": "string", "findings": "bigint"},
    keys=("campaign_id", "kind"),
    curated=True,
)

SOCIAL_SUMMARY = Table(
    "social_summary",
    {
        "origin": "string",
        "fiscal_year": "int",
        "fiscal_quarter": "int",
        "fiscal_month": "int",
        "fiscal_week": "int",
        "objective": "string",
        "campaigns": "bigint",
        "impressions": "bigint",
        "clicks": "bigint",
        "spend": MONEY_TYPE,
        "revenue": MONEY_TYPE,
    },
    keys=(
        "origin",
        "fiscal_year",
        "fiscal_quarter",
        "fiscal_month",
        "fiscal_week",
        "objective",
    ),
    curated=True,
)

SPEND_LEDGER = Table(
    "spend_ledger",
    {
        "month_end": "date",
        "close_year": "int",
        "close_month": "int",
        "spend_year": "int",
        "spend_month": "int",
        "advertiser_id": "bigint",
        "entry": "string",
        "known_spend": MONEY_TYPE,
        "amount": MONEY_TYPE,
    },
    keys=("month_end", "spend_year", "spend_month", "advertiser_id"),
    curated=True,
    dated_by="month_end",
)

DELIVERY_LOGS = (ENGAGEMENT, CONVERSIONS, PRODUCTS)
SOURCE_TABLES = (
    *DELIVERY_LOGS,
    BOOKINGS,
    SOCIAL_NETWORK,
    SOCIAL_ENTERPRISE,
    FISCAL_CALENDAR,
)

# Expected arrival lag of each feed, in days after the report date.
DUE_AFTER_DAYS = {ENGAGEMENT: 1, CONVERSIONS: 2, PRODUCTS: 3}

# Output tables of the compaction job, holding the current rows of each delivery log.
COMPACTED_LOGS = {
    log: replace(
        log,
        name=f"compacted_{log.name}",
        keys=("record_id", "report_date"),
        curated=True,
    )
    for log in DELIVERY_LOGS
}

# Curated tables, keyed by the name of the dataset that loads them.
FACT_TABLES = {
    "line": GOLD_LINE,
    "age": GOLD_AGE,
    "gender": GOLD_GENDER,
    "sku": GOLD_SKU,
}
DATED_TABLES = {**FACT_TABLES, "meta": GOLD_META}
LOADED_TABLES = {
    **DATED_TABLES,
    "history": GOLD_HISTORY,
    "discrepancy": GOLD_DISCREPANCY,
}

_CURATED_TABLES = (
    *COMPACTED_LOGS.values(),
    *LOADED_TABLES.values(),
    SOCIAL_SUMMARY,
    SPEND_LEDGER,
)
BUILT_IN_TABLES = {table.name: table for table in (*SOURCE_TABLES, *_CURATED_TABLES)}
