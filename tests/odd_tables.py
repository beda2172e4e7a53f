"""Generate small test tables covering the edge cases that the declared schemas allow.

All names and the malformed amounts and dates here are synthetic test data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from itertools import product
from random import Random

LINES = [-3, 0, 1, 2, 3, 4, 5, 6, 2**63 - 1]
UNBOOKED_LINE = 99
CAMPAIGNS = [0, 10, 11, 12, None]
ADVERTISERS = [0, -1, 20, None]
BANDS = ["18-24", "65+", "65+ ", "unknown", "", None]
GENDERS = ["female", " FEMALE ", "Male", "\tmale", "", "  ", None]
SKUS = ["007", "7", "7 ", "", "～", "\U0001f600", *"abcdefgh", None]
NAMES = [
    *(
        "Plain",
        "plain",
        " padded ",
        "",
        "  ",
        "None",
        "\\N",
        "null",
        '""',
        "#1",
        "back\\slash\\",
    ),
    *(
        'say "hi", twice',
        "a<b & c>d &amp;",
        "two\nlines",
        "cr\r\nlf\r",
        "%s 100%",
        "a|b",
    ),
    *("﻿新生活 \U0001f600", None),
]
PRICES = [
    "19.98",
    " 19.98 ",
    "1998e-2",
    "+.5",
    "5.",
    "-0",
    "0e999",
    "0.0000000000000000005",
    None,
]
AMOUNTS = [
    *PRICES,
    *(
        "1.0000000005",
        "1.0000000015",
        "-2.0000000025",
        "1.00000000050000000000000001",
        "25e-10",
    ),
    *(
        "9999999999999999999",
        "9999999999999999999.9999999995",
        "1e19",
        "1e-999999999",
        "300",
    ),
    *(
        "",
        " ",
        "-",
        ".",
        "e5",
        "NaN",
        "Infinity",
        "1,204.50",
        "$5",
        "1_000",
        "5\n",
        "٥",
        "1d",
    ),
]
BAD_DATES = [
    "",
    "TBD",
    "2024-02-30",
    "2024-4-2",
    " 2024-04-02",
    "2024-04-02\n",
    "0000-01-01",
    None,
]
SPEND_VALUES = ["0", "0.000001", "1.5", "1.5", "2.25", "4.5", "40", "-3.000003", None]
GOLD_AMOUNTS = ["0", "0.000000001", "1.5", "-7.123456789", "1234567.000000005"]
COUNT_VALUES = [0, 1, 2, 100, 1000, -1, None]


def days(start_date: str, end_date: str) -> list[date]:
    """Return the dates from ``start_date`` to ``end_date``, inclusive."""
    start = date.fromisoformat(start_date)
    end = date.fromisoformat(end_date)
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


SOURCE_DAYS = [
    *days("2024-03-09", "2024-03-09"),
    *days("2024-04-06", "2024-04-07"),
    *days("2024-04-18", "2024-04-22"),
    *days("2024-05-15", "2024-05-16"),
    *days("2024-06-12", "2024-06-26"),
]
GOLD_DAYS = [
    *days("2024-03-31", "2024-04-01"),
    *days("2024-04-07", "2024-04-09"),
    *days("2024-04-18", "2024-04-21"),
]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, shuffled and with duplicates (except the calendar)."""
    rng = Random(seed)
    media_choices = {"ad_id": [0, 1, None], "age_band": BANDS, "gender": GENDERS}
    date_strings = [*map(str, SOURCE_DAYS), *BAD_DATES]
    social_days = [
        date(1970, 1, 1),
        *days("2023-06-20", "2023-06-26"),
        *SOURCE_DAYS[-9:],
    ]
    social_choices = {
        "campaign_id": [1, 2, 3],
        "objective": ["Reach", " reach ", "", None],
        "placement": ["feed", "FEED", None],
        "loaded_at": [datetime(2024, 7, 1), datetime(2024, 7, 2)],
    }
    measures = dict.fromkeys(("impressions", "clicks", "conversions"), (0, 1))
    measures |= dict.fromkeys(("spend", "revenue"), GOLD_AMOUNTS)
    tables = {
        "engagement_metrics": _generate_deliveries(
            rng,
            500,
            **media_choices,
            device=["tv", "", None],
            impressions=COUNT_VALUES,
            clicks=COUNT_VALUES,
            spend=SPEND_VALUES,
        ),
        "conversion_metrics": _generate_deliveries(
            rng,
            300,
            **media_choices,
            attribution=["click", "Click", None],
            exposure_date=date_strings,
            conversions=COUNT_VALUES,
            revenue=["0", "9.99", "9.99", "20", "-5", None],
        ),
        "product_metrics": _generate_deliveries(
            rng,
            400,
            sku=SKUS,
            product_name=NAMES,
            brand=["A", "a", None],
            category=["x", "y", "", None],
            promoted=[True, False, None],
            units=COUNT_VALUES,
            unit_price=[*PRICES * 9, *AMOUNTS],
            sales_amount=AMOUNTS,
        ),
        "campaign_data": _generate_bookings(rng, date_strings),
        "gold_line": _generate_curated_rows(rng, 0.7, {}, **measures),
        "gold_age": _generate_curated_rows(rng, 0.2, {"age_band": BANDS}, **measures),
        "gold_gender": _generate_curated_rows(
            rng, 0.2, {"gender": GENDERS[:-1]}, **measures
        ),
        "gold_sku": _generate_curated_rows(
            rng, 0.02, {"sku": SKUS}, units=[0, 2], sales_amount=GOLD_AMOUNTS
        ),
        "gold_meta": _generate_curated_rows(
            rng,
            0.25,
            {},
            advertiser_id=ADVERTISERS,
            campaign_name=NAMES,
            budget=[*GOLD_AMOUNTS, None],
            flight_start=[*GOLD_DAYS, None],
            flight_end=[*GOLD_DAYS, None],
        ),
        "social_network_daily": [
            _random_column_values(
                rng,
                **social_choices,
                report_date=[*social_days, None],
                advertiser_id=ADVERTISERS,
                impressions=COUNT_VALUES,
                clicks=COUNT_VALUES,
                spend=SPEND_VALUES,
                revenue=["3", "0.01", None],
            )
            for _ in range(80)
        ],
        "social_enterprise_daily": [
            _random_column_values(
                rng,
                **social_choices,
                activity_date=[*map(str, social_days), *BAD_DATES],
                paid_impressions=COUNT_VALUES,
                paid_clicks=COUNT_VALUES,
                revenue_micros=COUNT_VALUES,
                spend_micros=[1_500_000, 1, -1, 2**62, None],
            )
            for _ in range(80)
        ],
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(rows)
    return {**tables, "fiscal_calendar": fiscal_calendar("2024-06-24")}


def with_placeholder_dates(tables: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Return the tables with extra rows that use common sentinel values for unknown dates.

    Only one source gets ``date.max`` as a report date, so that adding a day to the latest date
    of the most delayed source does not overflow.
    """
    early_dates = [date.min, date(1582, 10, 10), date(1900, 1, 1)]
    extended = {}
    for name, rows in tables.items():
        placeholders = (
            [*early_dates, date.max] if name == "engagement_metrics" else early_dates
        )
        extended[name] = list(rows)
        for index, (row, day) in enumerate(zip(rows, placeholders * 2), start=1):
            load_date = day if index <= len(placeholders) else date.max
            timestamp = datetime.combine(load_date, time(index))
            overrides = {
                "record_id": -index,
                "line_id": LINES[index],
                "report_date": day,
                "loaded_at": timestamp,
                "updated_at": timestamp,
            }
            if row_overrides := {
                column: overrides[column] for column in overrides.keys() & row.keys()
            }:
                extended[name].append(row | row_overrides)
    return extended


def fiscal_calendar(end_date: str) -> list[dict]:
    """Build a simple fiscal calendar of 52-week years that ends on ``end_date``."""
    return [
        {
            "calendar_date": day,
            "fiscal_year": 2023 + offset // 364,
            "fiscal_quarter": offset % 364 // 91 + 1,
            "fiscal_month": offset % 364 * 12 // 364 + 1,
            "fiscal_week": offset % 364 // 7 + 1,
        }
        for offset, day in enumerate(days("2023-01-29", end_date))
    ]


def _random_column_values(rng: Random, **choices: Sequence) -> dict:
    return {column: rng.choice(values) for column, values in choices.items()}


def _generate_deliveries(rng: Random, records: int, **choices: Sequence) -> list[dict]:
    """Generate non-consecutive, out-of-order revisions that may change the line or report date."""
    rows = []
    for record_id in range(records):
        base_day = rng.choice(SOURCE_DAYS)
        for revision in rng.sample([1, 2, 3, 7], rng.choice([1, 1, 2, 3])):
            day = rng.choice([base_day] * 9 + [rng.choice(SOURCE_DAYS)])
            delay = timedelta(
                **_random_column_values(
                    rng, days=[-1, 1, 1, 1, 2, 9, 30], hours=[0, 2.5, 12]
                )
            )
            rows.append(
                {
                    **_random_column_values(
                        rng, line_id=[*LINES, UNBOOKED_LINE], **choices
                    ),
                    "record_id": record_id,
                    "revision": revision,
                    "report_date": day,
                    "loaded_at": datetime.combine(day, time()) + delay,
                }
            )
    return rows


def _generate_bookings(rng: Random, date_strings: Sequence[str | None]) -> list[dict]:
    """Generate up to three booking updates per line and day, often with unchanged values."""
    choices = {
        "campaign_id": CAMPAIGNS,
        "advertiser_id": ADVERTISERS,
        "campaign_name": NAMES,
        "objective": ["reach", None],
        "status": ["active", " ACTIVE", "paused", "", None],
        "budget": [*AMOUNTS, *["30", "150.5"] * 20],
        "flight_start": [*date_strings, "0001-01-01", *["2024-04-19"] * 20],
        "flight_end": [*date_strings, "9999-12-31", "1582-10-10"],
        "bid_price": [*PRICES, "1e999", "NaN", "1d"],
        "frequency_cap": [2.5, -2.5, 0.0, float("nan"), float("inf"), 2.0**63, None],
        "auto_renew": [0, 1, -7, None],
        "created_at": [
            "2024-03-10 02:30:00",
            "2024-03-10",
            "2024-03-10 24:00:00",
            None,
        ],
        "renews_line_id": [*LINES, UNBOOKED_LINE, None, None],
    }
    times_of_day = [time(), time(12), time.max]
    timestamps = [
        datetime.combine(*pair) for pair in product(SOURCE_DAYS[1:12], times_of_day)
    ]
    rows = []
    for line_id in LINES:
        values = _random_column_values(rng, **choices)
        for updated_at in sorted(rng.sample(timestamps, rng.choice([1, 5, 25]))):
            values = rng.choice([values, values, _random_column_values(rng, **choices)])
            rows.append({**values, "line_id": line_id, "updated_at": updated_at})
    return rows


def _generate_curated_rows(
    rng: Random, fraction: float, dimensions: dict[str, Sequence], **choices: Sequence
) -> list[dict]:
    """Generate rows for a random ``fraction`` of all line, date and dimension combinations."""
    keys = {"line_id": [*LINES, UNBOOKED_LINE], "report_date": GOLD_DAYS, **dimensions}
    return [
        {
            **dict(zip(keys, key)),
            **_random_column_values(rng, campaign_id=CAMPAIGNS, **choices),
        }
        for key in product(*keys.values())
        if rng.random() < fraction
    ]
