"""Boundary-case tests for reports and loads, using small handwritten datasets."""

import pytest

from adtally.catalog import all_queries
from tests.by_hand import assert_rows, booking, make_calendar, revised
from tests.support import delivery, make_fact_row, write_tables

APRIL_1 = "2024-04-01"
APRIL_2 = "2024-04-02"
APRIL_8 = "2024-04-08"
OUT_OF_RANGE_DATE = "2030-01-01"

DEFAULT_TABLES = {
    "campaign_data": [
        row for n in (1, 2) for row in booking(n, campaign_id=10, advertiser_id=7)
    ],
    "fiscal_calendar": make_calendar(
        [
            ("2023-04-01", 2023, 2, 9),
            ("2023-04-08", 2023, 3, 10),
            (APRIL_1, 2024, 2, 9),
            (APRIL_2, 2024, 2, 9),
            (APRIL_8, 2024, 3, 10),
        ]
    ),
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: all_queries()[name](
        spark, write_tables(tmp_path, **DEFAULT_TABLES | tables)
    )


def test_campaign_scorecard(run):
    result = run(
        "campaign_scorecard",
        engagement_metrics=[
            *revised(1, APRIL_1, impressions=150, clicks=2, spend=3),
            delivery(2, APRIL_2, line_id=2, impressions=50, spend=1),
        ],
        conversion_metrics=[
            delivery(n, APRIL_1, conversions=1, revenue=5) for n in (1, 2)
        ],
        product_metrics=[
            *revised(1, APRIL_1, units=4),
            delivery(2, OUT_OF_RANGE_DATE, line_id=3, units=6),
        ],
    )
    assert_rows(
        result,
        """10 2024 9 200 2 4 2 10 4 0.01 20 2 2.5
           -  -    - 0   0 0 0 0  6 -    -  - -""",
    )


def test_advertiser_rollup(run):
    rows = [
        *revised(1, APRIL_1, ad_id=5, impressions=10, clicks=1, spend=1),
        delivery(2, APRIL_1, spend=3),
        delivery(3, APRIL_1, line_id=2, ad_id=6),
        delivery(4, APRIL_1, line_id=3, ad_id=7, spend=12),
    ]
    assert_rows(
        run("advertiser_rollup", engagement_metrics=rows),
        """ad         7 10 1 5 10 1 1  0.25
           ad         7 10 1 - 0  0 3  0.75
           ad         7 10 2 6 0  0 0  -
           ad         - -  3 7 0  0 12 1
           line       7 10 1 - 10 1 4  1
           line       7 10 2 - 0  0 0  0
           line       - -  3 - 0  0 12 1
           campaign   7 10 - - 10 1 4  1
           campaign   - -  - - 0  0 12 1
           advertiser 7 -  - - 10 1 4  0.25
           advertiser - -  - - 0  0 12 0.75
           network    - -  - - 10 1 16 -""",
    )


def test_audience_mix(run):
    result = run(
        "audience_mix",
        engagement_metrics=[
            *revised(1, APRIL_1, age_band="65+", gender=" Male", impressions=1),
            delivery(2, APRIL_1, gender="", impressions=3),
            delivery(3, APRIL_1, line_id=3, impressions=9),
        ],
        conversion_metrics=[
            delivery(1, APRIL_1, age_band="65+", gender="male", conversions=2),
            delivery(2, APRIL_1, gender="female", conversions=2),
        ],
    )
    assert_rows(
        result,
        """10 65+ male    1 2 0.25 0.5 2
           10 -   unknown 3 0 0.75 0   0
           10 -   female  0 2 0    0.5 -
           -  -   unknown 9 0 1    -   -""",
    )


def test_conversion_lag_curve(run):
    exposures = [(APRIL_2, 1), ("2024-03-30", 3), (APRIL_8, 10), ("04/01/2024", 10)]
    rows = [
        delivery(
            n,
            APRIL_2,
            attribution="click",
            exposure_date=exposure_date,
            conversions=count,
            revenue=1,
        )
        for n, (exposure_date, count) in enumerate(exposures)
    ]
    assert_rows(
        run(
            "conversion_lag_curve",
            conversion_metrics=[*rows, *revised(9, APRIL_2, exposure_date=APRIL_1)],
        ),
        """7 click 0 1  1 0.25
           7 click 3 3  1 1
           7 click - 20 2 -
           7 -     1 0  0 -""",
    )


def test_top_skus_per_campaign(run):
    rows = [
        *(
            delivery(10 + n, APRIL_1, sku=sku, sales_amount="1")
            for n, sku in enumerate("ihgfedcbaZ")
        ),
        delivery(
            5, APRIL_1, sku="top", product_name="oldest", sales_amount="n/a", units=1
        ),
        delivery(2, APRIL_2, sku="top", product_name="lower", sales_amount="2.5"),
        *revised(3, APRIL_2, sku="top", product_name="latest", units=2),
        delivery(4, APRIL_8, sku="top", line_id=2),
        delivery(6, APRIL_1, sales_amount="99"),
        delivery(7, APRIL_1, sku="unbooked", sales_amount="99", line_id=3),
    ]
    tied_rows = "".join(
        f"\n10 {rank} {sku} - 0 1" for rank, sku in enumerate("Zabcdefgh", start=2)
    )
    assert_rows(
        run("top_skus_per_campaign", product_metrics=rows),
        f"10 1 top latest 3 2.5{tied_rows}",
    )


def test_brand_halo_share(run):
    rows = [
        *revised(1, APRIL_1, brand="A", sku="1", promoted=True, sales_amount="3"),
        delivery(
            2, APRIL_1, brand="A", sku="01", promoted=False, sales_amount="1", line_id=2
        ),
        delivery(3, APRIL_1, brand="A", sku="1", sales_amount="5", line_id=2),
        delivery(4, APRIL_1, brand="a", promoted=False, sales_amount="NaN"),
        delivery(5, APRIL_1, sku="1", promoted=False, sales_amount="2", line_id=3),
    ]
    assert_rows(
        run("brand_halo_share", product_metrics=rows),
        """7 A 2 3 1 5 0.25
           7 a 0 0 0 0 -
           - - 1 0 2 0 1""",
    )


def test_rolling_line_metrics(run):
    spend_by_day = {12: 2, 13: 4, 24: 8, 25: 16}
    result = run(
        "rolling_line_metrics",
        engagement_metrics=[
            *revised(1, APRIL_1, spend=1),
            *(
                delivery(day, f"2024-04-{day}", spend=amount)
                for day, amount in spend_by_day.items()
            ),
        ],
        conversion_metrics=[delivery(n, APRIL_1, line_id=n, revenue=6) for n in (1, 2)],
    )
    assert_rows(
        result,
        """1 04-01 1  6 0 1  6
           1 04-12 3  6 0 3  2
           1 04-13 6  0 1 7  0
           1 04-24 12 0 3 15 0
           1 04-25 24 0 6 31 0
           2 04-01 0  6 0 0  -""",
    )


def test_spend_anomalies(run):
    baseline_spend = dict(zip(range(1, 7), (1, 2, 5, 7, 8, 9)))
    spend_by_line = [
        baseline_spend | {13: "18.000001"},
        baseline_spend | {13: "1.999999"},
        baseline_spend | {13: 18},
        baseline_spend | {13: 2},
        baseline_spend | {14: 99},
        dict.fromkeys(baseline_spend, 0) | {13: 99},
    ]
    rows = [
        delivery(line_id, f"2024-04-{day:02d}", line_id=line_id, spend=spend)
        for line_id, spend_by_day in enumerate(spend_by_line)
        for day, spend in spend_by_day.items()
    ]
    result = run("spend_anomalies", engagement_metrics=rows)
    assert_rows(result, "0 04-13 18.000001 6 6 spike \n 1 04-13 1.999999 6 6 drop")


NETWORK_ROWS = [
    *[
        {
            "campaign_id": 1,
            "advertiser_id": 7,
            "report_date": APRIL_1,
            "spend": 3,
            "revenue": 4,
        }
    ]
    * 2,
    {"campaign_id": 2, "advertiser_id": 7, "impressions": 5, "objective": " Sales "},
]


def test_cross_channel_fiscal_summary(run):
    result = run(
        "cross_channel_fiscal_summary",
        engagement_metrics=revised(1, APRIL_1, impressions=8, spend=1),
        conversion_metrics=[
            delivery(1, APRIL_2, revenue=2),
            delivery(2, APRIL_8, line_id=3),
        ],
        social_network_daily=NETWORK_ROWS,
    )
    assert_rows(
        result,
        """7 2024 2 display 8 1 2 0.25
           7 2024 2 social  0 3 4 0.75
           - 2024 3 display 0 0 0 -
           7 -    - social  5 0 0 -""",
    )


def test_social_year_over_year(run):
    spend_micros_by_date = {
        "2023-04-01": 500_000,
        "2023-04-08": None,
        APRIL_1: 1_000_000,
        APRIL_8: 2_000_000,
    }
    rows = [
        {"campaign_id": 1, "activity_date": day, "spend_micros": spend}
        for day, spend in (
            spend_micros_by_date | {"2024-4-8": 1, OUT_OF_RANGE_DATE: 1}
        ).items()
    ]
    assert_rows(
        run(
            "social_year_over_year",
            social_network_daily=NETWORK_ROWS,
            social_enterprise_daily=rows * 2,
        ),
        """network    2024 9  3   3   -   -
           enterprise 2023 9  0.5 0.5 -   -
           enterprise 2023 10 0   0.5 -   -
           enterprise 2024 9  1   1   0.5 2
           enterprise 2024 10 2   3   0   -""",
    )


def test_social_fiscal_summary(run):
    metrics = {
        "paid_impressions": 9,
        "paid_clicks": 1,
        "spend_micros": 1,
        "revenue_micros": 10**6,
    }
    rows = [
        {
            "campaign_id": campaign_id,
            "activity_date": day,
            "objective": "SALES",
            **metrics,
        }
        for campaign_id, day in [
            (1, APRIL_1),
            (1, APRIL_1),
            (1, APRIL_2),
            (2, APRIL_2),
            (2, "TBD"),
        ]
    ]
    assert_rows(
        run(
            "social_fiscal_summary",
            social_network_daily=NETWORK_ROWS,
            social_enterprise_daily=rows,
        ),
        """network    2024 1 2 9 unknown 1 0  0 3        4
           network    -    - - - sales   1 5  0 0        0
           enterprise 2024 1 2 9 sales   2 27 3 0.000003 3
           enterprise -    - - - sales   1 9  1 0.000001 1""",
    )


def test_budget_pacing(run):
    flights = [
        ("100", "2024-06-14", "2024-06-23"),
        ("1", "2024-06-15", "2024-06-15"),
        ("1", "2024-06-16", "2024-06-20"),
        ("1", "2024-06-01", "2024-06-14"),
        ("0", "2024-06-01", "2024-06-30"),
        ("1", "2024-06-01", "TBD"),
    ]
    result = run(
        "budget_pacing",
        campaign_data=[
            row
            for line_id, (budget, start, end) in enumerate(flights, start=1)
            for row in booking(
                line_id,
                campaign_id=10,
                budget=budget,
                flight_start=start,
                flight_end=end,
            )
        ],
        engagement_metrics=[
            row
            for day in range(13, 17)
            for row in revised(day, f"2024-06-{day}", spend=day)
        ],
    )
    assert_rows(result, "1 10 100 10 2 29 1.45 \n 2 10 1 1 1 0 0")


def test_out_of_flight_delivery(run):
    result = run(
        "out_of_flight_delivery",
        campaign_data=[
            *booking(
                1, campaign_id=10, flight_start="2024-04-04", flight_end="2024-04-05"
            ),
            *booking(2, flight_start="TBD", flight_end="2024-04-04"),
        ],
        engagement_metrics=[
            *(
                delivery(
                    line_id,
                    f"2024-04-0{day}",
                    line_id=line_id,
                    impressions=day,
                    spend=1,
                )
                for line_id in (1, 2, 3)
                for day in (1, 3, 4, 5, 6)
            ),
            *revised(8, APRIL_1, impressions=10),
            delivery(9, APRIL_8, impressions=0, spend=50),
        ],
    )
    assert_rows(
        result,
        """1 before 10 2 3 14 2
           1 after  10 1 1 6  1
           2 after  -  2 2 11 2""",
    )


def test_spend_response_curve(run):
    campaigns = [
        [(n * n, 10 * n) for n in range(1, 11)] + [(5, 0), (-1, 5)],
        [(n, 1) for n in range(1, 11)],
        [(4, n) for n in range(1, 11)],
        [(n, n) for n in range(1, 10)],
    ]
    daily_records = [
        (delivery(line_id, f"2024-04-{day:02d}", line_id=line_id), spend_and_revenue)
        for line_id, daily_metrics in enumerate(campaigns)
        for day, spend_and_revenue in enumerate(daily_metrics, start=1)
    ]
    result = run(
        "spend_response_curve",
        campaign_data=[
            row for line_id in range(4) for row in booking(line_id, campaign_id=line_id)
        ],
        engagement_metrics=[
            row | {"spend": spend} for row, (spend, _) in daily_records
        ],
        conversion_metrics=[
            row | {"revenue": revenue} for row, (_, revenue) in daily_records
        ],
    )
    assert_rows(result, "0 10 0.5 2.3026 1 \n 1 10 0 0 -")


AUDIENCE_TABLES = {
    "engagement_metrics": [
        delivery(1, APRIL_1, spend=50),
        *revised(
            2, APRIL_2, age_band="65+", gender=" MALE", impressions=4, clicks=1, spend=2
        ),
        delivery(3, APRIL_2, gender="", spend=3),
        delivery(4, APRIL_8, spend=60),
    ],
    "conversion_metrics": [
        delivery(1, APRIL_2, gender="male", conversions=1, revenue=9),
        delivery(2, APRIL_2, line_id=3),
    ],
}


def test_age_facts(run):
    assert_rows(
        run(
            "load_age_facts",
            **AUDIENCE_TABLES,
            gold_age=[make_fact_row(1, APRIL_1, spend=1)] * 2,
        ),
        """1 04-01 -  -   0 0 1 0 0
           1 04-02 10 65+ 4 1 2 0 0
           1 04-02 10 -   0 0 3 1 9
           3 04-02 -  -   0 0 0 0 0""",
    )


def test_gender_facts(run):
    assert_rows(
        run(
            "load_gender_facts",
            **AUDIENCE_TABLES,
            gold_gender=[make_fact_row(1, APRIL_1, gender="Male")],
        ),
        """1 04-01 -  Male    0 0 0 0 0
           1 04-02 10 male    4 1 2 1 9
           1 04-02 10 unknown 0 0 3 0 0
           3 04-02 -  unknown 0 0 0 0 0""",
    )


def test_load_with_lookback(run):
    result = run(
        "load_with_lookback",
        gold_line=[make_fact_row(1, "2024-06-21", spend=500)],
        conversion_metrics=[
            delivery(0, f"2024-06-{day}", revenue=1) for day in (22, 23)
        ],
        engagement_metrics=[
            delivery(1, "2024-06-09", spend=9),
            delivery(1, "2024-06-10", spend=10),
            delivery(2, "2024-06-10", spend=5, loaded_at="2024-06-23 12:00:01"),
            delivery(1, "2024-06-22", spend=20),
            delivery(
                1,
                "2024-06-22",
                spend=27,
                revision=2,
                line_id=2,
                loaded_at="2024-06-27 12:00",
            ),
        ],
    )
    assert_rows(
        result,
        """06-10 1 10 1 10 0 15 0 5
           06-22 5 20 2 27 1 27 7 0""",
    )


def test_refresh_campaign_tables(run):
    metadata = {"campaign_name": "a", "advertiser_id": 7, "budget": 1}
    metadata |= dict.fromkeys(("report_date", "flight_start", "flight_end"), APRIL_1)
    result = run(
        "refresh_campaign_tables",
        gold_line=[
            make_fact_row(1, APRIL_1, campaign_id=20, spend=5),
            make_fact_row(3, APRIL_1, campaign_id=30, spend=6),
            make_fact_row(4, APRIL_1, campaign_id=10, spend=7),
        ],
        gold_meta=[metadata | {"line_id": line_id} for line_id in (3, 4)],
        engagement_metrics=revised(1, APRIL_1, spend=1),
        conversion_metrics=[delivery(1, APRIL_1)],
    )
    assert_rows(
        result,
        """10 history           updated   1 2 7 8
           10 missing_attribute inserted  - 1 - -
           20 history           removed   1 - 5 -
           20 no_meta           removed   1 - - -
           30 history           unchanged 1 1 6 6""",
    )
