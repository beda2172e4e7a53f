"""Test each data quality check on handwritten rows covering its statuses and boundary cases."""

import pytest

from adtally.catalog import all_queries
from tests.by_hand import assert_rows, booking, revised
from tests.support import delivery, make_fact_row, write_tables

APRIL_1 = "2024-04-01"
APRIL_2 = "2024-04-02"
APRIL_3 = "2024-04-03"
REPORT_DATE = "2024-04-21"


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: all_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def make_sku_fact_row(line_id, day, sales=0, units=0):
    return {
        "line_id": line_id,
        "report_date": day,
        "units": units,
        "sales_amount": sales,
    }


def test_gold_vs_source(run):
    result = run(
        "check_gold_vs_source",
        engagement_metrics=revised(1, APRIL_1, impressions=10, spend=5),
        conversion_metrics=[delivery(1, APRIL_1, line_id=2, conversions=1, revenue=8)],
        product_metrics=[
            delivery(1, APRIL_1, units=2, sales_amount="1.0000000005"),
            delivery(2, APRIL_1, units=1, sales_amount="1e19"),
        ],
        gold_line=[make_fact_row(1, APRIL_1, impressions=5, spend=5)] * 2,
        gold_sku=[make_sku_fact_row(1, APRIL_2, sales=4, units=6)],
    )
    assert (
        result.where("dataset IN ('age', 'gender') AND status = 'only_source'").count()
        == 12
    )
    assert_rows(
        result.where("dataset IN ('line', 'sku')"),
        """line 04-01 lines         2  1 -1 differs
           line 04-01 impressions  10 10  0 ok
           line 04-01 clicks        0  0  0 ok
           line 04-01 spend         5 10  5 differs
           line 04-01 conversions   1  0 -1 differs
           line 04-01 revenue       8  0 -8 differs
           sku  04-01 lines         1  -  - only_source
           sku  04-01 units         3  -  - only_source
           sku  04-01 sales_amount  1  -  - only_source
           sku  04-02 lines         -  1  - only_gold
           sku  04-02 units         -  6  - only_gold
           sku  04-02 sales_amount  -  4  - only_gold""",
    )


def test_report_date_rows(run):
    result = run(
        "check_report_date_rows",
        gold_line=[
            make_fact_row(1, REPORT_DATE),
            make_fact_row(2, REPORT_DATE),
            *[make_fact_row(1, "2024-04-22")] * 2,
        ],
        gold_age=[
            *[make_fact_row(1, REPORT_DATE)] * 3,
            make_fact_row(1, REPORT_DATE, age_band="65+"),
        ],
        gold_gender=[make_fact_row(1, "2024-04-20", gender="male")],
    )
    assert_rows(
        result,
        """line   04-21 2 0 2 04-22 ok
           age    04-21 4 2 1 04-21 repeated
           gender 04-21 0 0 0 04-20 missing
           sku    04-21 0 0 0 -     missing""",
    )


def test_meta_completeness(run):
    complete_row = {
        "campaign_id": 1,
        "advertiser_id": 1,
        "campaign_name": "a",
        "budget": 1,
    }
    complete_row |= dict.fromkeys(
        ("report_date", "flight_start", "flight_end"), REPORT_DATE
    )
    result = run(
        "check_meta_completeness",
        gold_line=[
            make_fact_row(1, REPORT_DATE),
            make_fact_row(2, REPORT_DATE),
            make_fact_row(9, "2024-04-20"),
        ],
        gold_age=[make_fact_row(2, REPORT_DATE), make_fact_row(3, REPORT_DATE)],
        gold_gender=[make_fact_row(4, REPORT_DATE, gender="male")],
        gold_sku=[make_sku_fact_row(5, REPORT_DATE)],
        gold_meta=[
            complete_row | {"line_id": 1},
            {"line_id": 1, "report_date": APRIL_1},
            *[complete_row | {"line_id": 2, "campaign_name": "  ", "flight_end": None}]
            * 2,
            complete_row | {"line_id": 3, "report_date": "2024-04-20", "budget": None},
            complete_row | {"line_id": 4, "campaign_name": None, "campaign_id": None},
        ],
    )
    assert_rows(
        result,
        """no_meta       5 1 failed
           repeated_meta 5 2 failed
           stale_meta    5 1 failed
           campaign_id   5 1 failed
           advertiser_id 5 0 ok
           campaign_name 5 2 failed
           budget        5 1 failed
           flight_start  5 0 ok
           flight_end    5 1 failed""",
    )


def test_two_sided_period(run):
    result = run(
        "check_two_sided_period",
        gold_line=[
            make_fact_row(1, f"2024-04-{day:02d}", revenue=3)
            for day in (8, 9, 9, 10, 11)
        ],
        gold_sku=[
            make_sku_fact_row(1, f"2024-04-{day:02d}", sales=6)
            for day in (9, 10, 20, 21)
        ],
    )
    no_data_rows = "".join(f"\n04-{day} - - - no_data" for day in range(12, 20))
    assert_rows(
        result,
        f"""04-09 6 6  0 ok
            04-10 3 6 -3 differs
            04-11 3 -  - only_line{no_data_rows}
            04-20 - 6  - only_sku""",
    )


DRIFTED_TABLES = {
    "engagement_metrics": [
        *revised(1, APRIL_1, spend=5),
        delivery(2, APRIL_1, line_id=2, spend=7, clicks=1),
        delivery(3, APRIL_2, spend=11),
    ],
    "conversion_metrics": [delivery(1, APRIL_1, line_id=3, revenue=1)],
    "gold_line": [
        *[make_fact_row(1, APRIL_1, spend=5)] * 2,
        make_fact_row(2, APRIL_1, spend="7.000000001"),
        make_fact_row(4, APRIL_1, spend=2),
        make_fact_row(1, APRIL_3, spend=13),
    ],
}


def test_line_drift(run):
    assert_rows(
        run("check_line_drift", **DRIFTED_TABLES),
        """2 04-01 differs     clicks,spend 7.000000001 7
           3 04-01 only_source -            -           0
           4 04-01 only_gold   -            2           -""",
    )


def test_upsert_change_audit(run):
    assert_rows(
        run("upsert_change_audit", **DRIFTED_TABLES),
        """04-01 1 1 1 1 -0.000000001
           04-02 1 0 0 0 11
           04-03 0 0 0 1 0""",
    )


def test_daily_amounts(run):
    result = run(
        "check_daily_amounts",
        **DRIFTED_TABLES,
        product_metrics=[delivery(1, APRIL_1, sales_amount=" 4 ")],
        gold_sku=[make_sku_fact_row(1, APRIL_1, sales=4)] * 2,
    )
    assert_rows(
        result.where("dataset IN ('line', 'sku')"),
        """line 04-01 3 14.000000001 12 differs
           line 04-02 0 -            11 only_source
           line 04-03 1 13           -  only_gold
           sku  04-01 1 4            4  ok""",
    )


def test_breakdown_totals(run):
    result = run(
        "check_breakdown_totals",
        gold_line=[
            *[make_fact_row(1, APRIL_1, impressions=3, spend=3)] * 2,
            make_fact_row(2, APRIL_1, spend=5),
        ],
        gold_age=[
            *[make_fact_row(1, APRIL_1, impressions=1, spend=1)] * 2,
            make_fact_row(1, APRIL_1, impressions=2, spend=2, age_band="65+"),
            make_fact_row(3, APRIL_2, impressions=4),
        ],
        gold_gender=[
            make_fact_row(1, APRIL_1, impressions=3, spend=3, revenue=1, gender="male"),
            make_fact_row(2, APRIL_1, spend=5, gender="male"),
        ],
    )
    assert_rows(
        result,
        """age    2 04-01 only_line      0 -5
           age    3 04-02 only_breakdown 4  0
           gender 1 04-01 differs        0  0""",
    )


def test_campaign_moves(run):
    result = run(
        "check_campaign_moves",
        campaign_data=[*booking(1, campaign_id=20), *booking(2)],
        gold_line=[
            *(
                make_fact_row(1, day, campaign_id=10, spend=2)
                for day in (APRIL_1, APRIL_1, APRIL_2)
            ),
            make_fact_row(1, APRIL_3, spend=3),
            make_fact_row(1, REPORT_DATE, campaign_id=20),
            make_fact_row(2, APRIL_1),
            make_fact_row(3, APRIL_1, campaign_id=10),
        ],
    )
    assert_rows(result, "1 20 10 2 04-01 04-02 4 \n 1 20 - 1 04-03 04-03 3")


def test_social_overlap(run):
    network = [(APRIL_1, 2), (APRIL_1, 2), (APRIL_2, None), (APRIL_3, 50), (None, 60)]
    enterprise = [(APRIL_1, 2_000_000), (APRIL_2, 1), ("2024-4-3", 5), (None, 6)]
    result = run(
        "check_social_overlap",
        social_network_daily=[
            {"campaign_id": 1, "report_date": day, "spend": spend}
            for day, spend in network
        ],
        social_enterprise_daily=[
            {"campaign_id": campaign, "activity_date": day, "spend_micros": micros}
            for day, micros in enterprise
            for campaign in (1, 2)
        ],
    )
    assert_rows(result, "1 2 04-01 04-02 2 2.000001 1")


def test_missing_days(run):
    result = run(
        "check_missing_days",
        gold_line=[
            *(make_fact_row(1, f"2024-04-0{day}") for day in (1, 1, 5, 6, 8)),
            make_fact_row(2, APRIL_3),
        ],
        gold_age=[make_fact_row(1, "2024-02-28"), make_fact_row(1, "2024-03-01")],
    )
    assert_rows(
        result,
        """line 1 04-02 04-04 3 2
           line 1 04-07 04-07 1 1
           age  1 02-29 02-29 1 1""",
    )


def test_unknown_lines(run):
    result = run(
        "check_unknown_lines",
        campaign_data=[
            {"line_id": 1, "updated_at": ts}
            for ts in ("2024-04-02 23:00", "2024-05-01")
        ],
        engagement_metrics=[*revised(1, APRIL_1), delivery(2, APRIL_2)],
        product_metrics=[
            delivery(1, APRIL_1, line_id=2),
            delivery(1, APRIL_3, line_id=2),
        ],
    )
    assert_rows(
        result,
        """engagement_metrics 1 before_setup 1 04-01 04-01
           product_metrics    2 unknown_line 2 04-01 04-03""",
    )


def test_held_up_lines(run):
    result = run(
        "check_held_up_lines",
        engagement_metrics=[
            *(delivery(line, APRIL_1, line_id=line) for line in range(9)),
            *(
                delivery(10 + line, APRIL_1, line_id=line, loaded_at=APRIL_3)
                for line in (0, 9)
            ),
            delivery(20, APRIL_2),
            delivery(21, APRIL_2, line_id=2, loaded_at="2024-04-06"),
        ],
        conversion_metrics=[delivery(1, APRIL_1, loaded_at="2024-04-04")],
    )
    assert_rows(
        result,
        """engagement_metrics 04-01 1 10 1 0.1 ok
           engagement_metrics 04-02 3  2 1 0.5 held_up
           conversion_metrics 04-01 1  1 1 1   silent""",
    )


@pytest.mark.parametrize(
    ("products", "expected"),
    [
        (
            [delivery(1, APRIL_1)],
            """engagement_metrics 04-01 04-03 04-09T00:00:00 3 0 04-02 False
               conversion_metrics 04-01 04-01 04-02T06:00:00 1 2 04-02 True
               product_metrics    04-01 04-01 04-02T06:00:00 1 2 04-02 True""",
        ),
        (
            [],
            """engagement_metrics 04-01 04-03 04-09T00:00:00 3 0 - False
               conversion_metrics 04-01 04-01 04-02T06:00:00 1 2 - False
               product_metrics    -     -     -              0 - - True""",
        ),
    ],
    ids=["two lag", "one is empty"],
)
def test_source_freshness(run, products, expected):
    result = run(
        "source_freshness",
        engagement_metrics=[
            delivery(1, APRIL_1, loaded_at="2024-04-09"),
            *revised(2, APRIL_3),
        ],
        conversion_metrics=[delivery(1, APRIL_1)],
        product_metrics=products,
    )
    assert_rows(result, expected)


def test_source_measure_profile(run):
    result = run(
        "source_measure_profile",
        conversion_metrics=[*revised(1, APRIL_1, conversions=0), delivery(2, APRIL_1)],
        product_metrics=[delivery(1, APRIL_2, units=-2)],
    )
    assert_rows(
        result,
        """conversion_metrics 04-01 conversions 4 2 1 2 0  0 999
           conversion_metrics 04-01 revenue     4 2 4 0 0  - -
           product_metrics    04-02 units       1 1 0 0 1 -2 -2""",
    )


def test_late_arrival_profile(run):
    arrivals = [
        (1, 1, "2024-04-09"),
        (1, 2, APRIL_2),
        (1, 3, "2024-04-05"),
        (2, 1, APRIL_1),
    ] * 2
    rows = [
        delivery(record_id, APRIL_2, revision=revision, loaded_at=ts)
        for record_id, revision, ts in arrivals
    ]
    assert_rows(
        run("late_arrival_profile", product_metrics=rows),
        """product_metrics first -1 1 0.5
           product_metrics first  0 1 1
           product_metrics final -1 1 0.5
           product_metrics final  3 1 1""",
    )


def test_restatement_impact(run):
    result = run(
        "restatement_impact",
        campaign_data=booking(1, campaign_id=10),
        engagement_metrics=[
            *revised(1, APRIL_1, spend=1000),
            delivery(2, APRIL_1, spend=5, revision=3),
            *[delivery(3, APRIL_2, spend=5)] * 2,
            delivery(4, APRIL_3, spend=4),
            delivery(4, APRIL_3, revision=2, line_id=2),
        ],
    )
    assert_rows(result, "10 04-01 2 1 1004 1005 1 \n - 04-03 1 1 4 0 -4")


def test_load_window_plan(run):
    result = run(
        "load_window_plan",
        engagement_metrics=[*revised(1, "2024-05-02"), delivery(2, "2024-06-30")],
        conversion_metrics=[
            delivery(i, f"2024-{month_day}")
            for i, month_day in enumerate(["05-01", "05-09", "06-28"])
        ],
        gold_line=[make_fact_row(1, REPORT_DATE)],
    )
    assert result.count() == 20
    assert_rows(
        result.where("dataset IN ('line', 'age', 'sku')"),
        """line derived     04-21 06-29 True  6
           line start_given 06-28 06-29 False 0
           line end_given   04-21 04-22 False 0
           line both_given  05-01 05-09 True  3
           age  derived     -     06-29 True  6
           age  start_given 06-28 06-29 False 0
           age  end_given   -     04-22 True  0
           age  both_given  05-01 05-09 True  3
           sku  derived     -     -     False 0
           sku  start_given 06-28 -     False 0
           sku  end_given   -     04-22 True  0
           sku  both_given  05-01 05-09 True  0""",
    )


def test_coerce_date_patterns(run):
    date_strings = [
        APRIL_2,
        "04/02/2024",
        "2024-04-02 23:59:59",
        "20240402",
        "2024-4-02",
        "TBD",
        "",
        None,
    ]
    rows = [
        delivery(i, APRIL_3, exposure_date=text) for i, text in enumerate(date_strings)
    ]
    assert_rows(
        run("coerce_date_patterns", conversion_metrics=rows * 2),
        """0 1 04-02 yyyy-MM-dd          False
           1 1 04-02 MM/dd/yyyy          False
           2 1 04-02 yyyy-MM-dd HH:mm:ss False
           3 1 04-02 yyyyMMdd            False
           4 1 04-02 yyyy-M-d            False
           5 1 -     -                   True
           6 1 -     -                   True
           7 1 -     -                   False""",
    )
