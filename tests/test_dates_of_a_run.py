"""Tests for load windows and report dates."""

from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from adtally.errors import ConfigError
from adtally.plans.period import Period, ReportDates
from adtally.plans.window import (
    ALL_DAYS,
    LoadWindow,
    common_end,
    distinct_days,
    parse_date_parameter,
)


def january(day):
    return date(2024, 1, day)


@pytest.mark.parametrize("parameter", ["NA", None])
def test_unset_date_parameter_parses_to_none(parameter):
    assert parse_date_parameter(parameter) is None


@pytest.mark.parametrize(
    "parameter", ["na", "", "2024-02-30", "02/01/2024", "2024-01-02 00:00"]
)
def test_rejects_invalid_date_parameter(parameter):
    with pytest.raises(ConfigError):
        parse_date_parameter(parameter)


@hypothesis_settings(database=None)
@given(st.dates(january(1), january(9)), st.dates(january(1), january(9)))
def test_window_has_days_uses_exclusive_bounds(start, end):
    assert LoadWindow(start, end).has_days == any(
        start < january(n) < end for n in range(1, 10)
    )


def test_window_is_unbounded_without_start_and_empty_without_end():
    assert LoadWindow(None, january(1)).has_days
    assert not LoadWindow(january(1), None).has_days
    assert not LoadWindow(None, None).has_days


def test_earliest_source_watermark_determines_window_end():
    assert common_end([january(9), january(5), january(7)]) == january(6)
    assert common_end([january(9), None]) is None
    assert common_end([]) == ALL_DAYS.end


def test_consecutive_windows_have_no_overlap_or_gap(spark):
    days_df = Period(january(1), january(9)).days(spark)
    first = LoadWindow(january(1), january(5))
    second = LoadWindow(january(4), january(9))
    covered_days = distinct_days(first.restrict(days_df)) + distinct_days(
        second.restrict(days_df)
    )
    assert covered_days == distinct_days(
        LoadWindow.spanning([first, second]).restrict(days_df)
    )
    assert covered_days == [january(n) for n in range(2, 9)]


def test_window_of_explicit_days_excludes_days_in_between(spark):
    days_df = Period(january(1), january(9)).days(spark)
    window = LoadWindow.of_days_in(days_df.where("day(report_date) IN (2, 7)"))
    assert distinct_days(window.restrict(days_df)) == [january(2), january(7)]
    assert not LoadWindow.of_days_in(days_df.limit(0)).has_days


@pytest.mark.parametrize(
    "day", [date.min, date(1582, 10, 10), date(1582, 10, 15), date.max]
)
def test_window_matches_sentinel_date_in_single_row_parquet_file(spark, tmp_path, day):
    pq.write_table(pa.table({"report_date": [day]}), tmp_path / "rows.parquet")
    df = spark.read.parquet(str(tmp_path))
    assert distinct_days(LoadWindow.of_days([day]).restrict(df)) == [day]


def test_default_report_dates_are_derived_from_today():
    dates = ReportDates.resolve(today=january(22))
    assert dates == ReportDates(january(9), january(20), january(21))
    assert date.today() - ReportDates.resolve().report <= timedelta(days=1)


def test_any_explicit_date_disables_all_defaults():
    dates = ReportDates.resolve(report="2024-01-05", today=january(22))
    assert dates.parameters() == {"report_date": january(5)}
    with pytest.raises(ConfigError):
        dates.period()
    with pytest.raises(ConfigError):
        ReportDates.resolve("2024-01-01", "2024-01-02").report_date()
