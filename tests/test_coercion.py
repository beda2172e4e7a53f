"""Tests for casting and validating columns against their declared type tags."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from adtally.errors import CoercionError, ConfigError
from adtally.operators.coercion import (
    coerce,
    conversions,
    enforce,
    first_strict_failure,
    count_lenient_outcomes,
)
from adtally.operators.frames import literal_frame
from tests.support import to_sorted_rows


@pytest.mark.parametrize(
    ("given_type", "value", "tag", "result_type", "result"),
    [
        ("string", "1.0000000015", "bignum", "decimal(38,9)", Decimal("1.000000002")),
        ("double", 0.1, "bignum", "decimal(38,9)", Decimal("0.1")),
        ("double", float("inf"), "bignum", "decimal(38,9)", None),
        (
            "decimal(20,10)",
            Decimal("0.0000000025"),
            "bignum",
            "decimal(38,9)",
            Decimal("2e-9"),
        ),
        ("string", "-5e-19", "bignumeric", "decimal(38,18)", Decimal("-1e-18")),
        ("bigint", 7, "bignumeric", "decimal(38,18)", 7),
        ("string", "2024-04-02", "date", "date", date(2024, 4, 2)),
        ("timestamp_ntz", "2024-04-02 23:59:59", "date", "date", date(2024, 4, 2)),
        ("int", 20240402, "date", "date", None),
        ("string", " 1e3 ", "float64", "double", 1000.0),
        ("double", -2.9, "int64", "bigint", -2),
        ("string", "12", "Int64", "bigint", 12),
        ("int", -7, "bool", "boolean", True),
        ("int", 0, "bool", "boolean", False),
        (
            "date",
            date(2024, 4, 2),
            "datetime64[ns]",
            "timestamp_ntz",
            datetime(2024, 4, 2),
        ),
        ("bigint", 5000000001, "str", "string", "5000000001"),
        ("bigint", None, "str", "string", None),
        ("string", "1.25", "decimal(5,1)", "decimal(5,1)", Decimal("1.3")),
    ],
)
def test_enforce_casts_to_tagged_type(
    spark, given_type, value, tag, result_type, result
):
    typed_df = enforce(literal_frame(spark, [(value,)], f"x {given_type}"), {"x": tag})
    assert (typed_df.dtypes, to_sorted_rows(typed_df)) == (
        [("x", result_type)],
        [(result,)],
    )


@pytest.mark.parametrize(
    ("given_type", "value", "tag"),
    [
        ("string", "", "bignumeric"),
        ("string", "1e20", "bignumeric"),
        ("string", "NaN", "float64"),
        ("string", "1e39", "float32"),
        ("string", "1.7", "int64"),
        ("double", float("nan"), "int64"),
        ("double", 2.0**63, "int64"),
        ("bigint", 2**31, "int32"),
        ("string", "perhaps", "bool"),
        ("string", "2024-04-02", "datetime64[ns]"),
    ],
)
def test_strict_cast_failure_reports_column_and_tag(spark, given_type, value, tag):
    with pytest.raises(CoercionError) as exc_info:
        enforce(
            literal_frame(spark, [(value,), (None,)], f"x {given_type}"), {"x": tag}
        )
    assert (
        str(exc_info.value) == f"1 value(s) of column 'x' do not fit type tag '{tag}'"
    )


def test_enforce_skips_missing_columns_and_preserves_column_order(spark):
    df = literal_frame(spark, [("1", "2", "3")], "a string, `b.x y` string, c string")
    typed_df = enforce(df, {"z": "no such tag", "b.x y": "int64", "c": "category"})
    assert typed_df.dtypes == [("a", "string"), ("b.x y", "bigint"), ("c", "string")]


def test_reports_first_strict_failure_in_schema_order(spark):
    rows = [("x", "x", "x"), ("x", "1", "x"), ("1", "1", "x")]
    df = literal_frame(spark, rows, "a string, b string, c string")
    schema = {"c": "bignum", "b": "int64", "a": "int64"}
    assert to_sorted_rows(df.select(first_strict_failure(df, schema))) == [
        (None,),
        ("a",),
        ("b",),
    ]
    assert to_sorted_rows(coerce(df, schema)) == [
        (None, None, None),
        (None, 1, None),
        (1, 1, None),
    ]
    with pytest.raises(CoercionError, match="'b'"):
        enforce(df, schema)


def test_skips_conversion_when_types_already_match(spark):
    df = literal_frame(spark, [], "n bigint, day date, spend decimal(38,9)")
    schema = {"n": "int64", "day": "date", "spend": "decimal(38,9)"}
    assert conversions(df, schema) == []
    assert count_lenient_outcomes(df, schema) is None


def test_lenient_outcomes_count_rejected_by_value_and_accepted_in_total(spark):
    df = literal_frame(
        spark, [("1",), ("2",), ("",), ("n/a",), ("n/a",), (None,)], "x string"
    )
    outcomes_df = count_lenient_outcomes(df, {"x": "bignum"}).select(
        "raw_value", "occurrences"
    )
    assert to_sorted_rows(outcomes_df) == [(None, 2), ("", 1), ("n/a", 2)]


@pytest.mark.parametrize("tag", ["money", "big num"])
def test_unknown_tag_raises_config_error(spark, tag):
    with pytest.raises(ConfigError, match=tag):
        coerce(literal_frame(spark, [], "x string"), {"x": tag})


def test_unsupported_cast_reports_column_and_tag(spark):
    with pytest.raises(ConfigError, match="'day'.*'bool'"):
        coerce(literal_frame(spark, [], "day date"), {"day": "bool"})


def test_date_tag_uses_first_matching_pattern(spark):
    expected = {
        "04/02/2024": date(2024, 4, 2),
        "13/01/2024": date(2024, 1, 13),
        "2024-03-10 02:30:59": date(2024, 3, 10),
        "15821010": date(1582, 10, 10),
        "2.4.0001": date(1, 4, 2),
        "31.12.9999": date.max,
    }
    invalid = [
        None,
        "",
        " 20240402",
        "20240402\n",
        "20230229",
        "00000101",
        "4/2/2024",
        "2x4x2024",
    ]
    expected |= dict.fromkeys(
        [*invalid, "2024-04-02 24:00:00", "٢٠٢٤٠٤٠٢", "2024-04-02"]
    )
    df = literal_frame(
        spark, [(text, text) for text in expected], "text string, day string"
    )
    tag = "date(MM/dd/yyyy|dd/MM/yyyy|yyyy-MM-dd HH:mm:ss|yyyyMMdd|d.M.yyyy)"
    assert dict(to_sorted_rows(enforce(df, {"day": tag}))) == expected


@pytest.mark.parametrize(
    "pattern", ["", "yyyy-MM", "yy-MM-dd", "yyyy-MMM-dd", "yyyy-MM-dd-d"]
)
def test_rejects_invalid_date_pattern(spark, pattern):
    with pytest.raises(ConfigError, match="date pattern"):
        coerce(literal_frame(spark, [], "day string"), {"day": f"date({pattern})"})
