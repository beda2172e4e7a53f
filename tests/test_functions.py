"""Tests comparing column expressions with plain Python. Malformed inputs are synthetic."""

import html
import re
from datetime import date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from adtally.functions.amounts import parse_amount, parse_double, parse_price
from adtally.functions.dates import (
    parse_date,
    parse_timestamp,
    truncate_to_hour,
    timestamp_literal,
)
from adtally.functions.measures import (
    MONEY_TYPE,
    subtract_money,
    add_money,
    safe_divide,
)
from adtally.functions.text import format_cell, clean_label, escape_html
from tests.support import settings

# Synthetic malformed amounts.
INVALID_AMOUNTS = [
    None,
    "",
    " ",
    "-",
    ".",
    "e5",
    "1e",
    "NaN",
    "Infinity",
    "1,204.50",
    "$1",
    "1_000",
]
INVALID_AMOUNTS += [
    "1 2",
    "\t1",
    "1\n",
    "٥",
    "0x10",
    "1d",
    "1f",
    "--1",
    "12.5.0",
    "1e1.5",
]


def evaluate(spark, column_fn, texts):
    """Apply ``column_fn`` to each string and return the results in input order."""
    values = F.array(*map(F.lit, texts)).cast("array<string>")
    df = spark.range(1, numPartitions=1).select(F.explode(values).alias("text"))
    return df.select(column_fn(F.col("text"))).toArrow().column(0).to_pylist()


def round_exactly(text, scale, rounding, limit):
    value = Decimal(text).quantize(
        Decimal(1).scaleb(-scale), rounding, Context(prec=500)
    )
    return value if value.copy_abs() < limit else None


@pytest.fixture(params=["true", "false"], ids=["ansi", "not ansi"])
def any_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.mark.usefixtures("any_ansi_mode")
class TestInEitherAnsiMode:
    def test_amounts_are_rounded_once_half_to_even(self, spark):
        cases = {
            "1.0000000005": "1",
            "1.0000000015": "1.000000002",
            "-1.00000000250": "-1.000000002",
            "10000000005e-10": "1",
            "1.0000000005" + "0" * 50 + "1": "1.000000001",
            "1.0000000014" + "9" * 50: "1.000000001",
            " +.5E+1 ": "5",
            "0" * 60 + "7.": "7",
            "9999999999999999999.9999999994": "9999999999999999999.999999999",
        }
        assert evaluate(spark, parse_amount, cases) == [*map(Decimal, cases.values())]

    def test_amounts_overflow_to_null_at_1e19(self, spark):
        texts = ["1e19", "-1e19", "9999999999999999999.9999999995", "9" * 80]
        assert evaluate(spark, parse_amount, texts) == [None] * len(texts)

    @pytest.mark.parametrize("parse", [parse_amount, parse_price])
    def test_extreme_exponents_are_parsed_without_expansion(self, spark, parse):
        texts = [
            "1e-999999999",
            "0e999999999",
            "1e-" + "9" * 400,
            "1e2147483647",
            "1e" + "9" * 400,
        ]
        assert evaluate(spark, parse, texts) == [0, 0, 0, None, None]

    @pytest.mark.parametrize("parse", [parse_amount, parse_price, parse_double])
    def test_invalid_numbers_parse_to_null(self, spark, parse):
        assert evaluate(spark, parse, INVALID_AMOUNTS) == [None] * len(INVALID_AMOUNTS)

    def test_doubles_are_finite(self, spark):
        assert evaluate(spark, parse_double, [" 0.1 ", "1e999", "1e-999"]) == [
            0.1,
            None,
            0.0,
        ]

    def test_parse_date_requires_valid_date_in_exact_format(self, spark):
        valid = ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
        invalid = [
            None,
            "",
            "2023-02-29",
            "0000-01-01",
            "2024-4-2",
            "20240402",
            "04/02/2024",
        ]
        invalid += [
            " 2024-04-02",
            "2024-04-02\n",
            "2024-04-02 23:59:59",
            "+2024-04-02",
            "2024-04",
        ]
        expected = [*map(date.fromisoformat, valid), *[None] * len(invalid)]
        assert evaluate(spark, parse_date, valid + invalid) == expected

    def test_parse_timestamp_requires_exact_format(self, spark):
        invalid = [
            "2024-03-10",
            "2024-03-10T02:30:00",
            "2024-03-10 24:00:00",
            "2024-03-10 02:30:00.5",
        ]
        actual = evaluate(spark, parse_timestamp, ["2024-03-10 02:30:00", *invalid])
        assert actual == [datetime(2024, 3, 10, 2, 30), *[None] * len(invalid)]

    def test_decimal_cells_use_full_scale_without_scientific_notation(self, spark):
        texts = [
            "0.000000000",
            "-0.000000001",
            "12345678901234567890123456789.123456789",
            None,
        ]
        cells = evaluate(
            spark,
            lambda col: format_cell(col.cast(MONEY_TYPE), DecimalType(38, 9)),
            texts,
        )
        assert cells == [*texts[:-1], "None"]

    def test_safe_divide_returns_null_for_zero_or_null_divisor(self, spark):
        ratios = evaluate(
            spark, lambda col: safe_divide(F.lit(1), col), ["4", "0", None]
        )
        assert ratios == [0.25, None, None]


# Use few distinct digits to make rounding ties, carries and long runs of zeros likely.
AMOUNT_STRINGS = st.from_regex(
    re.compile(
        r" ?[+-]?([0159]{1,21}(\.[0459]{0,24})?|\.[0259]{9}50*)([eE][+-]?[0-2]?[0-9])? ?"
    ),
    fullmatch=True,
)


@hypothesis_settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(AMOUNT_STRINGS, min_size=40, max_size=40))
def test_amounts_and_prices_match_python_decimal(spark, texts):
    actual = evaluate(
        spark, lambda col: F.struct(parse_amount(col), parse_price(col)), texts
    )
    assert [tuple(pair.values()) for pair in actual] == [
        (
            round_exactly(text, 9, ROUND_HALF_EVEN, 10**19),
            round_exactly(text, 18, ROUND_HALF_UP, 10**20),
        )
        for text in texts
    ]


def test_money_arithmetic_preserves_nine_decimal_places(spark):
    epsilon = F.lit(Decimal("0.000000001")).cast(MONEY_TYPE)

    def add_and_subtract(col):
        return F.array(
            add_money(col.cast(MONEY_TYPE), epsilon),
            subtract_money(col.cast(MONEY_TYPE), epsilon),
        )

    assert evaluate(spark, add_and_subtract, ["5"]) == [
        [Decimal("5.000000001"), Decimal("4.999999999")]
    ]


def test_truncate_to_hour_preserves_hour_in_session_timezone_dst_gap(spark):
    timestamp = timestamp_literal(datetime(2024, 3, 10, 2, 30, 5, 7))
    assert evaluate(spark, lambda _: truncate_to_hour(timestamp), [""]) == [
        datetime(2024, 3, 10, 2)
    ]


def test_clean_label_lowercases_and_trims_only_spaces(spark):
    actual = evaluate(
        spark, lambda _: clean_label("text"), [" FEMALE ", "\tMale", "  ", None]
    )
    assert actual == ["female", "\tmale", "unknown", "unknown"]


def test_html_escaping_is_reversible(spark):
    texts = ["a<b & \"c\">'d'", "&lt;"]
    assert evaluate(spark, escape_html, texts) == [
        "a&lt;b &amp; \"c\"&gt;'d'",
        "&amp;lt;",
    ]
    assert [
        html.unescape(text) for text in evaluate(spark, escape_html, texts)
    ] == texts
