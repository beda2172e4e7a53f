"""Sums, differences and ratios of media measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,9)"

ENGAGEMENT_MEASURES = ("impressions", "clicks", "spend")
CONVERSION_MEASURES = ("conversions", "revenue")
MEDIA_MEASURES = ENGAGEMENT_MEASURES + CONVERSION_MEASURES
PRODUCT_MEASURES = ("units", "sales_amount")

_MONEY_MEASURES = frozenset({"spend", "revenue", "sales_amount"})

# Adding two decimal(38,9) values needs a precision of 39, so Spark would reduce the scale to 8.
_MONEY_OPERAND_TYPE = "decimal(37,9)"


def total(value: Column | str) -> Column:
    """Return the sum, treating nulls as 0."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_money(value: Column | str) -> Column:
    """Return the sum cast to ``MONEY_TYPE``, treating nulls as 0."""
    return total(value).cast(MONEY_TYPE)


def sum_measures(*measures: str) -> list[Column]:
    """Return a sum expression for each measure, keeping its name and curated data type."""
    return [
        (sum_money(name) if name in _MONEY_MEASURES else total(name)).alias(name)
        for name in measures
    ]


def add_money(left: Column | str, right: Column | str) -> Column:
    """Return ``left + right``, preserving all nine decimal places."""
    return _cast(left, _MONEY_OPERAND_TYPE) + _cast(right, _MONEY_OPERAND_TYPE)


def subtract_money(left: Column | str, right: Column | str) -> Column:
    """Return ``left - right``, preserving all nine decimal places."""
    return _cast(left, _MONEY_OPERAND_TYPE) - _cast(right, _MONEY_OPERAND_TYPE)


def safe_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide as doubles without rounding; return null if the divisor is 0 or an operand is null."""
    return F.try_divide(_cast(dividend, "double"), _cast(divisor, "double"))


def _cast(value: Column | str, sql_type: str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast(sql_type)
