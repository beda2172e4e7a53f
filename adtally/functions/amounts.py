"""Parse amount strings into exact numeric values.

A valid amount consists of ASCII digits with an optional sign, decimal point, exponent and
surrounding spaces: ``12.50``, `` 7 ``, ``.5``, ``1999e-2``. All parsers return null for any other
input, regardless of the session's ANSI mode.

Extracting a number's components is much more expensive than a regex match, so it is done only for
the few values that a match flags as a possible rounding tie or as having an extreme exponent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_AMOUNT_PATTERN = (
    r"\A *+[+-]?(?=\.?[0-9])([0-9]*+)\.?+([0-9]*+)(?:[eE]([+-]?[0-9]++))? *+\z"
)

# Fast path: nearly all amounts need no rounding or range check, just one match and one cast.
_SHORT_AMOUNT_PATTERN = r"\A-?[0-9]{1,18}+(?:\.[0-9]{1,9}+)?\z"

# These patterns assume the input is already known to be a valid amount.
_ZERO_PATTERN = r"\A[ +\-0.]*+(?:[eE]|\z)"
_ENDS_IN_FIVE_PATTERN = r"5[0.]*+(?:[eE ]|\z)"
_LARGE_EXPONENT_PATTERN = r"[eE][+-]?[0-9]{3}"

_TRAILING_ZEROS_PATTERN = r"(?<!0)0++\z"

_AMOUNT_TYPE = DecimalType(28, 9)
_PRICE_TYPE = DecimalType(38, 18)


def parse_amount(text: Column) -> Column:
    """Parse a decimal, rounding half to even once to 9 places. Magnitudes >= 1e19 yield null.

    A cast rounds half up, which differs only on exact ties. A tie has exactly ten significant
    decimal places, so only those values are cast losslessly to scale 10 and rounded by ``bround``.
    """
    _, fractional_digits = _split_decimal_digits(text)
    is_tie = text.rlike(_ENDS_IN_FIVE_PATTERN) & (
        fractional_digits == _AMOUNT_TYPE.scale + 1
    )
    widened = text.try_cast(
        DecimalType(_AMOUNT_TYPE.precision + 1, _AMOUNT_TYPE.scale + 1)
    )
    rounded_half_even = F.bround(widened, _AMOUNT_TYPE.scale).try_cast(_AMOUNT_TYPE)
    return _guard_extreme_exponent(
        text,
        _AMOUNT_TYPE,
        F.when(is_tie, rounded_half_even).otherwise(text.try_cast(_AMOUNT_TYPE)),
    )


def parse_price(text: Column) -> Column:
    """Parse a decimal, rounding half away from zero to 18 places. Magnitudes >= 1e20 yield null."""
    return _guard_extreme_exponent(text, _PRICE_TYPE, text.try_cast(_PRICE_TYPE))


def parse_double(text: Column) -> Column:
    """Parse to the nearest double, returning null if the result is not finite."""
    return _finite_or_null(text, text.try_cast("double"))


def parse_float(text: Column) -> Column:
    """Parse to the nearest single-precision float, returning null if the result is not finite."""
    return _finite_or_null(text, text.try_cast("float"))


def _finite_or_null(text: Column, value: Column) -> Column:
    return F.when(text.rlike(_AMOUNT_PATTERN) & (F.abs(value) < float("inf")), value)


def _guard_extreme_exponent(
    text: Column, decimal_type: DecimalType, rounded: Column
) -> Column:
    """Return ``rounded``, short-circuiting extreme exponents to 0 (underflow) or null (overflow).

    A cast would expand such exponents digit by digit.
    """
    integer_digits, fractional_digits = _split_decimal_digits(text)
    has_large_exponent = text.rlike(_LARGE_EXPONENT_PATTERN)
    rounds_to_zero = text.rlike(_ZERO_PATTERN) | (
        has_large_exponent & (integer_digits < -decimal_type.scale)
    )
    return (
        F.when(text.rlike(_SHORT_AMOUNT_PATTERN), text.try_cast(decimal_type))
        .when(~text.rlike(_AMOUNT_PATTERN), None)
        .when(rounds_to_zero, F.lit(0).cast(decimal_type))
        .when(has_large_exponent & (fractional_digits <= -decimal_type.precision), None)
        .otherwise(rounded)
    )


def _split_decimal_digits(text: Column) -> tuple[Column, Column]:
    """Count the integer digits and significant fractional digits after applying the exponent."""
    integer_part, fractional_part, exponent = (
        F.regexp_extract(text, _AMOUNT_PATTERN, group) for group in (1, 2, 3)
    )
    significant_digits = F.length(
        F.regexp_replace(
            F.concat(integer_part, fractional_part), _TRAILING_ZEROS_PATTERN, ""
        )
    )
    integer_digits = F.length(integer_part) + F.coalesce(
        exponent.try_cast("double"), F.lit(0.0)
    )
    return integer_digits, significant_digits - integer_digits
