"""String helpers for normalizing labels, quoting column names and formatting report cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

_HTML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def normalize_label(column: str) -> Column:
    """Trim and lowercase a label."""
    return F.lower(F.trim(column))


def clean_label(column: str) -> Column:
    """Return the normalized label, or ``unknown`` if it is null or blank."""
    return F.when(is_blank(column), "unknown").otherwise(normalize_label(column))


def is_blank(column: str) -> Column:
    """Return whether the value is null, empty or only spaces."""
    return F.coalesce(F.trim(column), F.lit("")) == ""


def escape_html(text: Column) -> Column:
    """Escape ``&``, ``<`` and ``>`` as HTML entities, leaving other characters unchanged."""
    for character, entity in _HTML_ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def format_decimal(value: Column, data_type: DecimalType) -> Column:
    """Format a decimal at full scale, avoiding Spark's scientific notation (e.g. ``0E-9``)."""
    return F.replace(F.format_number(value, data_type.scale), F.lit(","))


def format_cell(value: Column, data_type: DataType) -> Column:
    """Format a report cell, rendering decimals at full scale and null as ``None``."""
    is_decimal = isinstance(data_type, DecimalType)
    text = format_decimal(value, data_type) if is_decimal else value.cast("string")
    return F.coalesce(text, F.lit("None"))


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"
