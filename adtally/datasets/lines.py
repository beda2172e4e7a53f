"""Line attribute lookups from source bookings and curated metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import sum_measures
from adtally.functions.text import is_blank
from adtally.operators.coercion import coerce
from adtally.operators.joins import lookup
from adtally.operators.revisions import get_latest_rows
from adtally.sources.tables import BOOKINGS, GOLD_META
from adtally.sources.warehouse import Warehouse


def get_latest_bookings(warehouse: Warehouse) -> DataFrame:
    """Return the latest raw booking for each line. Budget and flight dates remain strings."""
    return get_latest_rows(warehouse.read(BOOKINGS), ["line_id"], "updated_at")


def line_setups(warehouse: Warehouse, *columns: str) -> DataFrame:
    """Return each line's latest booking, typed, with ``line_id`` and ``columns`` (default: all)."""
    bookings_df = get_latest_bookings(warehouse)
    return coerce(
        bookings_df.select("line_id", *columns) if columns else bookings_df,
        BOOKINGS.text_tags,
    )


def with_line_setup(df: DataFrame, warehouse: Warehouse, *columns: str) -> DataFrame:
    """Join the given line setup columns. Lines without a booking get nulls.

    The setup table grows with the number of lines, so pre-aggregate ``df`` by line where possible.
    """
    return lookup(df, line_setups(warehouse, *columns), ["line_id"])


def aggregate_by_setup(
    df: DataFrame,
    warehouse: Warehouse,
    setup_columns: Sequence[str],
    dimensions: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Sum ``measures`` by ``setup_columns`` from the line setups and ``dimensions`` from ``df``.

    Rows are pre-aggregated by line, so a high-volume line contributes only a few rows to the join.
    """
    agg_exprs = sum_measures(*measures)
    line_totals_df = df.groupBy("line_id", *dimensions).agg(*agg_exprs)
    return (
        with_line_setup(line_totals_df, warehouse, *setup_columns)
        .groupBy(*setup_columns, *dimensions)
        .agg(*agg_exprs)
    )


def line_descriptions(warehouse: Warehouse) -> DataFrame:
    """Return the latest curated metadata record for each line."""
    return get_latest_rows(warehouse.read(GOLD_META), ["line_id"], "report_date")


def with_line_description(
    df: DataFrame, warehouse: Warehouse, *columns: str
) -> DataFrame:
    """Join the given curated metadata columns. Lines without metadata get nulls."""
    return lookup(
        df, line_descriptions(warehouse).select("line_id", *columns), ["line_id"]
    )


def lacks(attribute: str) -> Column:
    """Return whether a metadata attribute is missing: null, or blank for ``campaign_name``."""
    return (
        is_blank(attribute)
        if attribute == "campaign_name"
        else F.col(attribute).isNull()
    )
