"""Daily fact tables and line metadata for the primary channel.

Each builder shuffles the records in the load window to find their current revisions, and the media
builders shuffle again by line and day. The window's date filters are pushed down through these
steps to the scans. Only aggregates are shuffled after that, and line setups are joined last, once
a high-volume line has been reduced to a few rows per day.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.datasets.lines import get_latest_bookings, with_line_setup
from adtally.functions.measures import MEDIA_MEASURES, PRODUCT_MEASURES, sum_measures
from adtally.functions.text import clean_label
from adtally.operators.frames import union_by_name
from adtally.operators.grouping import repartition_by_keys
from adtally.operators.joins import lookup
from adtally.plans.window import LoadWindow
from adtally.sources.tables import (
    CONVERSIONS,
    ENGAGEMENT,
    GOLD_AGE,
    GOLD_GENDER,
    GOLD_LINE,
    GOLD_META,
    GOLD_SKU,
    PRODUCTS,
    Table,
)
from adtally.sources.warehouse import Warehouse

MEDIA_SOURCES = (ENGAGEMENT, CONVERSIONS)
LINE_DAY_KEYS = ("line_id", "report_date")

# Builds an intermediate DataFrame that several dataset builders may share.
IntermediateBuilder = Callable[[Warehouse], DataFrame]


def media_rows(warehouse: Warehouse) -> DataFrame:
    """Union the current engagement and conversion rows: line, day, audience and the five measures.

    Gender labels are normalized, and each row has nulls for the other feed's measures. Aggregating
    the result combines both feeds without a join, which avoids fan-out.
    """
    return union_by_name(warehouse.current(source) for source in MEDIA_SOURCES).select(
        *LINE_DAY_KEYS,
        "age_band",
        clean_label("gender").alias("gender"),
        *MEDIA_MEASURES,
    )


def partition_media_by_line_day(warehouse: Warehouse) -> DataFrame:
    """Repartition :func:`media_rows` for aggregation by line and day, or at a finer grain."""
    return repartition_by_keys(media_rows(warehouse), LINE_DAY_KEYS)


def line_attributes(warehouse: Warehouse) -> DataFrame:
    """Select metadata columns from each line's latest booking. Amounts and dates remain strings."""
    metadata_columns = [
        name for name in GOLD_META.columns if name != GOLD_META.dated_by
    ]
    return get_latest_bookings(warehouse).select(*metadata_columns)


def aggregate_by_line_day(media_df: DataFrame, *dimensions: Column | str) -> DataFrame:
    """Sum the five media measures by line, day and the given dimensions."""
    return media_df.groupBy(*LINE_DAY_KEYS, *dimensions).agg(
        *sum_measures(*MEDIA_MEASURES)
    )


def to_fact_rows(totals_df: DataFrame, warehouse: Warehouse, table: Table) -> DataFrame:
    """Add the current campaign to line-level totals and select the fact table's columns."""
    return with_line_setup(totals_df, warehouse, "campaign_id").select(*table.columns)


@dataclass(frozen=True)
class Inputs:
    """Inputs to a dataset builder.

    Attributes:
        warehouse: The warehouse to read tables from.
        window: The date range to build.
        shared: Returns an intermediate DataFrame covering at least the window if the run has
            materialized it for reuse across datasets, otherwise None.
    """

    warehouse: Warehouse
    window: LoadWindow
    shared: Callable[[IntermediateBuilder], DataFrame | None] = lambda builder: None

    def get(self, builder: IntermediateBuilder) -> DataFrame:
        """Return the materialized intermediate if available, otherwise build it from the tables."""
        materialized_df = self.shared(builder)
        return builder(self.warehouse) if materialized_df is None else materialized_df

    def media(self) -> DataFrame:
        """Return the window's :func:`media_rows`, partitioned by line and day.

        Materialized rows already have this layout and are not repartitioned.
        """
        materialized_df = self.shared(media_rows)
        return self.window.restrict(
            partition_media_by_line_day(self.warehouse)
            if materialized_df is None
            else materialized_df
        )

    def described(self, df: DataFrame, table: Table) -> DataFrame:
        """Enrich rows with their line's latest booking and select the table's columns."""
        return lookup(df, self.get(line_attributes), ["line_id"]).select(*table.columns)


def line_facts(inputs: Inputs) -> DataFrame:
    """Aggregate delivery and conversions by line and day."""
    return inputs.described(aggregate_by_line_day(inputs.media()), GOLD_LINE)


def age_facts(inputs: Inputs) -> DataFrame:
    """Aggregate delivery and conversions by line, day and age band. Nulls form their own group."""
    return inputs.described(aggregate_by_line_day(inputs.media(), "age_band"), GOLD_AGE)


def gender_facts(inputs: Inputs) -> DataFrame:
    """Aggregate delivery and conversions by line, day and normalized gender."""
    return inputs.described(
        aggregate_by_line_day(inputs.media(), "gender"), GOLD_GENDER
    )


def sku_facts(inputs: Inputs) -> DataFrame:
    """Aggregate units and sales by line, day and product, ignoring unparseable amounts."""
    sales_df = inputs.window.restrict(inputs.warehouse.current(PRODUCTS))
    totals_df = sales_df.groupBy(*GOLD_SKU.keys).agg(*sum_measures(*PRODUCT_MEASURES))
    return inputs.described(totals_df, GOLD_SKU)


def line_meta(inputs: Inputs) -> DataFrame:
    """Return metadata for each line reported in the window, with its latest date in that window.

    Budget and flight dates remain strings so that schema coercion can cast them and report errors.
    """
    latest_dates_df = (
        inputs.media().groupBy("line_id").agg(F.max("report_date").alias("report_date"))
    )
    return inputs.described(latest_dates_df, GOLD_META)
