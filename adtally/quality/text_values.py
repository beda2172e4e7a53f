"""Audit lenient type coercion of amounts and dates that the sources deliver as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.config.reader import read_packaged_config
from adtally.functions.dates import detect_date_format
from adtally.operators.coercion import (
    conversions,
    date_patterns,
    count_lenient_outcomes,
)
from adtally.operators.frames import union_with_label
from adtally.runtime.scratch import materialize
from adtally.sources.tables import CONVERSIONS, PRODUCTS, SOURCE_TABLES
from adtally.sources.warehouse import Warehouse, LocationsLike


def coerce_lenient_decimal(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Parse every raw sales amount as a decimal with scale 9; ``nulled`` flags invalid values."""
    products = Warehouse(spark, where).read(PRODUCTS)
    return converted_versions(products, "sales_amount", "bignum", "nulled")


def coerce_lenient_date(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Parse every raw exposure date; ``nulled`` flags invalid values."""
    purchases = Warehouse(spark, where).read(CONVERSIONS)
    return converted_versions(purchases, "exposure_date", "date", "nulled")


def coerce_date_patterns(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Parse every raw exposure date using the date formats declared for its feed.

    ``pattern`` is the first matching format, and ``nulled`` flags values that match none.
    """
    schema = read_packaged_config("exposure_dates")["schema"]
    purchases = Warehouse(spark, where).read(CONVERSIONS)
    (conversion,) = conversions(purchases, schema)
    return purchases.select(
        *CONVERSIONS.keys,
        conversion.value.alias(conversion.column),
        detect_date_format(conversion.raw, date_patterns(conversion.tag)).alias(
            "pattern"
        ),
        conversion.failed.alias("nulled"),
    ).distinct()


def converted_versions(
    df: DataFrame, column: str, tag: str, flag_column: str
) -> DataFrame:
    """Coerce ``column`` to ``tag`` per record and revision; ``flag_column`` marks failures."""
    (conversion,) = conversions(df, {column: tag})
    return df.select(
        "record_id",
        "revision",
        conversion.value.alias(column),
        conversion.failed.alias(flag_column),
    ).distinct()


def coerce_reject_log(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Count each raw value that a lenient tag coerces to null, by table and column.

    ``column_rejects`` and ``column_values`` give per-column totals. Rows are not deduplicated.
    """
    warehouse = Warehouse(spark, where)
    outcomes_by_table = {
        table.name: count_lenient_outcomes(warehouse.read(table), table.text_tags)
        for table in SOURCE_TABLES
        if table.text_tags
    }
    outcomes = materialize(
        union_with_label("table_name", outcomes_by_table), "outcomes"
    )
    is_reject = F.col("raw_value").isNotNull()
    column_totals = outcomes.groupBy("table_name", "column_name").agg(
        F.sum(F.when(is_reject, F.col("occurrences"))).alias("column_rejects"),
        F.sum("occurrences").alias("column_values"),
    )
    rejects = outcomes.where(is_reject).select(
        "table_name", "column_name", "raw_value", "tag", "occurrences"
    )
    return rejects.join(F.broadcast(column_totals), ["table_name", "column_name"])
