"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.datasets.calendar import with_fiscal_columns
from adtally.datasets.lines import with_line_setup
from adtally.errors import ConfigError
from adtally.functions.measures import safe_divide
from adtally.sources.tables import ENGAGEMENT, PRODUCTS
from adtally.sources.warehouse import Warehouse, LocationsLike

# 2^14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000

# With n counters, the count error is below 3 / n of all rows. Spark caps n at _COUNTER_LIMIT.
_COUNTERS_PER_FREQUENT_ITEM = 50
_COUNTER_LIMIT = 1_000_000


def approx_distinct_skus(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Estimate the distinct SKUs sold through each advertiser's ads, per fiscal month and overall.

    HyperLogLog sketches are built per line and month, so no SKU is shuffled for this count. The
    advertiser and ``all`` estimates merge those sketches without rescanning the data.
    """
    warehouse = Warehouse(spark, where)
    # Hash the SKU because the sketch ignores empty strings.
    sales = (
        warehouse.current(PRODUCTS)
        .dropna(subset="sku")
        .withColumn("sku", F.xxhash64("sku"))
    )
    line_sketches = (
        with_fiscal_columns(
            sales, warehouse, "fiscal_year", "fiscal_month", how="inner"
        )
        .groupBy("line_id", "fiscal_year", "fiscal_month")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("sku", _HLL_LOG_REGISTERS).alias("sketch"),
        )
    )
    periods = F.array(
        F.format_string("%d-%02d", "fiscal_year", "fiscal_month"), F.lit("all")
    )
    return (
        with_line_setup(line_sketches, warehouse, "advertiser_id")
        .withColumn("period", F.explode(periods))
        .groupBy("advertiser_id", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_skus"),
        )
    )


def approx_cpm_quantiles(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Estimate the median, 90th and 99th percentile cost per thousand impressions (CPM).

    Returns one row per day and device. Records with impressions and non-null spend count equally.
    """
    cpm = 1000 * safe_divide("spend", "impressions")
    quantiles = F.percentile_approx(cpm, list(_QUANTILES.values()), _RANK_ACCURACY)
    return (
        Warehouse(spark, where)
        .current(ENGAGEMENT)
        .where((F.col("impressions") > 0) & F.col("spend").isNotNull())
        .groupBy("report_date", "device")
        .agg(F.count("*").alias("row_count"), quantiles.alias("quantiles"))
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def approx_frequent_skus(
    spark: SparkSession, where: LocationsLike, min_share: float = 0.005
) -> DataFrame:
    """Find, in one pass, the products that appear in at least ``min_share`` of the sales records.

    The sketch is sized for an error below 10% of ``min_share``, and the threshold is lowered by the
    same margin. There are no false negatives, but products just below the share may be included.
    Raises ``ConfigError`` if the share is above 1 or too small for the largest supported sketch.
    """
    min_supported_share = _COUNTERS_PER_FREQUENT_ITEM / _COUNTER_LIMIT
    if not min_supported_share <= min_share <= 1:
        raise ConfigError(f"the share must be between {min_supported_share} and 1")
    threshold = 0.9 * min_share
    num_counters = round(_COUNTERS_PER_FREQUENT_ITEM / min_share)
    most_frequent = F.call_function(
        "approx_top_k",
        F.col("sku"),
        F.lit(math.ceil(2 / threshold)),
        F.lit(num_counters),
    )
    return (
        Warehouse(spark, where)
        .current(PRODUCTS)
        .dropna(subset="sku")
        .agg(most_frequent.alias("items"), F.count("*").alias("total_rows"))
        .select(F.inline("items").alias("sku", "estimated_rows"), "total_rows")
        .where(F.col("estimated_rows") >= threshold * F.col("total_rows"))
    )
