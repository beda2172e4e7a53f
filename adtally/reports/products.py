"""Reports on product sales attributed to ads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.datasets.lines import with_line_setup
from adtally.functions.measures import (
    PRODUCT_MEASURES,
    add_money,
    sum_money,
    safe_divide,
    sum_measures,
)
from adtally.sources.tables import PRODUCTS
from adtally.sources.warehouse import Warehouse, LocationsLike

# Maps each output column to its ``promoted`` flag: whether the line advertised the product sold.
_SALES_BY_PROMOTED = {
    "promoted_sales": True,
    "halo_sales": False,
    "unflagged_sales": None,
}


def top_skus_per_campaign(
    spark: SparkSession, where: LocationsLike, top: int = 10
) -> DataFrame:
    """List each campaign's best-selling products, with the latest non-null name for each.

    Ties are broken by ascending SKU. Each task keeps only its local top N per campaign before the
    final shuffle, so a campaign with many SKUs is never ranked in full by a single task.
    """
    warehouse = Warehouse(spark, where)
    has_name = F.col("product_name").isNotNull()
    sales = (
        warehouse.current(PRODUCTS)
        .where(F.col("sku").isNotNull())
        .withColumn(
            "named",
            F.when(has_name, F.struct("report_date", "record_id", "product_name")),
        )
    )
    aggregations = [F.max("named").alias("named"), *sum_measures(*PRODUCT_MEASURES)]
    rank_window = Window.partitionBy("campaign_id").orderBy(
        F.desc("sales_amount"), "sku"
    )
    return (
        with_line_setup(
            sales.groupBy("line_id", "sku").agg(*aggregations), warehouse, "campaign_id"
        )
        .where(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id", "sku")
        .agg(*aggregations)
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .where(F.col("sales_rank") <= top)
        .select(
            "campaign_id", "sales_rank", "sku", "named.product_name", *PRODUCT_MEASURES
        )
    )


def brand_halo_share(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Split attributed sales into promoted and halo sales, per advertiser and brand.

    Halo sales are those of products that the line did not advertise. Sales with a null ``promoted``
    flag are reported separately and excluded from the share.
    """
    warehouse = Warehouse(spark, where)
    sums_by_flag = [
        sum_money(
            F.when(F.col("promoted").eqNullSafe(flag), F.col("sales_amount"))
        ).alias(name)
        for name, flag in _SALES_BY_PROMOTED.items()
    ]
    line_sales = (
        warehouse.current(PRODUCTS)
        .groupBy("line_id", "brand", "sku")
        .agg(*sums_by_flag)
    )
    return (
        with_line_setup(line_sales, warehouse, "advertiser_id")
        .groupBy("advertiser_id", "brand")
        .agg(
            F.count_distinct("sku").alias("skus"),
            *(sum_money(name).alias(name) for name in _SALES_BY_PROMOTED),
        )
        .withColumn(
            "halo_share",
            safe_divide("halo_sales", add_money("promoted_sales", "halo_sales")),
        )
    )
