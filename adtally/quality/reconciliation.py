"""Reconciliation checks between datasets that should report the same figures.

Each side is aggregated to the comparison grain before the join, and all comparisons are exact.
A check over all days can be limited to the range from ``first_day`` through ``last_day``, in
which case no other days are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.datasets.facts import (
    LINE_DAY_KEYS,
    MEDIA_SOURCES,
    aggregate_by_line_day,
    partition_media_by_line_day,
    media_rows,
)
from adtally.datasets.lines import line_setups
from adtally.datasets.social import read_social_feeds
from adtally.functions.measures import (
    MEDIA_MEASURES,
    MONEY_TYPE,
    PRODUCT_MEASURES,
    subtract_money,
    sum_money,
    sum_measures,
)
from adtally.operators.frames import union_by_name, union_with_label
from adtally.operators.grouping import repartition_by_keys
from adtally.operators.joins import full_outer_join_as_structs
from adtally.plans.period import Period
from adtally.plans.window import LoadWindow, report_dates
from adtally.sources.tables import FACT_TABLES, GOLD_LINE, GOLD_SKU, PRODUCTS
from adtally.sources.warehouse import Warehouse, LocationsLike

# The datasets that are built from the engagement and conversion feeds together.
_MEDIA_DATASETS = ["line", "age", "gender"]


def check_gold_vs_source(
    spark: SparkSession,
    where: LocationsLike,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Compare the daily line counts and totals of the four curated fact tables with their sources.

    Returns one row per dataset, day and metric. Curated rows are not deduplicated, so a day that
    was loaded twice is a mismatch. The three media datasets share one scan of their sources.
    """
    warehouse = Warehouse(spark, where)

    def aggregate_daily(
        df: DataFrame, measures: Sequence[str], value_column: str
    ) -> DataFrame:
        line_count = F.count_distinct("line_id").cast(MONEY_TYPE).alias("lines")
        sums = [sum_money(name).alias(name) for name in measures]
        daily = (
            Period(first_day, last_day)
            .restrict(df)
            .groupBy("report_date")
            .agg(line_count, *sums)
        )
        return daily.unpivot("report_date", None, "metric", value_column)

    sales = repartition_by_keys(warehouse.current(PRODUCTS), LINE_DAY_KEYS)
    source = _expand_per_dataset(
        media=aggregate_daily(
            partition_media_by_line_day(warehouse), MEDIA_MEASURES, "source_value"
        ),
        products=aggregate_daily(sales, PRODUCT_MEASURES, "source_value"),
    )
    gold = {
        name: aggregate_daily(warehouse.read(table), _measures(name), "gold_value")
        for name, table in FACT_TABLES.items()
    }
    join_keys = ["dataset", "report_date", "metric"]
    return source.join(
        union_with_label("dataset", gold), join_keys, "full"
    ).withColumns(
        {
            "delta": subtract_money("gold_value", "source_value"),
            "status": _reconciliation_status(gold="gold_value", source="source_value"),
        }
    )


def check_daily_amounts(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Compare each deduplicated curated fact table's daily spend or sales with its sources.

    When run after a load, it reports every day written by that load as ``ok``.
    """
    warehouse = Warehouse(spark, where)

    def aggregate_daily(df: DataFrame, side: str) -> DataFrame:
        amount_column = "spend" if "spend" in df.columns else "sales_amount"
        return df.groupBy("report_date").agg(
            F.count("*").alias(f"{side}_rows"),
            sum_money(amount_column).alias(f"{side}_amount"),
        )

    source = _expand_per_dataset(
        media=aggregate_daily(media_rows(warehouse), "source"),
        products=aggregate_daily(warehouse.current(PRODUCTS), "source"),
    )
    gold = {
        name: aggregate_daily(warehouse.read(table).distinct(), "gold")
        for name, table in FACT_TABLES.items()
    }
    return source.join(
        union_with_label("dataset", gold), ["dataset", "report_date"], "full"
    ).select(
        "dataset",
        "report_date",
        F.coalesce("gold_rows", F.lit(0)).alias("gold_rows"),
        "gold_amount",
        "source_amount",
        _reconciliation_status(gold="gold_amount", source="source_amount").alias(
            "status"
        ),
    )


def check_two_sided_period(
    spark: SparkSession,
    where: LocationsLike,
    first_day: date = date(2024, 4, 9),
    last_day: date = date(2024, 4, 20),
) -> DataFrame:
    """Compare revenue in the line table with sales in the SKU table on every day of a period."""
    warehouse = Warehouse(spark, where)
    period = Period(first_day, last_day)
    inputs = [
        period.days(spark),
        period.restrict(warehouse.read(GOLD_LINE)).select("report_date", "revenue"),
        period.restrict(warehouse.read(GOLD_SKU)).select("report_date", "sales_amount"),
    ]
    grouped_by_day = union_by_name(inputs).groupBy("report_date")
    both_missing = F.coalesce("line_revenue", "sku_sales").isNull()
    status = F.when(both_missing, "no_data").otherwise(
        _reconciliation_status(line="line_revenue", sku="sku_sales")
    )
    return grouped_by_day.agg(
        F.sum("revenue").alias("line_revenue"), F.sum("sales_amount").alias("sku_sales")
    ).withColumns(
        {"delta": subtract_money("line_revenue", "sku_sales"), "status": status}
    )


def check_line_drift(
    spark: SparkSession,
    where: LocationsLike,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """List the lines whose curated measures differ from the sources, on days present in both.

    ``differing`` lists the mismatched measures of a line present on both sides. The shared days are
    computed first, using only the date columns, to avoid shuffling records from other days.
    """
    warehouse = Warehouse(spark, where)
    date_coverage = (
        Period(first_day, last_day)
        .restrict(report_dates(warehouse, [GOLD_LINE, *MEDIA_SOURCES]))
        .select("report_date", (F.col("source") == GOLD_LINE.name).alias("is_gold"))
        .groupBy("report_date")
        .agg((F.min("is_gold") != F.max("is_gold")).alias("on_both"))
    )
    shared_days = LoadWindow.of_days_in(date_coverage.where("on_both"))

    status = _reconciliation_status(gold="gold", source="source")
    mismatched_measures = [
        F.when(F.col("gold")[name] != F.col("source")[name], name)
        for name in MEDIA_MEASURES
    ]
    return (
        join_line_facts_to_sources(warehouse, shared_days)
        .where(~F.col("gold").eqNullSafe(F.col("source")))
        .select(
            *LINE_DAY_KEYS,
            status.alias("status"),
            F.when(status == "differs", F.concat_ws(",", *mismatched_measures)).alias(
                "differing"
            ),
            F.col("gold.spend").alias("gold_spend"),
            F.col("source.spend").alias("source_spend"),
        )
    )


def join_line_facts_to_sources(warehouse: Warehouse, window: LoadWindow) -> DataFrame:
    """Join the five measures by line and day as ``gold`` and ``source`` structs, null if absent."""
    gold = window.restrict(warehouse.read(GOLD_LINE)).select(
        *LINE_DAY_KEYS, *MEDIA_MEASURES
    )
    source = aggregate_by_line_day(
        window.restrict(partition_media_by_line_day(warehouse))
    )
    return full_outer_join_as_structs(
        {"gold": gold.dropDuplicates(list(LINE_DAY_KEYS)), "source": source},
        LINE_DAY_KEYS,
    )


def check_breakdown_totals(
    spark: SparkSession,
    where: LocationsLike,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """List the lines and days whose curated age or gender rows do not add up to the line totals.

    Rows are deduplicated first. Deltas are breakdown minus line, with a missing side treated as 0.
    """
    warehouse = Warehouse(spark, where)

    def read_line_day_totals(name: str) -> DataFrame:
        table = FACT_TABLES[name]
        facts = Period(first_day, last_day).restrict(warehouse.read(table))
        return aggregate_by_line_day(facts.dropDuplicates(list(table.keys)))

    def get_measure_pair(name: str) -> list[Column]:
        return [F.coalesce(F.col(side)[name], F.lit(0)) for side in ("parts", "line")]

    line_totals = read_line_day_totals("line")
    comparisons = {
        name: full_outer_join_as_structs(
            {"line": line_totals, "parts": read_line_day_totals(name)}, LINE_DAY_KEYS
        )
        for name in ("age", "gender")
    }
    breakdown_impressions, line_impressions = get_measure_pair("impressions")
    return (
        union_with_label("breakdown", comparisons)
        .where(~F.col("line").eqNullSafe(F.col("parts")))
        .select(
            "breakdown",
            *LINE_DAY_KEYS,
            _reconciliation_status(line="line", breakdown="parts").alias("status"),
            (breakdown_impressions - line_impressions).alias("impressions_delta"),
            subtract_money(*get_measure_pair("spend")).alias("spend_delta"),
        )
    )


def check_campaign_moves(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Find curated line facts whose stored campaign differs from the line's current campaign.

    Facts keep the campaign known at load time. The result shows the days and spend by which a
    campaign's curated history differs from a report on the sources, and which a reload would
    reassign. Rows are deduplicated first; lines without a booking are excluded.
    """
    warehouse = Warehouse(spark, where)
    stored_totals = (
        warehouse.read(GOLD_LINE)
        .select(
            *LINE_DAY_KEYS, F.col("campaign_id").alias("stored_campaign_id"), "spend"
        )
        .distinct()
        .groupBy("line_id", "stored_campaign_id")
        .agg(
            F.count("*").alias("day_count"),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            *sum_measures("spend"),
        )
    )
    current_campaigns = line_setups(warehouse, "campaign_id").toDF(
        "line_id", "present_campaign_id"
    )
    campaign_changed = ~F.col("stored_campaign_id").eqNullSafe(
        F.col("present_campaign_id")
    )
    return current_campaigns.join(stored_totals, "line_id").where(campaign_changed)


def check_social_overlap(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Find campaigns that both social feeds report on the same days, which a summary double-counts.

    Spend is summed over the shared days only; ``differing_days`` counts the days on which the feeds
    report different spend.
    """

    def sum_origin_spend(origin: str) -> Column:
        spend = F.when(F.col("origin") == origin, F.coalesce("spend", F.lit(0)))
        return F.sum(spend).alias(origin)

    return (
        read_social_feeds(Warehouse(spark, where))
        .groupBy("campaign_id", "report_date")
        .agg(sum_origin_spend("network"), sum_origin_spend("enterprise"))
        .dropna(subset=["report_date", "network", "enterprise"])
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("shared_days"),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            sum_money("network").alias("network_spend"),
            sum_money("enterprise").alias("enterprise_spend"),
            F.count_if(F.col("network") != F.col("enterprise")).alias("differing_days"),
        )
    )


def _reconciliation_status(**sides: str) -> Column:
    """Return ``only_<side>``, ``ok`` or ``differs`` for two columns; null marks a missing side."""
    (left_name, left), (right_name, right) = sides.items()
    return (
        F.when(F.col(right).isNull(), f"only_{left_name}")
        .when(F.col(left).isNull(), f"only_{right_name}")
        .when(F.col(left) == F.col(right), "ok")
        .otherwise("differs")
    )


def _measures(dataset: str) -> Sequence[str]:
    return MEDIA_MEASURES if dataset in _MEDIA_DATASETS else PRODUCT_MEASURES


def _expand_per_dataset(media: DataFrame, products: DataFrame) -> DataFrame:
    """Replicate each source's aggregates for every dataset built from that source."""
    expanded_media = media.select(
        F.explode(F.lit(_MEDIA_DATASETS)).alias("dataset"), "*"
    )
    return expanded_media.unionByName(products.withColumn("dataset", F.lit("sku")))
