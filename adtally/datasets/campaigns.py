"""Campaign-level tables, derived from the full history of curated line facts and metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.datasets.facts import Inputs
from adtally.datasets.lines import lacks, line_descriptions
from adtally.functions.measures import sum_measures
from adtally.sources.tables import GOLD_HISTORY, GOLD_LINE, GOLD_META
from adtally.sources.warehouse import Warehouse

# Consecutive report dates for a campaign more than this many days apart count as a discrepancy.
MAX_GAP_DAYS = 7

_REQUIRED_ATTRIBUTES = (
    "campaign_name",
    "advertiser_id",
    "budget",
    "flight_start",
    "flight_end",
)


def campaign_summary(warehouse: Warehouse) -> DataFrame:
    """Aggregate deduplicated line facts by (campaign, day) and by (campaign, line).

    Grouping sets compute both grains in a single scan. ``per_day`` identifies each row's grain.
    """
    grouping_sets = [("campaign_id", "report_date"), ("campaign_id", "line_id")]
    return (
        warehouse.read(GOLD_LINE)
        .where(F.col("campaign_id").isNotNull())
        .select(
            "campaign_id", "line_id", "report_date", "impressions", "spend", "revenue"
        )
        .distinct()
        .groupingSets(grouping_sets, "campaign_id", "report_date", "line_id")
        .agg(
            (F.grouping("line_id") == 1).alias("per_day"),
            (F.max("impressions") > 0).alias("active"),
            *sum_measures("spend", "revenue"),
        )
    )


def campaign_history(inputs: Inputs) -> DataFrame:
    """Return each campaign's date range, day and line counts, totals, latest advertiser and name.

    Duplicate rows are counted once. Metadata ties on date are broken by the lowest line ID.
    """
    per_day = F.col("per_day")
    daily_columns = {
        name: F.when(per_day, F.col(name)) for name in ("active", "spend", "revenue")
    }
    metrics_df = (
        inputs.get(campaign_summary)
        .withColumns(daily_columns)
        .groupBy("campaign_id")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            F.count_if(per_day).alias("reported_days"),
            F.count_if("active").alias("active_days"),
            F.count_if(~per_day).alias("line_count"),
            *sum_measures("spend", "revenue"),
        )
    )
    sort_key = F.struct(-F.unix_date("report_date"), "line_id")
    latest_metadata_df = (
        inputs.warehouse.read(GOLD_META)
        .groupBy("campaign_id")
        .agg(
            F.min_by(F.struct("advertiser_id", "campaign_name"), sort_key).alias(
                "latest"
            )
        )
        .select("campaign_id", "latest.*")
    )
    return metrics_df.join(latest_metadata_df, "campaign_id", "left").select(
        *GOLD_HISTORY.columns
    )


def campaign_discrepancies(inputs: Inputs) -> DataFrame:
    """Count data quality issues in the curated data by campaign and issue type.

    ``no_meta`` counts lines without metadata, ``missing_attribute`` lines with incomplete metadata,
    ``name_conflict`` distinct campaign names beyond the first, and ``date_gap`` gaps longer than
    ``MAX_GAP_DAYS``. Issue types with no occurrences are omitted.
    """
    summary_df = inputs.get(campaign_summary)
    lines_df = summary_df.where(~F.col("per_day"))
    daily_df = summary_df.where("per_day")
    issues_df = _count_description_issues(lines_df, line_descriptions(inputs.warehouse))
    return issues_df.unionByName(_count_date_gaps(daily_df)).where(
        F.col("findings") > 0
    )


def _count_description_issues(lines_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    completeness_df = metadata_df.select(
        "line_id",
        F.greatest(*map(lacks, _REQUIRED_ATTRIBUTES)).alias("incomplete"),
        F.when(~lacks("campaign_name"), F.col("campaign_name")).alias("name"),
    )
    return (
        lines_df.join(completeness_df, "line_id", "left")
        .groupBy("campaign_id")
        .agg(
            F.count_if(F.col("incomplete").isNull()).alias("no_meta"),
            F.count_if("incomplete").alias("missing_attribute"),
            (F.count_distinct("name") - 1).alias("name_conflict"),
        )
        .unpivot("campaign_id", None, "kind", "findings")
    )


def _count_date_gaps(daily_df: DataFrame) -> DataFrame:
    prev_date = F.lag("report_date").over(
        Window.partitionBy("campaign_id").orderBy("report_date")
    )
    return (
        daily_df.withColumn(
            "is_gap", F.datediff("report_date", prev_date) > MAX_GAP_DAYS
        )
        .groupBy("campaign_id")
        .agg(F.lit("date_gap").alias("kind"), F.count_if("is_gap").alias("findings"))
    )
