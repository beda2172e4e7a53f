"""Dry-run previews of load windows and upsert changes."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.config.reader import read_packaged_config
from adtally.functions.measures import subtract_money, sum_money, total
from adtally.operators.frames import literal_frame
from adtally.plans.load_config import parse_datasets
from adtally.plans.window import (
    ALL_DAYS,
    LoadWindow,
    common_end,
    latest_dates,
    report_dates,
)
from adtally.quality.reconciliation import join_line_facts_to_sources
from adtally.sources.tables import DATED_TABLES, DELIVERY_LOGS
from adtally.sources.warehouse import Warehouse, LocationsLike

# Maps each scenario name to its (start, end) overrides; None means the date is derived.
Scenarios = Mapping[str, tuple[date | None, date | None]]

SAMPLE_SCENARIOS: Scenarios = {
    "derived": (None, None),
    "start_given": (date(2024, 6, 28), None),
    "end_given": (None, date(2024, 4, 22)),
    "both_given": (date(2024, 5, 1), date(2024, 5, 9)),
}


def load_window_plan(
    spark: SparkSession, where: LocationsLike, scenarios: Scenarios = SAMPLE_SCENARIOS
) -> DataFrame:
    """Preview each dated dataset's load window under each scenario's date overrides.

    ``should_run`` is true if the window is non-empty, and ``source_rows`` is the number of source
    rows the load would read.
    """
    warehouse = Warehouse(spark, where)
    datasets = parse_datasets(read_packaged_config("daily_load"))
    high_water_marks = latest_dates(warehouse, [*DATED_TABLES.values(), *DELIVERY_LOGS])
    rows = []
    for dataset in (
        candidate for candidate in datasets if candidate.target in high_water_marks
    ):
        derived_end = common_end(high_water_marks[source] for source in dataset.sources)
        sources = [source.name for source in dataset.sources]
        for scenario, (start, end) in scenarios.items():
            window = LoadWindow(
                start or high_water_marks[dataset.target], end or derived_end
            )
            plan = (
                dataset.name,
                scenario,
                window.start,
                window.end,
                window.has_days,
                sources,
            )
            rows.append(plan)
    plans_df = literal_frame(
        spark,
        rows,
        "dataset string, scenario string, start_date date, end_date date, should_run boolean, "
        "sources array<string>",
    )

    daily_counts_df = (
        report_dates(warehouse, DELIVERY_LOGS).groupBy("source", "report_date").count()
    )
    report_date = F.col("report_date")
    start_date = F.col("start_date")
    in_window = (start_date.isNull() | (report_date > start_date)) & (
        report_date < F.col("end_date")
    )
    return (
        plans_df.withColumn("source", F.explode("sources"))
        .join(daily_counts_df, "source", "left")
        .groupBy(*plans_df.drop("sources").columns)
        .agg(total(F.when(in_window, F.col("count"))).alias("source_rows"))
    )


def upsert_change_audit(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Count, per day, the line facts that a full reload would insert, update or leave as they are.

    ``unchanged`` rows match the source; ``untouched`` rows exist only in the curated table.
    ``spend_change`` is the resulting change in the day's curated spend. Nothing is written.
    """
    gold, source = F.col("gold"), F.col("source")
    replaced_spend = sum_money(F.when(source.isNotNull(), gold["spend"]))
    return (
        join_line_facts_to_sources(Warehouse(spark, where), ALL_DAYS)
        .groupBy("report_date")
        .agg(
            F.count_if(gold.isNull()).alias("inserted"),
            F.count_if(gold != source).alias("updated"),
            F.count_if(gold == source).alias("unchanged"),
            F.count_if(source.isNull()).alias("untouched"),
            subtract_money(sum_money(source["spend"]), replaced_spend).alias(
                "spend_change"
            ),
        )
    )
