"""Sandbox runs of the file publishing jobs. Each returns the rows it published."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.config.reader import Config, read_packaged_config
from adtally.errors import ConfigError
from adtally.jobs.export import LINE_EXPORT, export_line_facts, write_statements
from adtally.jobs.verify import run_verification
from adtally.plans.period import Period
from adtally.runtime.files import join_path
from adtally.runtime.scratch import new_scratch_path
from adtally.sinks.csv_files import read_daily_csv
from adtally.sinks.html import read_documents, read_report_rows
from adtally.sources.warehouse import Warehouse, LocationsLike


def verification_report_job(
    spark: SparkSession, where: LocationsLike, today: date = date(2024, 4, 22)
) -> DataFrame:
    """Publish the daily verification report as of ``today`` and return its table rows."""
    return _publish_and_read_report(
        spark, where, read_packaged_config("verification"), today
    )


def configured_sql_check(
    spark: SparkSession,
    where: LocationsLike,
    today: date = date(2024, 4, 22),
    config: Config | None = None,
) -> DataFrame:
    """Publish a report of checks configured as SQL templates and return its rows.

    Defaults to the packaged example config, which counts source lines missing from gold.
    """
    return _publish_and_read_report(
        spark, where, config or read_packaged_config("line_coverage"), today
    )


def export_gold_files(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Export the curated line facts and their metadata as daily CSV files and read them back."""
    output_dir = new_scratch_path(spark, "export")
    export_line_facts(Warehouse(spark, where), output_dir)
    return read_daily_csv(spark, output_dir, LINE_EXPORT)


def advertiser_html_reports(
    spark: SparkSession,
    where: LocationsLike,
    first_day: date = date(2024, 4, 9),
    last_day: date = date(2024, 4, 20),
) -> DataFrame:
    """Write each advertiser's HTML statement for a period and return it with its line count."""
    period = Period(first_day, last_day)
    output_dir = write_statements(
        Warehouse(spark, where), period, new_scratch_path(spark, "statements")
    )
    line_count = F.regexp_count("html", F.lit("<tr><td>")).cast("bigint")
    return read_documents(spark, output_dir, "advertiser_id").select(
        F.col("advertiser_id").cast("bigint"), line_count.alias("line_count"), "html"
    )


def _publish_and_read_report(
    spark: SparkSession, where: LocationsLike, config: Config, today: date
) -> DataFrame:
    output_dir = new_scratch_path(spark, "verification")
    report_path = join_path(output_dir, "report.html")
    rows_dir = join_path(output_dir, "rows")
    if not run_verification(
        spark, config, where, report_path, today=today, rows_folder=rows_dir
    ):
        raise ConfigError("the configuration has no checks")
    return read_report_rows(spark, rows_dir)
