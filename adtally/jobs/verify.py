"""Daily verification: run the configured checks and publish the results as one HTML report."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import SparkSession

from adtally.config.reader import Config
from adtally.errors import CheckError
from adtally.plans.check_config import Check, parse_checks
from adtally.plans.period import ReportDates
from adtally.plans.window import DERIVE, DateParameter
from adtally.runtime.files import join_path
from adtally.runtime.scratch import temporary_folder
from adtally.sinks.html import (
    Section,
    store_sorted_sections,
    store_section,
    write_report,
)
from adtally.sources.warehouse import LocationsLike

logger = logging.getLogger(__name__)

_PREVIEW_ROWS = 10


def run_verification(
    spark: SparkSession,
    config: Config,
    locations: LocationsLike,
    output_file: str,
    start_date: DateParameter = DERIVE,
    end_date: DateParameter = DERIVE,
    report_date: DateParameter = DERIVE,
    today: date | None = None,
    rows_folder: str | None = None,
) -> list[str]:
    """Write one section per configured check to ``output_file`` and return the check names.

    If all three dates are ``NA``, the period runs from 13 to 2 days before today and the report
    date is yesterday. Checks run in configured order. If one raises, :class:`CheckError` identifies
    it and any existing report is left unchanged. Nothing is written if no checks are configured.

    If ``rows_folder`` is set to a new directory, the report rows are persisted there as a table
    that can be read with :func:`adtally.sinks.html.read_report_rows`.
    """
    dates = ReportDates.resolve(start_date, end_date, report_date, today)
    checks = parse_checks(config)
    if not checks:
        logger.warning("no checks are configured, so no report is written")
        return []
    with temporary_folder(spark, "report") as temp_dir:
        sections = [
            _run_check(
                spark, locations, dates, check, join_path(temp_dir, f"section-{number}")
            )
            for number, check in enumerate(checks, start=1)
        ]
        sorted_rows_dir = rows_folder or join_path(temp_dir, "ordered")
        store_sorted_sections(sections, sorted_rows_dir)
        write_report(spark, sections, sorted_rows_dir, output_file)
    logger.info("wrote %d section(s) to %s", len(sections), output_file)
    return [check.name for check in checks]


def _run_check(
    spark: SparkSession,
    locations: LocationsLike,
    dates: ReportDates,
    check: Check,
    section_dir: str,
) -> Section:
    try:
        rows = check.query(spark, locations, dates)
        if logger.isEnabledFor(logging.DEBUG):
            logger.debug("%s: first rows %s", check.name, rows.take(_PREVIEW_ROWS))
        return store_section(
            check.title, rows, check.order_by or rows.columns, section_dir
        )
    except Exception as error:
        raise CheckError(check.name, error) from error
