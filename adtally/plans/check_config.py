"""Parse the verification configuration into data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adtally.config.reader import (
    Config,
    Settings,
    validate_keys,
    resolve_choice,
    parse_tables,
    get_string_list,
    read_config,
)
from adtally.errors import ConfigError
from adtally.plans.period import ReportDates
from adtally.plans.templates import QueryTemplate
from adtally.quality import completeness, deliveries, reconciliation
from adtally.sources.tables import Table
from adtally.sources.warehouse import Warehouse, LocationsLike

CheckQuery = Callable[[SparkSession, LocationsLike, ReportDates], DataFrame]


def _without_dates(query: Callable[..., DataFrame]) -> CheckQuery:
    return lambda spark, locations, _: query(spark, locations)


def _with_report_date(query: Callable[..., DataFrame]) -> CheckQuery:
    return lambda spark, locations, dates: query(spark, locations, dates.report_date())


def _with_period(query: Callable[..., DataFrame]) -> CheckQuery:
    return lambda spark, locations, dates: query(spark, locations, *dates.period())


BUILT_IN_CHECKS: dict[str, CheckQuery] = {
    "gold_vs_source": _without_dates(reconciliation.check_gold_vs_source),
    "gold_vs_source_in_period": _with_period(reconciliation.check_gold_vs_source),
    "report_date_rows": _with_report_date(completeness.check_report_date_rows),
    "meta_completeness": _with_report_date(completeness.check_meta_completeness),
    "two_sided_period": _with_period(reconciliation.check_two_sided_period),
    "line_drift": _without_dates(reconciliation.check_line_drift),
    "line_drift_in_period": _with_period(reconciliation.check_line_drift),
    "breakdown_totals": _without_dates(reconciliation.check_breakdown_totals),
    "breakdown_totals_in_period": _with_period(reconciliation.check_breakdown_totals),
    "campaign_moves": _without_dates(reconciliation.check_campaign_moves),
    "social_overlap": _without_dates(reconciliation.check_social_overlap),
    "missing_days": _without_dates(completeness.check_missing_days),
    "unknown_lines": _without_dates(completeness.check_unknown_lines),
    "held_up_lines": _without_dates(completeness.check_held_up_lines),
    "source_freshness": _without_dates(deliveries.source_freshness),
}


@dataclass(frozen=True)
class Check:
    """One section of the verification report: its title, query and sort columns."""

    name: str
    title: str
    query: CheckQuery
    order_by: tuple[str, ...] = ()


def parse_checks(config: Config) -> list[Check]:
    """Parse the checks in config order, rejecting invalid entries before anything runs."""
    settings = read_config(config)
    validate_keys(
        settings, "the verification configuration", optional=("tables", "checks")
    )
    tables = parse_tables(settings)
    return [_parse_check(entry, tables) for entry in settings.get("checks", ())]


def _parse_check(entry: Settings, tables: Mapping[str, Table]) -> Check:
    label = f"check '{entry.get('name')}'"
    validate_keys(entry, label, ("name",), ("check", "sql", "title", "order_by"))
    if ("check" in entry) == ("sql" in entry):
        raise ConfigError(f"{label} needs either a built-in check or sql")
    if "check" in entry:
        query = resolve_choice(BUILT_IN_CHECKS, entry["check"], "built-in check")
    else:
        query = _template_query(QueryTemplate(entry["sql"], tables))
    name = entry["name"]
    return Check(
        name, entry.get("title", name), query, get_string_list(entry, "order_by")
    )


def _template_query(template: QueryTemplate) -> CheckQuery:
    return lambda spark, locations, dates: template.run(
        Warehouse(spark, locations), dates.parameters()
    )
