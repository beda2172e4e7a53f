"""Rebuild the social channel's summary table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from adtally.config.reader import Config, validate_keys, read_config
from adtally.datasets.social import social_summary
from adtally.sinks.staging import check_write_mode, save
from adtally.sources.tables import (
    FISCAL_CALENDAR,
    SOCIAL_ENTERPRISE,
    SOCIAL_NETWORK,
    SOCIAL_SUMMARY,
)
from adtally.sources.warehouse import Locations, Warehouse

_TABLES = (SOCIAL_NETWORK, SOCIAL_ENTERPRISE, FISCAL_CALENDAR, SOCIAL_SUMMARY)


def run_social_summary(
    spark: SparkSession, config: Config, locations: Locations
) -> DataFrame:
    """Aggregate both social feeds by fiscal week, write the result and return the saved table.

    The configuration sets the ``write_mode`` and, under ``paths``, the four table locations.
    """
    settings = read_config(config)
    validate_keys(settings, "the summary configuration", ("write_mode",), ("paths",))
    mode = check_write_mode(settings["write_mode"])
    path_templates = settings.get("paths", {})
    validate_keys(path_templates, "paths", optional=[table.name for table in _TABLES])
    paths = {
        name: path.replace("{source}", locations.source).replace(
            "{gold}", locations.gold
        )
        for name, path in path_templates.items()
    }
    warehouse = Warehouse(spark, replace(locations, paths={**paths, **locations.paths}))
    save(
        social_summary(warehouse).write.mode(mode),
        warehouse.locations.path(SOCIAL_SUMMARY),
    )
    return warehouse.read(SOCIAL_SUMMARY)
