"""Parse the load configuration into dataset definitions."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame

from adtally.config.reader import (
    Config,
    Settings,
    validate_keys,
    validate_name,
    resolve_choice,
    parse_tables,
    get_string_list,
    read_config,
)
from adtally.datasets import campaigns, facts
from adtally.datasets.facts import IntermediateBuilder, Inputs
from adtally.errors import ConfigError
from adtally.plans.templates import QueryTemplate
from adtally.sinks.staging import check_write_mode
from adtally.sources.tables import DELIVERY_LOGS, LOADED_TABLES, Table

logger = logging.getLogger(__name__)

Builder = Callable[[Inputs], DataFrame]


class BuiltInBuilder(NamedTuple):
    """A built-in builder that produces at most one row per key of the ``shape`` table."""

    build: Builder
    shape: Table
    ingredients: tuple[IntermediateBuilder, ...]


_MEDIA_INPUTS = (facts.media_rows, facts.line_attributes)
_CAMPAIGN_INPUTS = (campaigns.campaign_summary,)

BUILDERS = {
    "line_facts": BuiltInBuilder(
        facts.line_facts, LOADED_TABLES["line"], _MEDIA_INPUTS
    ),
    "age_facts": BuiltInBuilder(facts.age_facts, LOADED_TABLES["age"], _MEDIA_INPUTS),
    "gender_facts": BuiltInBuilder(
        facts.gender_facts, LOADED_TABLES["gender"], _MEDIA_INPUTS
    ),
    "sku_facts": BuiltInBuilder(
        facts.sku_facts, LOADED_TABLES["sku"], (facts.line_attributes,)
    ),
    "line_meta": BuiltInBuilder(facts.line_meta, LOADED_TABLES["meta"], _MEDIA_INPUTS),
    "campaign_history": BuiltInBuilder(
        campaigns.campaign_history, LOADED_TABLES["history"], _CAMPAIGN_INPUTS
    ),
    "campaign_discrepancies": BuiltInBuilder(
        campaigns.campaign_discrepancies, LOADED_TABLES["discrepancy"], _CAMPAIGN_INPUTS
    ),
}

_DATASET_KEYS = (
    "builder",
    "sql",
    "sources",
    "start_sql",
    "reached_sql",
    "lookback_days",
    "schema",
    "audit",
    "write_mode",
    "target",
    "upsert_sql",
    "publish",
)


@dataclass(frozen=True)
class Dataset:
    """The definition of one dataset in a load.

    Attributes:
        name: Identifier used to select the dataset for a run and to name its staging table.
        build: Builds the DataFrame for a load window.
        target: The curated table to publish to. If None, the rows are only staged.
        sources: Source tables. The one furthest behind determines the end of the window.
        start: A query for the last loaded date, overriding the target's latest date.
        reached: Queries for additional high-water marks, each of which caps the window.
        lookback_days: Number of already loaded days that a derived window reprocesses to pick up
            late-arriving rows.
        write_mode: Whether the staging table is overwritten or appended to.
        schema: Type tags enforced before staging.
        audit: Delivery logs whose unparseable values in the window are reported, because the
            builder casts them before aggregating.
        merge: An optional query that transforms the staged batch into the rows to publish.
        publish: Overrides the default publish mode; see :attr:`way`.
        built_in: Builder metadata, if the dataset uses a built-in builder.
    """

    name: str
    build: Builder
    target: Table | None = None
    sources: tuple[Table, ...] = ()
    start: QueryTemplate | None = None
    reached: tuple[QueryTemplate, ...] = ()
    lookback_days: int = 0
    write_mode: str = "overwrite"
    schema: Mapping[str, str] = field(default_factory=dict)
    audit: tuple[Table, ...] = ()
    merge: QueryTemplate | None = None
    publish: str | None = None
    built_in: BuiltInBuilder | None = None

    def __post_init__(self) -> None:
        if self.publish == "replace_days" and not (
            self.target and self.target.is_daily
        ):
            raise ConfigError(
                f"dataset '{self.name}' needs a target keyed by day to replace days"
            )
        if self.publish == "replace_all" and (not self.target or self.target.is_dated):
            raise ConfigError(
                f"dataset '{self.name}' needs an undated target to replace all rows"
            )
        if self.merge and not self.target:
            raise ConfigError(
                f"dataset '{self.name}' needs a target for its upsert_sql"
            )
        if not isinstance(self.lookback_days, int) or self.lookback_days < 0:
            raise ConfigError(
                f"dataset '{self.name}' needs a whole number of days to look back"
            )

    @property
    def way(self) -> str:
        """The publish mode: ``upsert``, ``replace_days`` or ``replace_all``.

        An upsert never deletes keys, so it leaves stale rows when a revision moves a record to
        another key. Unless the dataset populates only part of its target, a full rebuild therefore
        defaults to ``replace_all`` and a load with a lookback to ``replace_days``.
        """
        if self.publish or self.merge or self.start or not self.target:
            return self.publish or "upsert"
        if self.built_in and not (self.built_in.shape.is_dated or self.target.is_dated):
            return "replace_all"
        return (
            "replace_days" if self.lookback_days and self.target.is_daily else "upsert"
        )

    @property
    def ingredients(self) -> tuple[IntermediateBuilder, ...]:
        """The builder's intermediate dependencies, which other datasets may share."""
        return self.built_in.ingredients if self.built_in else ()

    @property
    def may_wait_for_gold(self) -> bool:
        """Whether loading another dataset first can change this dataset's load window."""
        return bool(self.start or self.reached) or any(
            source.curated for source in self.sources
        )


def parse_datasets(config: Config) -> list[Dataset]:
    """Parse the datasets in config order, rejecting invalid entries before anything runs."""
    settings = read_config(config)
    validate_keys(settings, "the load configuration", optional=("tables", "datasets"))
    tables = parse_tables(settings)
    datasets = [_parse_dataset(entry, tables) for entry in settings.get("datasets", ())]
    targets = [dataset.target for dataset in datasets]
    for dataset in datasets:
        if dataset.way != "upsert" and targets.count(dataset.target) > 1:
            raise ConfigError(
                f"dataset '{dataset.name}' shares its target, so it can only upsert"
            )
    return datasets


def select_datasets(
    datasets: Sequence[Dataset], requested: str | Iterable[str] | None
) -> list[Dataset]:
    """Return the requested datasets in config order, or all of them if ``requested`` is None.

    A string is split on commas. Names are trimmed and case-sensitive; unknown names are logged and
    ignored.
    """
    if requested is None:
        return list(datasets)
    names = {
        name.strip()
        for name in (requested.split(",") if isinstance(requested, str) else requested)
    }
    if unknown := sorted(names - {"", *(dataset.name for dataset in datasets)}):
        logger.warning("ignoring unknown datasets: %s", ", ".join(unknown))
    return [dataset for dataset in datasets if dataset.name in names]


def _parse_dataset(entry: Settings, tables: Mapping[str, Table]) -> Dataset:
    label = f"dataset '{entry.get('name')}'"
    validate_keys(entry, label, ("name",), _DATASET_KEYS)
    if ("builder" in entry) == ("sql" in entry):
        raise ConfigError(f"{label} needs either a builder or sql")
    built_in = (
        resolve_choice(BUILDERS, entry["builder"], "builder")
        if "builder" in entry
        else None
    )
    build = (
        built_in.build
        if built_in
        else _template_builder(QueryTemplate(entry["sql"], tables))
    )

    targets = {
        name: table for name, table in tables.items() if table.curated and table.keys
    }
    dated_tables = {name: table for name, table in tables.items() if table.is_dated}
    logs = {table.name: table for table in DELIVERY_LOGS}
    publish_modes = {mode: mode for mode in ("upsert", "replace_days", "replace_all")}
    start_sql = entry.get("start_sql")
    upsert_sql = entry.get("upsert_sql")
    return Dataset(
        name=validate_name(entry["name"].strip(), label),
        build=build,
        target=(
            resolve_choice(targets, entry["target"], "keyed gold table")
            if "target" in entry
            else None
        ),
        sources=tuple(
            resolve_choice(dated_tables, name, "dated table")
            for name in get_string_list(entry, "sources")
        ),
        start=QueryTemplate(start_sql, tables) if start_sql else None,
        reached=tuple(
            QueryTemplate(sql, tables) for sql in get_string_list(entry, "reached_sql")
        ),
        lookback_days=entry.get("lookback_days", 0),
        write_mode=check_write_mode(entry.get("write_mode", "overwrite")),
        schema=entry.get("schema") or {},
        audit=tuple(
            resolve_choice(logs, name, "delivery log")
            for name in get_string_list(entry, "audit")
        ),
        merge=(
            QueryTemplate(upsert_sql, tables, given=["staged"]) if upsert_sql else None
        ),
        publish=(
            resolve_choice(publish_modes, entry["publish"], "way to publish")
            if "publish" in entry
            else None
        ),
        built_in=built_in,
    )


def _template_builder(template: QueryTemplate) -> Builder:
    return lambda context: template.run(context.warehouse, context.window.parameters())
