"""Read and validate configuration files."""

from __future__ import annotations

import json
import re
import tomllib
from collections.abc import Collection, Mapping
from importlib.resources import files
from os import PathLike
from pathlib import Path
from typing import Any, TypeVar

from adtally.errors import ConfigError
from adtally.sources.connections import Connection
from adtally.sources.tables import BUILT_IN_TABLES, Table

Settings = Mapping[str, Any]

# A configuration is either a settings mapping or the path to a TOML, YAML or JSON file.
Config = Settings | str | PathLike

Choice = TypeVar("Choice")


def read_packaged_config(name: str) -> Settings:
    """Read a configuration bundled with this package, such as ``daily_load``."""
    return tomllib.loads(
        files(__package__).joinpath(f"{name}.toml").read_text(encoding="utf-8")
    )


def read_config(config: Config) -> Settings:
    """Return the settings from a mapping or file. An empty file yields an empty mapping."""
    if isinstance(config, Mapping):
        return config
    path = Path(config)
    parsers = {
        ".toml": tomllib.loads,
        ".json": json.loads,
        ".yaml": _parse_yaml,
        ".yml": _parse_yaml,
    }
    parse = resolve_choice(parsers, path.suffix, "configuration format")
    try:
        text = path.read_text(encoding="utf-8")
        settings = (parse(text) if text.strip() else None) or {}
    except (OSError, ValueError) as error:
        raise ConfigError(f"{path} cannot be read: {error}") from error
    if not isinstance(settings, Mapping):
        raise ConfigError(f"{path} does not hold a mapping")
    return settings


def validate_keys(
    entry: Settings,
    label: str,
    required: Collection[str] = (),
    optional: Collection[str] = (),
) -> None:
    """Raise ``ConfigError`` on missing or unknown keys so that typos are not silently ignored."""
    if not isinstance(entry, Mapping):
        raise ConfigError(f"{label} is not a mapping")
    if missing := [key for key in required if key not in entry]:
        raise ConfigError(f"{label} lacks {', '.join(missing)}")
    if unknown := [key for key in entry if key not in required and key not in optional]:
        raise ConfigError(f"{label} has unknown keys: {', '.join(unknown)}")


def validate_name(name: str, label: str) -> str:
    """Validate that ``name`` is safe to use as a path component and return it."""
    if not re.fullmatch(r"[\w-]+", name):
        raise ConfigError(
            f"the name of {label} may hold only letters, digits, '_' and '-'"
        )
    return name


def resolve_choice(choices: Mapping[str, Choice], name: str, label: str) -> Choice:
    """Look up ``name`` in ``choices``, raising ``ConfigError`` if it is unknown."""
    if name not in choices:
        raise ConfigError(f"unknown {label} '{name}'; known are {', '.join(choices)}")
    return choices[name]


def get_string_list(entry: Settings, key: str) -> tuple[str, ...]:
    """Return the strings under ``key`` as a tuple, accepting either a list or a single string."""
    value = entry.get(key) or ()
    return (value,) if isinstance(value, str) else tuple(value)


def parse_tables(settings: Settings) -> dict[str, Table]:
    """Return the built-in tables plus those declared under the ``tables`` config key."""
    tables = dict(BUILT_IN_TABLES)
    for name, entry in settings.get("tables", {}).items():
        if name in tables:
            raise ConfigError(
                f"table '{name}' is built in and cannot be declared again"
            )
        tables[name] = _parse_table(name, entry)
    return tables


def read_connections(config: Config) -> dict[str, Connection]:
    """Read source table connections from a configuration keyed by table name."""
    connections = {}
    for name, entry in read_config(config).items():
        label = f"the connection of '{name}'"
        validate_keys(entry, label, optional=("table", "format", "path", "options"))
        if ("table" in entry) == ("format" in entry or "path" in entry):
            raise ConfigError(
                f"{label} needs either a catalog table or a format and path"
            )
        connections[name] = Connection(**entry)
    return connections


def _parse_table(name: str, entry: Settings) -> Table:
    label = f"table '{name}'"
    validate_keys(entry, label, ("layer", "columns"), ("keys", "dated_by"))
    table = Table(
        validate_name(name, label),
        entry["columns"],
        keys=get_string_list(entry, "keys"),
        curated=resolve_choice(
            {"source": False, "gold": True}, entry["layer"], "layer"
        ),
        dated_by=entry.get("dated_by", Table.dated_by),
    )
    for key in table.keys:
        resolve_choice(table.columns, key, f"key column of {label}")
    if "dated_by" in entry:
        resolve_choice(table.columns, table.dated_by, f"date column of {label}")
    if (
        table.curated
        and table.is_dated
        and table.columns[table.dated_by].lower() != "date"
    ):
        raise ConfigError(f"column '{table.dated_by}' of {label} must be of type date")
    return table


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError:
        raise ConfigError("reading YAML needs the PyYAML package") from None
    try:
        return yaml.safe_load(text)
    except yaml.YAMLError as error:
        raise ValueError(error) from error
