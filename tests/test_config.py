"""Tests for reading and validating job configurations."""

import json

import pytest

from adtally.config.reader import read_packaged_config, read_config
from adtally.errors import ConfigError
from adtally.plans.check_config import parse_checks
from adtally.plans.load_config import parse_datasets, select_datasets

LINE_DATASET_CONFIG = {"name": "line", "builder": "line_facts", "target": "gold_line"}


def select_dataset_names(selection):
    datasets = parse_datasets(read_packaged_config("daily_load"))
    return [dataset.name for dataset in select_datasets(datasets, selection)]


def test_selection_trims_names_and_uses_configured_order(caplog):
    assert select_dataset_names("meta,sku , line,,line,video,AGE") == [
        "line",
        "sku",
        "meta",
    ]
    assert "AGE, video" in caplog.text


def test_none_selects_all_datasets_and_empty_string_selects_nothing():
    assert select_dataset_names(None) == [
        "line",
        "age",
        "gender",
        "sku",
        "meta",
        "history",
        "discrepancy",
    ]
    assert select_dataset_names("") == []


@pytest.mark.parametrize(
    ("suffix", "text"),
    [
        (
            ".toml",
            '[[datasets]]\nname = "line"\nbuilder = "line_facts"\ntarget = "gold_line"',
        ),
        (
            ".yaml",
            "datasets:\n  - name: line\n    builder: line_facts\n    target: gold_line",
        ),
        (".json", json.dumps({"datasets": [LINE_DATASET_CONFIG]})),
    ],
)
def test_reads_each_format_and_rejects_malformed_files(tmp_path, suffix, text):
    if suffix == ".yaml":
        pytest.importorskip("yaml")
    config_path = tmp_path / f"load{suffix}"
    config_path.write_text(text)
    assert read_config(config_path) == {"datasets": [LINE_DATASET_CONFIG]}
    config_path.write_text("\n")
    assert read_config(config_path) == {}
    config_path.write_text("[{")
    with pytest.raises(ConfigError, match="cannot be read"):
        read_config(config_path)


def test_missing_file_raises_config_error(tmp_path):
    with pytest.raises(ConfigError, match="cannot be read"):
        read_config(tmp_path / "absent.toml")


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"shema": {}}, "unknown keys: shema"),
        ({"sql": "SELECT 1"}, "either a builder or sql"),
        ({"builder": "video_facts"}, "unknown builder"),
        ({"target": "engagement_metrics"}, "unknown keyed gold table"),
        ({"sources": ["campaign_data"]}, "unknown dated table"),
        ({"write_mode": "ignore"}, "write mode 'ignore'"),
        ({"name": "../gold"}, "letters, digits"),
        ({"lookback_days": -1}, "days to look back"),
        ({"lookback_days": "3"}, "days to look back"),
        ({"reached_sql": "SELECT max(report_date) FROM {staged}"}, "unknown tables"),
        ({"upsert_sql": "SELECT * FROM {stagged}"}, "unknown tables"),
        ({"target": "gold_meta", "publish": "replace_days"}, "keyed by day"),
    ],
)
def test_rejects_invalid_dataset_config(change, complaint):
    with pytest.raises(ConfigError, match=complaint):
        parse_datasets({"datasets": [LINE_DATASET_CONFIG | change]})


@pytest.mark.parametrize(
    ("tables", "complaint"),
    [
        ({"gold_line": {"layer": "gold", "columns": {}}}, "built in"),
        ({"extra": {"layer": "silver", "columns": {}}}, "unknown layer"),
        (
            {"extra": {"layer": "gold", "columns": {"a": "int"}, "keys": ["b"]}},
            "key column",
        ),
        ({"../extra": {"layer": "gold", "columns": {"a": "int"}}}, "letters, digits"),
    ],
)
def test_rejects_invalid_table_config(tables, complaint):
    with pytest.raises(ConfigError, match=complaint):
        parse_datasets({"tables": tables})


@pytest.mark.parametrize(
    ("check", "complaint"),
    [
        ({"check": "line_drift"}, "lacks name"),
        ({"name": "x", "check": "vibes"}, "unknown built-in check"),
        ({"name": "x", "sql": "SELECT * FROM {gold_lines}"}, "unknown tables"),
        ({"name": "x", "sql": "SELECT * FROM {}.{}"}, "unknown tables"),
        ({"name": "x", "sql": "SELECT '{'"}, "cannot be read"),
    ],
)
def test_rejects_invalid_check_config(check, complaint):
    with pytest.raises(ConfigError, match=complaint):
        parse_checks({"checks": [check]})
