"""Tests for the daily load and its recovery jobs."""

import os
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from adtally.config.reader import read_packaged_config
from adtally.errors import CoercionError, ConfigError
from adtally.jobs.load import Loader, run_load
from adtally.jobs.recovery import (
    adopt,
    backfill,
    reload_days_changed_since,
    remove_copies,
)
from adtally.jobs.social import run_social_summary
from adtally.plans.load_config import parse_datasets
from adtally.plans.window import LoadWindow
from adtally.sinks.curated import CuratedTable
from adtally.sources.tables import (
    GOLD_DISCREPANCY,
    GOLD_HISTORY,
    GOLD_LINE,
    GOLD_META,
    LOADED_TABLES,
    SOCIAL_ENTERPRISE,
)
from adtally.sources.warehouse import Locations, Warehouse
from adtally.trials.loads import daily_load_job
from adtally.trials.sandbox import daily_dataset
from tests.support import (
    delivery,
    make_fact_row,
    get_file_mtimes,
    to_sorted_rows,
    write_tables,
)

DAILY_LOAD_CONFIG = read_packaged_config("daily_load")

ENGAGEMENT_ROWS = [
    delivery(1, "2024-01-01", spend=1),
    delivery(2, "2024-01-02", spend=200, line_id=2),
    delivery(2, "2024-01-02", spend=2, revision=2),
    delivery(3, "2024-01-03", spend=3),
    delivery(4, "2024-01-04", spend=4),
]
TABLES = {
    "engagement_metrics": ENGAGEMENT_ROWS,
    "conversion_metrics": [delivery(1, "2024-01-03", revenue=30)],
    "product_metrics": [
        delivery(1, "2024-01-02", sku="007", units=1, sales_amount="1.5"),
        delivery(2, "2024-01-02", sku="007", units=2, sales_amount="n/a"),
    ],
    "campaign_data": [
        {"line_id": 1, "updated_at": "2023-12-01", "campaign_id": 10, "budget": "TBD"},
    ],
    "gold_line": [
        make_fact_row(1, "2024-01-01", spend=100),
        make_fact_row(9, "2024-01-01", spend=900),
    ],
}


def january(day):
    return date(2024, 1, day)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes the tables to the source folder, with optional overrides."""
    return lambda **overrides: write_tables(tmp_path / "source", **(TABLES | overrides))


@pytest.fixture
def warehouse(spark, tmp_path, deliver):
    locations = Locations(deliver(), str(tmp_path / "gold"), str(tmp_path / "staging"))
    adopt(Warehouse(spark, locations.source), Warehouse(spark, locations), [GOLD_LINE])
    return Warehouse(spark, locations)


def load(warehouse, *args, config=DAILY_LOAD_CONFIG):
    return run_load(warehouse.spark, config, warehouse.locations, *args)


def make_line_config(**overrides):
    """Return a config containing only the line dataset, with the given settings overridden."""
    return {"datasets": [DAILY_LOAD_CONFIG["datasets"][0] | overrides]}


def line_spend(warehouse):
    rows = to_sorted_rows(
        warehouse.read(GOLD_LINE).select("report_date", "line_id", "spend")
    )
    return [(report_date.day, line_id, spend) for report_date, line_id, spend in rows]


def test_load_covers_days_between_gold_watermark_and_earliest_source_watermark(
    warehouse,
):
    (result,) = load(warehouse, "line")
    assert (result.window, result.staged_rows) == (
        LoadWindow(january(1), january(4)),
        2,
    )
    assert line_spend(warehouse) == [(1, 1, 100), (1, 9, 900), (2, 1, 2), (3, 1, 3)]


def test_downstream_datasets_read_upstream_output_and_rerun_is_idempotent(warehouse):
    assert all(result.ran for result in load(warehouse))
    assert to_sorted_rows(
        warehouse.read(GOLD_HISTORY).select("campaign_id", "spend")
    ) == [(10, 5)]
    snapshot = [
        to_sorted_rows(warehouse.read(table)) for table in LOADED_TABLES.values()
    ]
    rerun_datasets = [result.dataset.name for result in load(warehouse) if result.ran]
    assert rerun_datasets == ["history", "discrepancy"]
    assert [
        to_sorted_rows(warehouse.read(table)) for table in LOADED_TABLES.values()
    ] == snapshot


def test_late_arriving_rows_are_loaded_only_by_backfill(warehouse, deliver):
    load(warehouse, "line")
    deliver(
        engagement_metrics=[*ENGAGEMENT_ROWS, delivery(5, "2024-01-02", spend=50)],
        conversion_metrics=[delivery(1, "2024-01-09")],
    )
    load(warehouse, "line")
    assert line_spend(warehouse)[2:] == [(2, 1, 2), (3, 1, 3), (4, 1, 4)]
    load(warehouse, "line", "2023-12-31", "2024-01-03")
    assert line_spend(warehouse) == [
        (1, 1, 1),
        (1, 9, 900),
        (2, 1, 52),
        (3, 1, 3),
        (4, 1, 4),
    ]


@pytest.mark.parametrize(
    ("publish", "kept"), [("upsert", [(1, 9, 900)]), ("replace_days", [])]
)
def test_lookback_reloads_most_recent_days(warehouse, publish, kept):
    (result,) = load(
        warehouse, config=make_line_config(lookback_days=1, publish=publish)
    )
    assert result.window == LoadWindow(date(2023, 12, 31), january(4))
    assert line_spend(warehouse) == [(1, 1, 1), *kept, (2, 1, 2), (3, 1, 3)]


@pytest.mark.parametrize(
    ("sql", "end"),
    [
        ("SELECT max(report_date) FROM {product_metrics}", january(3)),
        ("VALUES ('2024-01-09'), ('2024-01-01')", january(2)),
        ("SELECT DATE '2024-01-09'", january(4)),
        ("VALUES ('2024-01-09'), (NULL)", None),
        ("SELECT report_date FROM {gold_age}", None),
    ],
)
def test_watermark_query_can_shorten_but_not_extend_window(warehouse, sql, end):
    (dataset,) = parse_datasets(make_line_config(reached_sql=sql))
    assert Loader(warehouse).window(dataset) == LoadWindow(january(1), end)


def test_upsert_sql_controls_rows_written_to_curated_table(warehouse):
    insert_only_sql = """SELECT * FROM {staged} ANTI JOIN (
                         SELECT * FROM {gold_line} WHERE report_date > :start_date
                     ) USING (line_id, report_date)"""
    for _ in range(2):
        (result,) = load(
            warehouse,
            None,
            "2023-12-31",
            config=make_line_config(upsert_sql=insert_only_sql),
        )
        assert result.staged_rows == 3
        assert line_spend(warehouse) == [(1, 1, 100), (1, 9, 900), (2, 1, 2), (3, 1, 3)]


def test_resolved_discrepancy_is_removed(warehouse):
    load(warehouse, "line,discrepancy")
    assert to_sorted_rows(warehouse.read(GOLD_DISCREPANCY)) == [(10, "no_meta", 1)]
    load(warehouse, "meta,discrepancy")
    discrepancies = to_sorted_rows(warehouse.read(GOLD_DISCREPANCY))
    assert discrepancies == [(10, "missing_attribute", 1)]


def test_history_matches_gold_after_line_changes_campaign(warehouse, deliver):
    load(warehouse, "line,history")
    deliver(
        campaign_data=[{"line_id": 1, "updated_at": "2024-01-05", "campaign_id": 20}]
    )
    load(warehouse, "line,history", "2024-01-01")
    assert to_sorted_rows(
        warehouse.read(GOLD_HISTORY).select("campaign_id", "spend")
    ) == [(20, 5)]


def test_shared_summary_is_recomputed_after_line_table_changes(warehouse):
    entries = {entry["name"]: entry for entry in DAILY_LOAD_CONFIG["datasets"]}
    load(
        warehouse,
        config={
            "datasets": [entries[name] for name in ("discrepancy", "line", "history")]
        },
    )
    assert to_sorted_rows(
        warehouse.read(GOLD_HISTORY).select("campaign_id", "spend")
    ) == [(10, 5)]


def test_record_reassigned_within_lookback_is_not_double_counted(warehouse, deliver):
    load(warehouse, "line")
    reassigned_row = delivery(2, "2024-01-02", spend=2, revision=3, line_id=3)
    deliver(engagement_metrics=[*ENGAGEMENT_ROWS, reassigned_row])
    load(warehouse, config=make_line_config(lookback_days=2))
    assert line_spend(warehouse) == [(1, 1, 100), (1, 9, 900), (2, 3, 2), (3, 1, 3)]


@pytest.mark.parametrize("order", [1, -1])
def test_datasets_sharing_a_target_have_independent_watermarks(warehouse, order):
    config = read_packaged_config("shared_audience")
    config = config | {"datasets": config["datasets"][::order]}
    load(warehouse, "age", "NA", "2024-01-03", config=config)
    start_dates = {
        result.dataset.name: result.window.start
        for result in load(warehouse, config=config)
    }
    assert start_dates == {"age": january(2), "gender": None}
    target_df = warehouse.read(parse_datasets(config)[0].target).select(
        "breakdown", "spend"
    )
    assert to_sorted_rows(target_df) == [
        (name, spend) for name in ("age", "gender") for spend in (1, 2, 3)
    ]
    assert not any(result.ran for result in load(warehouse, config=config))


def test_shared_target_retries_only_the_interrupted_dataset(warehouse, monkeypatch):
    config = read_packaged_config("shared_audience")
    original_replace = CuratedTable.replace_partitions

    def write_last_day_then_interrupt(table, df):
        original_replace(table, df.where("spend = 3"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(CuratedTable, "replace_partitions", write_last_day_then_interrupt)
        load(warehouse, "gender", config=config)
    assert [result.staged_rows for result in load(warehouse, config=config)] == [3, 3]
    assert not any(result.ran for result in load(warehouse, config=config))


def test_rejects_partition_overwrite_on_shared_target():
    line_config = DAILY_LOAD_CONFIG["datasets"][0]
    with pytest.raises(ConfigError, match="shares its target"):
        parse_datasets(
            {
                "datasets": [
                    line_config,
                    line_config | {"name": "more", "lookback_days": 3},
                ]
            }
        )


def test_future_watermark_is_logged(warehouse, deliver, caplog):
    deliver(product_metrics=[delivery(1, "2024-01-02") | {"report_date": "9999-12-31"}])
    assert [load(warehouse, "sku")[0].ran for _ in range(2)] == [True, False]
    assert "sku is loaded through 9999-12-31, in the future" in caplog.text


def test_daily_load_stays_within_spark_job_limit(spark, sample_tables):
    sc = spark.sparkContext
    sc.setJobGroup("daily", "the daily load")
    try:
        assert len(daily_load_job(spark, sample_tables).collect()) == 7
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("daily")) < 90


def test_writes_nothing_for_empty_window_empty_source_or_invalid_date(
    warehouse, deliver
):
    mtimes_before = get_file_mtimes(warehouse.locations.gold)
    assert not any(
        result.ran for result in load(warehouse, None, "2024-01-02", "2024-01-03")
    )
    deliver(conversion_metrics=[])
    assert [result.window.end for result in load(warehouse, "line,age")] == [None, None]
    with pytest.raises(ConfigError, match="yesterday"):
        load(warehouse, "sku", "NA", "yesterday")
    assert get_file_mtimes(warehouse.locations.gold) == mtimes_before
    assert not Path(warehouse.locations.staging).exists()


def test_run_continues_after_skipped_dataset(warehouse, deliver):
    deliver(conversion_metrics=[])
    assert [result.ran for result in load(warehouse, "line,sku")] == [False, True]


def test_values_coerced_to_null_are_stored_as_rejects_and_logged(
    spark, warehouse, caplog
):
    load(warehouse, "sku,meta")

    def read_rejects(dataset):
        rejects_df = spark.read.parquet(
            warehouse.locations.staging_path(f"{dataset}_rejects")
        )
        return to_sorted_rows(
            rejects_df.select("column_name", "tag", "raw_value", "occurrences")
        )

    assert read_rejects("sku") == [("sales_amount", "bignum", "n/a", 1)]
    assert read_rejects("meta") == [("budget", "bignum", "TBD", 1)]
    assert "1 value(s) of product_metrics.sales_amount became null" in caplog.text


def test_error_aborts_run_and_preserves_completed_datasets(warehouse):
    line_config, age_config = DAILY_LOAD_CONFIG["datasets"][:2]
    budgets_config = {
        "name": "budgets",
        "sql": "SELECT * FROM {campaign_data}",
        "schema": {"budget": "bignumeric"},
    }
    with pytest.raises(CoercionError, match="'budget'.*'bignumeric'"):
        load(warehouse, config={"datasets": [line_config, budgets_config, age_config]})
    assert os.listdir(warehouse.locations.staging) == ["staged_line.parquet"]
    assert os.listdir(warehouse.locations.gold) == ["gold_line.parquet"]
    assert len(line_spend(warehouse)) == 4


def test_sql_template_dataset_loads_incrementally(spark, warehouse, deliver):
    columns = {"report_date": "date", "mark": "string", "spend": "decimal(38,9)"}
    config = {
        "tables": {
            "gold_days": {"layer": "gold", "keys": ["report_date"], "columns": columns}
        },
        "datasets": [
            {
                "name": "days",
                "target": "gold_days",
                "sources": ["engagement_metrics"],
                "schema": {"spend": "bignum"},
                "sql": """SELECT report_date, '{{:x}}' AS mark, string(sum(spend) / 8) AS spend
                          FROM {current_engagement_metrics}
                          WHERE report_date > :start_date AND report_date < :end_date GROUP BY 1""",
            }
        ],
    }
    assert load(warehouse, config=config)[0].staged_rows == 4
    deliver(engagement_metrics=[*ENGAGEMENT_ROWS, delivery(5, "2024-01-05", spend=5)])
    assert load(warehouse, config=config)[0].staged_rows == 1
    target_df = spark.read.parquet(
        f"{warehouse.locations.gold}/gold_days.parquet"
    ).select(*columns)
    assert to_sorted_rows(target_df) == [
        (january(day), "{:x}", Decimal(day) / 8) for day in range(1, 6)
    ]


def test_interrupted_backfill_resumes_and_skips_days_without_data(warehouse, deliver):
    deliver(
        engagement_metrics=[*ENGAGEMENT_ROWS, delivery(9, "2024-01-30", spend=30)],
        conversion_metrics=[delivery(1, "2024-01-31")],
    )
    line_dataset = daily_dataset("line")
    first_batch = next(backfill(warehouse, line_dataset, slice_days=2))
    assert first_batch.window == LoadWindow(january(1), january(4))
    assert [
        result.window for result in backfill(warehouse, line_dataset, slice_days=2)
    ] == [
        LoadWindow(january(3), january(5)),
        LoadWindow(january(4), january(31)),
    ]
    assert line_spend(warehouse)[2:] == [(2, 1, 2), (3, 1, 3), (4, 1, 4), (30, 1, 30)]


def test_reload_fully_overwrites_only_changed_partitions(warehouse, deliver):
    load(warehouse, "line")
    revised_row = delivery(1, "2024-01-01", revision=2, spend=7, loaded_at="2024-01-20")
    deliver(engagement_metrics=[*ENGAGEMENT_ROWS, revised_row])
    mtimes_before = get_file_mtimes(warehouse.locations.gold)
    for _ in range(2):
        days = reload_days_changed_since(
            warehouse, daily_dataset("line"), datetime(2024, 1, 20)
        )
        assert (days, line_spend(warehouse)) == (
            [january(1)],
            [(1, 1, 7), (2, 1, 2), (3, 1, 3)],
        )
    assert (
        len(mtimes_before.items() & get_file_mtimes(warehouse.locations.gold).items())
        == 2
    )


def test_sql_template_reload_preserves_days_between_changed_days(warehouse, deliver):
    load(warehouse, "line")
    revised_rows = [
        delivery(day, f"2024-01-0{day}", revision=9, loaded_at="2024-01-20")
        for day in (1, 3)
    ]
    deliver(engagement_metrics=[*ENGAGEMENT_ROWS, *revised_rows])
    line_config = {
        "name": "line",
        "target": "gold_line",
        "sources": "engagement_metrics",
        "sql": """SELECT * EXCEPT (spend), 7 AS spend FROM {gold_line}
                  WHERE line_id = 1 AND report_date > :start_date AND report_date < :end_date""",
    }
    (dataset,) = parse_datasets({"datasets": [line_config]})
    reload_days_changed_since(warehouse, dataset, datetime(2024, 1, 20))
    assert line_spend(warehouse) == [(1, 1, 7), (2, 1, 2), (3, 1, 7)]


def test_reload_uses_source_date_column_and_requires_ingestion_timestamp(
    warehouse, deliver
):
    deliver(
        social_enterprise_daily=[
            {"activity_date": "2024-01-01", "loaded_at": "2024-01-20"}
        ]
    )

    def reload_with_source(source):
        dataset = replace(daily_dataset("line"), sources=(source,))
        return reload_days_changed_since(warehouse, dataset, datetime(2024, 1, 20))

    assert reload_with_source(SOCIAL_ENTERPRISE) == [january(1)]
    with pytest.raises(ConfigError, match="no arrival time"):
        reload_with_source(GOLD_META)


def test_reload_rejects_table_not_keyed_by_day(warehouse):
    with pytest.raises(ConfigError, match="keyed by day"):
        reload_days_changed_since(
            warehouse, daily_dataset("meta"), datetime(2024, 1, 1)
        )


@pytest.mark.parametrize("table", [GOLD_LINE, GOLD_META], ids=lambda table: table.name)
def test_deduplication_preserves_all_keys_and_rerun_is_noop(
    spark, odd_tables, tmp_path, table
):
    source = Warehouse(spark, odd_tables)
    target = Warehouse(spark, str(tmp_path))
    adopt(source, target, [table])
    assert remove_copies(CuratedTable.of(target, table)) > 0
    expected_keys = to_sorted_rows(source.read(table).select(*table.keys).distinct())
    assert to_sorted_rows(target.read(table).select(*table.keys)) == expected_keys
    mtimes_after_dedup = get_file_mtimes(tmp_path)
    assert remove_copies(CuratedTable.of(target, table)) == 0
    assert get_file_mtimes(tmp_path) == mtimes_after_dedup


def test_adopt_rejects_non_empty_target(spark, warehouse):
    with pytest.raises(ConfigError, match="data already"):
        adopt(Warehouse(spark, warehouse.locations.source), warehouse, [GOLD_LINE])


@pytest.mark.parametrize(("mode", "times"), [("overwrite", 1), ("append", 2)])
def test_social_summary_uses_configured_write_mode_and_path(
    spark, odd_tables, tmp_path, mode, times
):
    config = {"write_mode": mode, "paths": {"social_summary": "{gold}/weekly"}}
    locations = Locations(odd_tables, str(tmp_path))
    first_run = to_sorted_rows(run_social_summary(spark, config, locations))
    second_run = to_sorted_rows(run_social_summary(spark, config, locations))
    assert first_run and second_run == [row for row in first_run for _ in range(times)]
    assert [path.name for path in tmp_path.iterdir()] == ["weekly"]
