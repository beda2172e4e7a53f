"""Test that query plans limit per-task memory use and loads avoid unnecessary data movement."""

import re
import shutil
from datetime import date

import pytest

from adtally.config.reader import read_packaged_config
from adtally.datasets.facts import Inputs, age_facts
from adtally.jobs.load import run_load
from adtally.operators.frames import literal_frame
from adtally.operators.grouping import repartition_by_keys
from adtally.plans.check_config import parse_checks
from adtally.plans.period import ReportDates
from adtally.plans.window import ALL_DAYS
from adtally.sinks.curated import CuratedTable
from adtally.sources.warehouse import Locations, Warehouse
from adtally.trials.loads import daily_load_job, load_age_facts
from adtally.trials.sandbox import deduplicate_loaded_rows
from adtally.trials.streams import stream_line_facts
from tests.support import (
    delivery,
    make_fact_row,
    get_file_mtimes,
    to_sorted_rows,
    settings,
    write_tables,
)
from tests.test_query_plans import READ_ONLY_QUERIES, get_physical_plan
from tests.test_stored_tables import DAILY_TABLE, DAY_1


def has_aggregation_in_dedup_stage(df):
    """Return whether a partial sum runs in the same stage as sort-based record deduplication."""
    same_stage_pattern = r"partial_sum((?!Exchange|Scan).)*AS _nth#\d+\], \[record_id"
    return bool(re.search(same_stage_pattern, get_physical_plan(df), re.DOTALL))


def get_shuffle_partitionings(df):
    return re.findall(r"Exchange hashpartitioning\((.*)\)", get_physical_plan(df))


@pytest.mark.parametrize("name", ["check_gold_vs_source", "check_line_drift"])
def test_checks_deduplicate_and_aggregate_in_separate_stages(spark, odd_tables, name):
    assert not has_aggregation_in_dedup_stage(
        READ_ONLY_QUERIES[name](spark, odd_tables)
    )


def test_skewed_key_is_aggregated_by_multiple_tasks(spark):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, -1) AS key", "id"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        totals_df = repartition_by_keys(skewed_df, ["key"]).groupBy("key").sum("id")
        assert sorted(totals_df.collect()) == sorted(
            skewed_df.groupBy("key").sum("id").collect()
        )
        assert re.search("AQEShuffleRead.* skewed", get_physical_plan(totals_df))


def test_verification_report_deduplicates_and_aggregates_in_separate_stages(
    spark, odd_tables
):
    dates = ReportDates.resolve("NA", "NA", "NA", date(2024, 4, 22))
    for check in parse_checks(read_packaged_config("verification")):
        assert not has_aggregation_in_dedup_stage(
            check.query(spark, odd_tables, dates)
        ), check.name


def test_each_loaded_table_is_counted_by_its_own_key(spark, tmp_path):
    source_dir = write_tables(
        tmp_path,
        engagement_metrics=[delivery(1, "2024-01-02")],
        conversion_metrics=[delivery(1, "2024-01-02")],
        gold_age=[make_fact_row(1, "2024-01-01")] * 2,
    )
    summary_df = daily_load_job(spark, source_dir, "age,gender")
    assert not any(
        "age_band" in keys and "gender" in keys
        for keys in get_shuffle_partitionings(summary_df)
    )
    assert to_sorted_rows(summary_df.select("dataset", "gold_rows")) == [
        ("age", 2),
        ("gender", 1),
    ]


def test_deduplicates_rows_with_previously_loaded_or_null_dates(spark):
    loaded_date = date(2024, 1, 1)
    new_date = date(2024, 1, 2)
    df = literal_frame(
        spark,
        [(None,), (None,), (loaded_date,), (loaded_date,), (new_date,)],
        "report_date date",
    )
    assert to_sorted_rows(deduplicate_loaded_rows(df, loaded_date)) == [
        (None,),
        (loaded_date,),
        (new_date,),
    ]


def test_writer_appends_to_shared_partition_without_rewriting_it(spark, tmp_path):
    def upsert_and_read(*rows):
        table.upsert(
            literal_frame(
                spark, [(label, DAY_1, n) for label, n in rows], DAILY_TABLE.ddl
            )
        )
        return to_sorted_rows(table.read().select("label", "n"))

    table = CuratedTable(spark, str(tmp_path), DAILY_TABLE, "writer")
    upsert_and_read((None, 1), ("a", 2))
    mtimes_before = get_file_mtimes(tmp_path)
    assert upsert_and_read(("b", 3)) == [(None, 1), ("a", 2), ("b", 3)]
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()
    assert upsert_and_read(("b", 4)) == [(None, 1), ("a", 2), ("b", 4)]
    assert upsert_and_read((None, 5)) == [(None, 5), ("a", 2), ("b", 4)]

    failed_append_dir = (
        tmp_path / "_temporary/0/task_1_0001_m_000000" / f"report_date={DAY_1}"
    )
    shutil.copytree(tmp_path / f"report_date={DAY_1}", failed_append_dir)
    upsert_and_read(("a", 6))
    assert upsert_and_read(("c", 7)) == [(None, 5), ("a", 6), ("b", 4), ("c", 7)]


def test_datasets_with_start_queries_share_media_rows_for_overlapping_dates(
    spark, tmp_path, monkeypatch
):
    def media_spy(context):
        plans.append(get_physical_plan(original_media(context)))
        return original_media(context)

    plans, original_media = [], Inputs.media
    monkeypatch.setattr(Inputs, "media", media_spy)
    source_dir = write_tables(
        tmp_path / "source",
        engagement_metrics=[delivery(n, f"2024-01-0{n}", spend=n) for n in (1, 2, 3)],
        conversion_metrics=[delivery(1, "2024-01-03")],
    )
    locations = Locations(source_dir, str(tmp_path / "gold"), str(tmp_path / "staging"))
    config = read_packaged_config("shared_audience")
    run_load(spark, config, locations, "age", "NA", "2024-01-02")
    assert [result.staged_rows for result in run_load(spark, config, locations)] == [
        2,
        3,
    ]
    reused_by_single_load, reused_by_shared_build, reused_by_age, reused_by_gender = (
        "/media_rows" in plan for plan in plans
    )
    assert (
        reused_by_age
        and reused_by_gender
        and not (reused_by_single_load or reused_by_shared_build)
    )


def test_line_stream_deduplicates_each_feed_separately_before_aggregating(
    spark, tmp_path, monkeypatch
):
    def replace_partitions_spy(table, df):
        plan_checks.append(
            (
                has_aggregation_in_dedup_stage(df),
                any("source" in keys for keys in get_shuffle_partitionings(df)),
            )
        )
        original_replace_partitions(table, df)

    plan_checks = []
    original_replace_partitions = CuratedTable.replace_partitions
    monkeypatch.setattr(CuratedTable, "replace_partitions", replace_partitions_spy)
    source_dir = write_tables(
        tmp_path,
        engagement_metrics=[delivery(1, "2024-01-01", spend=2)],
        conversion_metrics=[delivery(1, "2024-01-01", revenue=3)],
    )
    assert to_sorted_rows(
        stream_line_facts(spark, source_dir).select("spend", "revenue")
    ) == [(2, 3)]
    assert plan_checks == [(False, False)]


@pytest.mark.parametrize(
    "name",
    [
        "rolling_line_metrics",
        "spend_anomalies",
        "spend_by_status_in_force",
        "budget_pacing",
        "out_of_flight_delivery",
    ],
)
def test_reports_deduplicate_and_aggregate_in_separate_stages(spark, odd_tables, name):
    assert not has_aggregation_in_dedup_stage(
        READ_ONLY_QUERIES[name](spark, odd_tables)
    )


def test_age_facts_deduplicate_and_aggregate_in_separate_stages(spark, odd_tables):
    assert not has_aggregation_in_dedup_stage(
        age_facts(Inputs(Warehouse(spark, odd_tables), ALL_DAYS))
    )


def test_post_load_deduplication_skips_new_dates(spark, tmp_path):
    source_dir = write_tables(
        tmp_path,
        engagement_metrics=[delivery(1, "2024-01-02", spend=2)] * 2,
        conversion_metrics=[delivery(1, "2024-01-02")],
        gold_age=[make_fact_row(1, "2024-01-01", spend=1)] * 2,
    )
    loaded_df = load_age_facts(spark, source_dir)
    dedup_scan = re.search(
        r"HashAggregate.*?(FileScan[^\n]*)", get_physical_plan(loaded_df), re.DOTALL
    )[1]
    assert "2024-01-01" in dedup_scan
    assert to_sorted_rows(loaded_df.select("spend")) == [(1,), (2,)]
