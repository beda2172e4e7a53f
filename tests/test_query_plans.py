"""Tests for the physical plan properties required to run at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from adtally.catalog import CHECKS, MODELS, REPORTS
from adtally.datasets.facts import Inputs, line_facts, sku_facts
from adtally.operators.joins import lookup
from adtally.operators.revisions import get_latest_rows
from adtally.plans.window import LoadWindow
from adtally.sources.warehouse import Warehouse
from tests.support import to_sorted_rows, settings

READ_ONLY_QUERIES = {query.__name__: query for query in (*CHECKS, *REPORTS, *MODELS)}


def get_physical_plan(df):
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def find_table_scan(plan, table):
    (scan,) = [
        line for line in plan.splitlines() if "FileScan" in line and table in line
    ]
    return scan


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_avoids_cross_joins_and_row_udfs_and_deduplicates_before_shuffle(
    spark, empty_tables, name
):
    plan = get_physical_plan(READ_ONLY_QUERIES[name](spark, empty_tables))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    dedup_windows = re.findall(r"Window \[row_number.* AS _nth", plan)
    assert len(dedup_windows) == plan.count("row_number(), 1, Partial")


@pytest.mark.parametrize(
    ("build", "source", "unread"),
    [
        (line_facts, "engagement_metrics", "gender"),
        (line_facts, "conversion_metrics", "exposure_date"),
        (sku_facts, "product_metrics", "product_name"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, odd_tables, build, source, unread
):
    window = LoadWindow(date(2024, 4, 21), date(2024, 4, 23))
    plan = get_physical_plan(build(Inputs(Warehouse(spark, odd_tables), window)))
    scan = find_table_scan(plan, source)
    assert "GreaterThan(report_date,2024-04-21)" in scan
    assert "LessThan(report_date,2024-04-23)" in scan
    assert unread not in scan
    campaign_read_schema = (
        "struct<line_id:bigint,updated_at:timestamp_ntz,campaign_id:bigint>"
    )
    assert find_table_scan(plan, "campaign_data").endswith(campaign_read_schema)


@pytest.mark.parametrize("name", ["check_gold_vs_source", "check_breakdown_totals"])
def test_check_pushes_period_filter_down_to_all_scans(spark, odd_tables, name):
    check = READ_ONLY_QUERIES[name]
    period = (date(2024, 4, 7), date(2024, 4, 19))
    actual_df = check(spark, odd_tables, *period)
    scans = [
        line for line in get_physical_plan(actual_df).splitlines() if "FileScan" in line
    ]
    assert scans and all(
        "LessThanOrEqual(report_date,2024-04-19)" in scan for scan in scans
    )
    expected_df = check(spark, odd_tables).where(F.col("report_date").between(*period))
    assert to_sorted_rows(actual_df) == to_sorted_rows(expected_df)


def test_line_drift_for_period_matches_filtered_full_result(spark, odd_tables):
    check = READ_ONLY_QUERIES["check_line_drift"]
    period = (date(2024, 4, 18), date(2024, 4, 19))
    expected_df = check(spark, odd_tables).where(F.col("report_date").between(*period))
    assert (
        to_sorted_rows(check(spark, odd_tables, *period))
        == to_sorted_rows(expected_df)
        != []
    )


def test_top_skus_applies_partial_limit_before_final_shuffle(spark, odd_tables):
    top_skus_df = READ_ONLY_QUERIES["top_skus_per_campaign"](spark, odd_tables)
    assert "row_number(), 10, Partial" in get_physical_plan(top_skus_df)


def test_approx_distinct_skus_uses_partial_hll_without_shuffling_by_sku(
    spark, odd_tables
):
    plan = get_physical_plan(
        READ_ONLY_QUERIES["approx_distinct_skus"](spark, odd_tables)
    )
    assert "partial_hll_sketch_agg" in plan and not re.search(
        r"Exchange \w+\([^)]*sku", plan
    )


def test_non_broadcast_lookup_splits_skewed_partition(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    ids_df = spark.range(90_000, numPartitions=8)
    skewed_df = ids_df.selectExpr("greatest(id, 30000) AS key", "sha1(string(id))")
    lookup_df = get_latest_rows(
        ids_df.selectExpr("id AS key", "id AS version"), ["key"], "version"
    )
    with settings(spark, skew_join_conf):
        joined_df = lookup(skewed_df, lookup_df, ["key"])
        assert len(joined_df.collect()) == 90_000
        assert "skew=true" in get_physical_plan(joined_df)
