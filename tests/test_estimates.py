"""Tests that sketch estimates stay within their documented error bounds."""

import math

import pytest

from adtally.errors import ConfigError
from adtally.reports.estimates import (
    approx_cpm_quantiles,
    approx_distinct_skus,
    approx_frequent_skus,
)
from tests.support import delivery, query_duckdb_rows, to_sorted_rows, write_tables


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory):
    """Write tables where one group's cardinality is too high for any sketch to be exact."""
    skus = (
        [f"rare-{n}" for n in range(58_000)]
        + ["in"] * 300
        + ["out"] * 239
        + ["top"] * 1461
    )
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        product_metrics=[
            delivery(n, "2024-04-01", sku=sku) for n, sku in enumerate(skus)
        ],
        engagement_metrics=[
            delivery(n, "2024-04-01", impressions=1 + n % 977, spend=n - 100)
            for n in range(60_000)
        ],
        fiscal_calendar=[
            {"calendar_date": "2024-04-01", "fiscal_year": 2024, "fiscal_month": 3}
        ],
    )


@pytest.fixture(
    params=["sample_tables", "odd_tables", "empty_tables", "crowded_tables"]
)
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_skus_is_within_error_bounds(spark, folder):
    expected = query_duckdb_rows(
        folder,
        """SELECT advertiser_id, period, count(*), count(DISTINCT sku) FROM (
               SELECT *, unnest([printf('%d-%02d', fiscal_year, fiscal_month), 'all']) AS period
               FROM current_products LEFT JOIN line_setups USING (line_id)
               JOIN fiscal_calendar ON calendar_date = report_date WHERE sku IS NOT NULL
           ) GROUP BY ALL""",
    )
    actual = to_sorted_rows(approx_distinct_skus(spark, folder))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for (*_, estimate), (*_, exact_count) in zip(actual, expected):
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            0.05 * exact_count, 2
        )


def test_approx_frequent_skus_is_within_error_bounds(spark, folder):
    sku_counts_sql = (
        "SELECT sku, count(*) FROM current_products WHERE sku NOTNULL GROUP BY 1"
    )
    counts = dict(query_duckdb_rows(folder, sku_counts_sql))
    total = sum(counts.values())
    actual = to_sorted_rows(approx_frequent_skus(spark, folder))
    frequent_skus = {sku for sku, count in counts.items() if count >= 0.005 * total}
    assert frequent_skus <= {row[0] for row in actual}
    for sku, estimate, total_rows in actual:
        assert total_rows == total and counts[sku] >= 0.004 * total
        assert abs(estimate - counts[sku]) <= 0.001 * total


@pytest.mark.parametrize("min_share", [0.001, 0.0002])
def test_low_min_share_returns_all_frequent_skus(spark, tmp_path, min_share):
    counts = {f"often-{n}": 60 if n < 50 else 12 for n in range(500)}
    skus = [sku for sku, count in counts.items() for _ in range(count)]
    skus += [f"rare-{n}" for n in range(60_000 - len(skus))]
    rows = [delivery(n, "2024-04-01", sku=sku) for n, sku in enumerate(skus)]
    result_df = approx_frequent_skus(
        spark, write_tables(tmp_path, product_metrics=rows), min_share
    )
    expected = {sku for sku, count in counts.items() if count >= min_share * 60_000}
    assert {row[0] for row in to_sorted_rows(result_df)} == expected


def test_rejects_min_share_below_sketch_limit(spark, empty_tables):
    assert to_sorted_rows(approx_frequent_skus(spark, empty_tables, 0.00005)) == []
    with pytest.raises(ConfigError, match="share"):
        approx_frequent_skus(spark, empty_tables, 0.00004)
