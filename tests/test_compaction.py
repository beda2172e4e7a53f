"""Tests for delivery log compaction."""

from datetime import date

import pytest

from adtally.errors import ConfigError
from adtally.jobs.compact import compact
from adtally.reports.performance import campaign_scorecard
from adtally.sinks.curated import CuratedTable
from adtally.sources.tables import DELIVERY_LOGS, ENGAGEMENT
from adtally.sources.warehouse import Locations, Snapshot, Warehouse
from tests.support import (
    assert_same_result,
    delivery,
    get_file_mtimes,
    to_sorted_rows,
    write_tables,
)

INITIAL_ROWS = [delivery(1, "2024-01-01", spend=1), delivery(2, "2024-01-02", spend=2)]
BACKDATED_REVISION = delivery(
    1, "2024-01-01", spend=9, revision=2, loaded_at="2023-01-01"
)


@pytest.fixture
def deliver(tmp_path):
    return lambda *rows: write_tables(tmp_path / "source", engagement_metrics=rows)


@pytest.fixture
def warehouse(spark, tmp_path, deliver):
    locations = Locations(
        deliver(*INITIAL_ROWS), str(tmp_path / "gold"), use_compacted=True
    )
    return Warehouse(spark, locations)


def get_spend_by_record(warehouse):
    return dict(
        to_sorted_rows(warehouse.current(ENGAGEMENT).select("record_id", "spend"))
    )


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
def test_compacted_results_match_without_reading_raw_logs(
    spark, request, tmp_path, tables
):
    folder = request.getfixturevalue(tables)
    uncompacted = Warehouse(spark, folder)
    compacted = Warehouse(spark, Locations(folder, str(tmp_path), use_compacted=True))
    for log in DELIVERY_LOGS:
        compact(compacted, log)
        assert_same_result(compacted.current(log), uncompacted.current(log).toArrow())
    scorecard_df = campaign_scorecard(spark, compacted.locations)
    assert_same_result(scorecard_df, campaign_scorecard(spark, folder).toArrow())
    assert not set(scorecard_df.inputFiles()) & set(
        uncompacted.read(ENGAGEMENT).inputFiles()
    )


def test_rebuilds_only_partitions_with_new_rows(warehouse, deliver):
    assert compact(warehouse, ENGAGEMENT) == [date(2024, 1, 1), date(2024, 1, 2)]
    mtimes_before = get_file_mtimes(warehouse.locations.gold)
    assert compact(warehouse, ENGAGEMENT) == []
    deliver(*INITIAL_ROWS, BACKDATED_REVISION)
    assert compact(warehouse, ENGAGEMENT) == [date(2024, 1, 1)]
    assert get_spend_by_record(warehouse) == {1: 9, 2: 2}
    assert (
        len(mtimes_before.items() & get_file_mtimes(warehouse.locations.gold).items())
        == 1
    )


def test_retains_partition_expired_from_source_log(warehouse, deliver):
    compact(warehouse, ENGAGEMENT)
    deliver(*INITIAL_ROWS[1:])
    assert compact(warehouse, ENGAGEMENT) == []
    assert get_spend_by_record(warehouse) == {1: 1, 2: 2}


def test_retains_records_of_partially_expired_partition(warehouse, deliver):
    late_row = delivery(3, "2024-01-01", spend=30)
    deliver(*INITIAL_ROWS, BACKDATED_REVISION, late_row)
    compact(warehouse, ENGAGEMENT)
    for remaining_rows in ([INITIAL_ROWS[0], late_row], [late_row]):
        deliver(*remaining_rows)
        compact(warehouse, ENGAGEMENT)
        assert get_spend_by_record(warehouse) == {1: 9, 2: 2, 3: 30}


def test_detects_revision_when_row_count_is_unchanged(warehouse, deliver):
    compact(warehouse, ENGAGEMENT)
    deliver(BACKDATED_REVISION, INITIAL_ROWS[1])
    assert compact(warehouse, ENGAGEMENT) == [date(2024, 1, 1)]
    assert get_spend_by_record(warehouse) == {1: 9, 2: 2}


def test_warns_when_reading_stale_compaction(warehouse, deliver, caplog):
    compact(warehouse, ENGAGEMENT)
    warehouse.current(ENGAGEMENT)
    assert "has changed since" not in caplog.text
    deliver(*INITIAL_ROWS, BACKDATED_REVISION)
    warehouse.current(ENGAGEMENT)
    assert "has changed since" in caplog.text


def test_interrupted_compaction_recovers_on_next_run(warehouse, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(CuratedTable, "replace_partitions", raise_interrupt)
        compact(warehouse, ENGAGEMENT)
    assert len(compact(warehouse, ENGAGEMENT)) == 2


def test_snapshot_reads_raw_log_but_warehouse_raises_before_first_compaction(warehouse):
    assert get_spend_by_record(Snapshot(warehouse)) == {1: 1, 2: 2}
    with pytest.raises(ConfigError, match="not been compacted"):
        get_spend_by_record(warehouse)
