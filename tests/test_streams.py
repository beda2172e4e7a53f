"""Test that streams match batch results regardless of arrival order, batch boundaries or restarts."""

from datetime import date
from itertools import count
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from adtally.errors import DataLossError
from adtally.sources.tables import BOOKINGS, DELIVERY_LOGS, ENGAGEMENT, PRODUCTS
from adtally.sources.warehouse import Locations, Warehouse
from adtally.streaming import alerts, facts, monitors
from adtally.streaming.ledger import record_batch
from adtally.streaming.progress import StreamSettings
from adtally.trials import streams as trials
from tests.support import (
    make_arrow_table,
    delivery,
    get_file_mtimes,
    to_sorted_rows,
)
from tests.test_query_plans import get_physical_plan

STREAMS = {
    trials.stream_line_facts: (facts.start_line_facts, facts.LIVE_LINE),
    trials.stream_sku_facts: (facts.start_sku_facts, facts.LIVE_SKU),
    trials.stream_source_frontier: (
        monitors.start_source_frontier,
        monitors.SOURCE_FRONTIER,
    ),
    trials.stream_arrival_monitor: (
        monitors.start_arrival_monitor,
        monitors.HOURLY_ARRIVALS,
    ),
    trials.stream_budget_alerts: (alerts.start_budget_alerts, alerts.BUDGET_ALERTS),
}


class StreamHarness:
    """Manage source directories, input files and stream state for a test."""

    def __init__(self, spark, folder):
        self.warehouse = Warehouse(
            spark, Locations(str(folder / "source"), str(folder / "gold"))
        )
        self.state = str(folder / "state")
        self._file_numbers = count()
        for log in DELIVERY_LOGS:
            Path(self.warehouse.locations.path(log)).mkdir(parents=True)

    def deliver(self, table, *rows):
        folder = Path(self.warehouse.locations.path(table))
        folder.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows),
            folder / f"{next(self._file_numbers)}.parquet",
        )

    def drain(self, start_stream, settings_cls=StreamSettings):
        start_stream(
            self.warehouse, settings_cls(self.state, files_per_batch=1)
        ).awaitTermination()


class FailBeforeCommit(StreamSettings):
    """Fail a micro-batch after it writes its output, so that it is replayed on restart."""

    def start(self, stream, target, on_batch, output_mode="append"):
        def write_and_fail(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            raise RuntimeError("power cut")

        return super().start(stream, target, write_and_fail, output_mode)


@pytest.fixture
def feeds(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_ledger_distinguishes_next_batch_from_first_or_replayed_batch(spark, tmp_path):
    def record_and_summarize(batch_id, *record_ids):
        arrow_table = make_arrow_table(
            ENGAGEMENT, [delivery(record_id, "2024-01-01") for record_id in record_ids]
        )
        entry = record_batch(
            spark.createDataFrame(arrow_table, ENGAGEMENT.ddl), batch_id, str(tmp_path)
        )
        seen_ids_df = entry.earlier_with_same(["record_id"]).select("record_id")
        return entry.follows_on, entry.earlier.count(), to_sorted_rows(seen_ids_df)

    assert record_and_summarize(0, 1, 2) == (False, 0, [])
    assert record_and_summarize(1, 2, 3) == (True, 2, [(2,)])
    assert record_and_summarize(1, 2, 3) == (False, 2, [(2,)])
    assert record_and_summarize(2) == (True, 0, [])
    assert record_and_summarize(3, 3, 3) == (True, 4, [(3,)])


def test_ledger_file_count_stays_small_across_compactions_and_replays(spark, tmp_path):
    for batch_id in sorted([*range(22), 4, 16, 16, 20]):
        arrow_table = make_arrow_table(
            ENGAGEMENT, [delivery(batch_id + n, "2024-01-01") for n in (0, 1)]
        )
        batch_df = spark.createDataFrame(arrow_table, ENGAGEMENT.ddl).coalesce(1)
        entry = record_batch(batch_df, batch_id, str(tmp_path))
        assert entry.earlier.count() == 2 * batch_id
        assert (
            len(entry.earlier.inputFiles()) <= 6
            and len(get_file_mtimes(tmp_path)) <= 11
        )
    seen_ids_df = entry.earlier_with_same(["record_id"]).select("record_id")
    assert "GreaterThanOrEqual(record_id,21)" in get_physical_plan(seen_ids_df)
    assert to_sorted_rows(seen_ids_df) == [(21,)]
    with pytest.raises(DataLossError, match="new state folder"):
        record_batch(batch_df, 5, str(tmp_path / "lost"))


def test_budget_change_reevaluates_alerts_over_full_line_history(feeds):
    for day, budget in ((1, "100"), (2, "20")):
        feeds.deliver(
            BOOKINGS, {"line_id": 1, "updated_at": f"2024-01-0{day}", "budget": budget}
        )
        feeds.deliver(ENGAGEMENT, delivery(day, f"2024-01-0{day}", spend=10))
        feeds.drain(alerts.start_budget_alerts)
    active_alerts_df = alerts.read_active_alerts(feeds.warehouse).selectExpr(
        "threshold_pct", "day(reached_on)"
    )
    assert to_sorted_rows(active_alerts_df) == [(50, 1), (90, 2), (100, 2)]


def test_revision_reassigns_line_without_rewriting_other_partitions(feeds):
    feeds.deliver(BOOKINGS)
    feeds.deliver(
        ENGAGEMENT,
        delivery(1, "2024-01-01", spend=5),
        delivery(2, "2024-01-02", spend=9),
    )
    feeds.drain(facts.start_line_facts)
    mtimes_before = get_file_mtimes(feeds.warehouse.locations.gold)
    feeds.deliver(ENGAGEMENT, delivery(1, "2024-01-01", revision=3, line_id=3, spend=7))
    feeds.deliver(ENGAGEMENT, delivery(1, "2024-01-01", revision=2, line_id=2, spend=6))
    feeds.drain(facts.start_line_facts)
    line_facts_df = feeds.warehouse.read(facts.LIVE_LINE)
    assert to_sorted_rows(line_facts_df.select("line_id", "spend")) == [(1, 9), (3, 7)]
    assert (
        len(
            mtimes_before.items()
            & get_file_mtimes(feeds.warehouse.locations.gold).items()
        )
        == 1
    )


def test_replay_with_new_state_into_existing_table_is_idempotent(feeds, tmp_path):
    feeds.deliver(BOOKINGS)
    feeds.deliver(ENGAGEMENT, delivery(1, "2024-01-01", spend=5))
    feeds.deliver(ENGAGEMENT, delivery(2, "2024-01-02", spend=9))
    for state_dir in ("lost", "new"):
        feeds.state = str(tmp_path / state_dir)
        feeds.drain(facts.start_line_facts)
        assert to_sorted_rows(
            feeds.warehouse.read(facts.LIVE_LINE).select("spend")
        ) == [(5,), (9,)]


def test_invalid_amount_is_quarantined_once_even_after_correction(feeds):
    invalid_row = delivery(1, "2024-01-01", sku="a", units=2, sales_amount="n/a")
    feeds.deliver(PRODUCTS, invalid_row, invalid_row)
    feeds.deliver(
        PRODUCTS, invalid_row, invalid_row | {"revision": 2, "sales_amount": "8"}
    )
    feeds.drain(facts.start_sku_facts)
    day = date(2024, 1, 1)
    assert to_sorted_rows(feeds.warehouse.read(facts.REJECTED_AMOUNTS)) == [
        (1, 1, day, "n/a")
    ]
    assert to_sorted_rows(feeds.warehouse.read(facts.LIVE_SKU)) == [
        (1, day, "a", 2, 8, 0, 1)
    ]


def test_alerts_fire_at_exact_threshold_and_clear_when_record_is_reassigned(feeds):
    def refresh_active_alerts():
        feeds.drain(alerts.start_budget_alerts)
        return to_sorted_rows(
            alerts.read_active_alerts(feeds.warehouse).select(
                "line_id", "threshold_pct"
            )
        )

    feeds.deliver(
        BOOKINGS,
        {"line_id": 1, "updated_at": "2024-01-01", "budget": "100"},
        {"line_id": 2, "updated_at": "2024-01-01", "budget": "100.000000001"},
    )
    feeds.deliver(ENGAGEMENT, delivery(1, "2024-01-01", spend=90))
    assert refresh_active_alerts() == [(1, 50), (1, 90)]
    feeds.deliver(
        ENGAGEMENT, delivery(1, "2024-01-01", spend=90, revision=2, line_id=2)
    )
    assert refresh_active_alerts() == [(2, 50)]
