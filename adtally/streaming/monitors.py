"""Monitor source feeds: when each day is ready to load, and hourly arrival metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.dates import truncate_to_hour
from adtally.functions.measures import MONEY_TYPE, sum_money
from adtally.operators.frames import union_by_name
from adtally.runtime.scratch import temporary_table
from adtally.sinks.curated import CuratedTable
from adtally.sinks.staging import save
from adtally.sources.tables import (
    CONVERSIONS,
    DUE_AFTER_DAYS,
    ENGAGEMENT,
    PRODUCTS,
    Table,
)
from adtally.sources.warehouse import Warehouse
from adtally.streaming.ledger import record_batch
from adtally.streaming.progress import StreamSettings

# Maps each source to the column holding the time at which it reached a report date.
_REACHED_AT = {
    ENGAGEMENT: "engagement_at",
    CONVERSIONS: "conversion_at",
    PRODUCTS: "product_at",
}

SOURCE_FRONTIER = Table(
    "source_frontier",
    {
        "report_date": "date",
        **dict.fromkeys([*_REACHED_AT.values(), "ready_at"], "timestamp_ntz"),
        "waited_for": "string",
    },
    keys=("report_date",),
    curated=True,
)

HOURLY_ARRIVALS = Table(
    "hourly_arrivals",
    {
        "hour_start": "timestamp_ntz",
        "delivered": "bigint",
        "copies": "bigint",
        "revised": "bigint",
        "late": "bigint",
        "late_spend": MONEY_TYPE,
        "oldest_date": "date",
    },
    keys=("hour_start",),
    curated=True,
)


def start_source_frontier(
    warehouse: Warehouse, settings: StreamSettings
) -> StreamingQuery:
    """Maintain ``source_frontier``: when each day became ready to load, and its slowest source.

    A source reaches a day when its first row for that day or a later one arrives. The streaming
    state and the table have only one row per day, so each micro-batch overwrites the whole table.
    """
    input_stream = union_by_name(
        settings.read(warehouse, source).select(
            "report_date", F.col("loaded_at").alias(column)
        )
        for source, column in _REACHED_AT.items()
    )
    first_arrivals_stream = input_stream.groupBy("report_date").agg(
        *(F.min(column).alias(column) for column in _REACHED_AT.values())
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        save(
            _compute_frontier(batch_df).write.mode("overwrite"),
            warehouse.locations.path(SOURCE_FRONTIER),
        )

    return settings.start(
        first_arrivals_stream, SOURCE_FRONTIER, process_batch, output_mode="complete"
    )


def start_arrival_monitor(
    warehouse: Warehouse, settings: StreamSettings
) -> StreamingQuery:
    """Maintain ``hourly_arrivals``: total, duplicate, revised and late engagement rows per hour.

    A duplicate has the same arrival time as its original, so the ledger is organized by arrival
    date. Each micro-batch recomputes the affected hours, normally the last one or two.
    """
    arrival_date = F.col("loaded_at").cast("date")
    input_stream = settings.read(warehouse, ENGAGEMENT).select(
        *ENGAGEMENT.keys,
        "report_date",
        "spend",
        truncate_to_hour(F.col("loaded_at")).alias("hour_start"),
        arrival_date.alias("arrival_date"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger_path = settings.folder(HOURLY_ARRIVALS, "ledger")
        entry = record_batch(batch_df, batch_id, ledger_path, day="arrival_date")
        arrivals_df = union_by_name(
            [entry.arrived, entry.earlier_with_same(["hour_start"])]
        )
        with temporary_table(_hourly_counts(arrivals_df), "hours") as hourly_df:
            CuratedTable.of(warehouse, HOURLY_ARRIVALS).upsert(hourly_df)

    return settings.start(input_stream, HOURLY_ARRIVALS, process_batch)


def _compute_frontier(first_arrivals_df: DataFrame) -> DataFrame:
    date_desc_window = Window.orderBy(F.desc("report_date"))
    reached_at = {
        column: F.min(column).over(date_desc_window) for column in _REACHED_AT.values()
    }

    source_timestamps = sorted(
        (source.name, F.col(column)) for source, column in _REACHED_AT.items()
    )
    latest_ts = F.greatest(*_REACHED_AT.values())
    missing_source = F.coalesce(
        *(F.when(ts.isNull(), name) for name, ts in source_timestamps)
    )
    slowest_source = F.coalesce(
        *(F.when(ts == latest_ts, name) for name, ts in source_timestamps)
    )
    return first_arrivals_df.withColumns(reached_at).withColumns(
        {
            "ready_at": F.when(missing_source.isNull(), latest_ts),
            "waited_for": F.coalesce(missing_source, slowest_source),
        }
    )


def _hourly_counts(arrivals_df: DataFrame) -> DataFrame:
    is_late = F.datediff("arrival_date", "report_date") > DUE_AFTER_DAYS[ENGAGEMENT]
    return (
        arrivals_df.groupBy(*arrivals_df.columns)
        .agg(F.count("*").alias("times"))
        .groupBy("hour_start")
        .agg(
            F.sum("times").alias("delivered"),
            F.sum(F.col("times") - 1).alias("copies"),
            F.count_if(F.col("revision") > 1).alias("revised"),
            F.count_if(is_late).alias("late"),
            sum_money(F.when(is_late, F.col("spend"))).alias("late_spend"),
            F.min("report_date").alias("oldest_date"),
        )
    )
