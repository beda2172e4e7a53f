"""Streaming line and SKU fact tables that account for late rows and revisions.

A record's date never changes, so each micro-batch overwrites only the affected date partitions. If
a revision moves a record to another line, its measures move with it. These tables are separate
from those of the daily load, whose latest day must be complete.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.datasets.facts import MEDIA_SOURCES, to_fact_rows
from adtally.functions.measures import (
    CONVERSION_MEASURES,
    ENGAGEMENT_MEASURES,
    MEDIA_MEASURES,
    MONEY_TYPE,
    PRODUCT_MEASURES,
)
from adtally.operators.coercion import conversions
from adtally.operators.frames import union_with_label
from adtally.operators.revisions import RECORD_KEY, current_rows
from adtally.sinks.curated import CuratedTable
from adtally.sources.tables import (
    CONVERSIONS,
    ENGAGEMENT,
    GOLD_LINE,
    GOLD_SKU,
    PRODUCTS,
    Table,
)
from adtally.sources.warehouse import Warehouse
from adtally.streaming.ledger import record_batch
from adtally.streaming.progress import StreamSettings
from adtally.streaming.totals import RECORD_COUNT_COLUMN, updated_totals

LIVE_LINE = replace(
    GOLD_LINE,
    name="live_line",
    columns={**GOLD_LINE.columns, RECORD_COUNT_COLUMN: "bigint"},
)

LIVE_SKU = Table(
    "live_sku",
    {
        "line_id": "bigint",
        "report_date": "date",
        "sku": "string",
        "units": "bigint",
        "sales_amount": MONEY_TYPE,
        "rejected": "bigint",
        RECORD_COUNT_COLUMN: "bigint",
    },
    keys=GOLD_SKU.keys,
    curated=True,
)

REJECTED_AMOUNTS = Table(
    "rejected_amounts",
    {
        "record_id": "bigint",
        "revision": "int",
        "report_date": "date",
        "raw_value": "string",
    },
    keys=("record_id", "revision", "report_date"),
    curated=True,
)

_FEED_MEASURES = {
    ENGAGEMENT.name: ENGAGEMENT_MEASURES,
    CONVERSIONS.name: CONVERSION_MEASURES,
}


def start_line_facts(warehouse: Warehouse, settings: StreamSettings) -> StreamingQuery:
    """Maintain ``live_line`` from the engagement and conversion feeds."""
    source_streams = {
        source.name: settings.read(warehouse, source) for source in MEDIA_SOURCES
    }
    input_stream = union_with_label("source", source_streams).select(
        "source", *RECORD_KEY, "revision", "line_id", *MEDIA_MEASURES
    )
    fact_table = CuratedTable.of(warehouse, LIVE_LINE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        entry = record_batch(batch_df, batch_id, settings.folder(LIVE_LINE, "ledger"))
        record_key = [*RECORD_KEY, "source"]
        totals_df = updated_totals(
            entry, fact_table, MEDIA_MEASURES, record_key, _current_per_feed
        )
        fact_table.replace_partitions(to_fact_rows(totals_df, warehouse, LIVE_LINE))

    return settings.start(input_stream, LIVE_LINE, process_batch)


def start_sku_facts(warehouse: Warehouse, settings: StreamSettings) -> StreamingQuery:
    """Maintain ``live_sku`` from the product feed and quarantine invalid amounts.

    A row with an unparseable amount still contributes its units and is counted in ``rejected``. Its
    raw value is stored once per record and revision in ``rejected_amounts``.
    """
    product_stream = settings.read(warehouse, PRODUCTS)
    (amount,) = conversions(product_stream, PRODUCTS.text_tags)
    input_stream = product_stream.select(
        *RECORD_KEY,
        "revision",
        "line_id",
        "sku",
        "units",
        amount.value.alias("sales_amount"),
        F.when(amount.failed, amount.raw).alias("raw_value"),
        amount.failed.cast("int").alias("rejected"),
    )
    fact_table = CuratedTable.of(warehouse, LIVE_SKU)
    quarantine_table = CuratedTable.of(warehouse, REJECTED_AMOUNTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        entry = record_batch(batch_df, batch_id, settings.folder(LIVE_SKU, "ledger"))
        fact_table.replace_partitions(
            updated_totals(entry, fact_table, [*PRODUCT_MEASURES, "rejected"])
        )
        rejected_df = entry.arrived.where(F.col("raw_value").isNotNull())
        quarantine_table.upsert(
            rejected_df.select(*REJECTED_AMOUNTS.columns).distinct()
        )

    return settings.start(input_stream, LIVE_SKU, process_batch)


def _current_per_feed(versions: DataFrame) -> DataFrame:
    """Return the latest revision of each record in each feed.

    Feeds are deduplicated separately, so each sort excludes the source label and the other feed's
    measures.
    """

    def deduplicate_feed(name: str) -> DataFrame:
        feed_df = versions.where(F.col("source") == name)
        return current_rows(
            feed_df.select(*RECORD_KEY, "revision", "line_id", *_FEED_MEASURES[name])
        )

    return union_with_label(
        "source", {name: deduplicate_feed(name) for name in _FEED_MEASURES}
    )
