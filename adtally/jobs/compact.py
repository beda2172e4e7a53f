"""Materialize the latest revisions in the delivery logs so reports can skip deduplication.

Selecting each record's highest revision requires a full shuffle, which dominates the cost of any
report over a log. Historical days rarely change, so this job runs the shuffle once per change to a
day. Reports and checks read the compacted tables when their locations set ``use_compacted``.
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import functions as F

from adtally.operators.frames import union_by_name
from adtally.operators.revisions import current_rows
from adtally.plans.window import LoadWindow
from adtally.runtime.files import join_path, read_text, write_text
from adtally.sinks.curated import CuratedTable
from adtally.sources.tables import COMPACTED_LOGS, Table
from adtally.sources.warehouse import COMPACTED_FROM, Warehouse

logger = logging.getLogger(__name__)

# Manifest file with one line per compacted day and the checksum of its log rows at compaction time.
_COMPACTED_DAYS = "_COMPACTED_DAYS"


def compact(warehouse: Warehouse, log: Table) -> list[date]:
    """Merge the log's changed days into its compacted table and return those days.

    Changes are detected with an order-independent checksum of each day's record keys and revisions,
    regardless of arrival timestamps. Each record keeps its highest revision across the table and
    the log, so full or partial days dropped from the log are retained. The manifest is updated only
    after the data is written, so the next run recovers from an interrupted one.
    """
    spark = warehouse.spark
    target = CuratedTable.of(warehouse, COMPACTED_LOGS[log])
    target.finish_rewrite()
    manifest_path = join_path(target.path, _COMPACTED_DAYS)
    previous_entries = set(read_text(spark, manifest_path).splitlines())

    source_fingerprint = warehouse.footprint(log)
    log_rows = warehouse.read(log)
    checksum = F.sum(F.xxhash64(*log.keys).cast("decimal(20,0)"))
    checksums = sorted(log_rows.groupBy("report_date").agg(checksum).collect())
    entries = {day: f"{day} {value}" for day, value in checksums}
    changed_days = [
        day for day, entry in entries.items() if entry not in previous_entries
    ]
    if changed_days:
        existing_rows = target.read_partitions(map(str, changed_days))
        incoming_rows = LoadWindow.of_days(changed_days).restrict(log_rows)
        target.rewrite_partitions(
            current_rows(union_by_name([existing_rows, incoming_rows]))
        )
    write_text(spark, manifest_path, "\n".join(entries.values()))
    write_text(spark, join_path(target.path, COMPACTED_FROM), source_fingerprint)
    logger.info(
        "%s: compacted %d of %d day(s)", log.name, len(changed_days), len(entries)
    )
    return changed_days
