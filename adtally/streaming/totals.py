"""Daily totals over the latest revision of each record, updated incrementally per micro-batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.measures import sum_measures
from adtally.operators.frames import union_by_name
from adtally.operators.grouping import repartition_by_keys
from adtally.operators.revisions import RECORD_KEY, get_latest_rows
from adtally.sinks.curated import CuratedTable
from adtally.streaming.ledger import LedgerEntry

# Counts the records contributing to a total, so a key can be dropped when its count reaches zero.
RECORD_COUNT_COLUMN = "records"


def updated_totals(
    entry: LedgerEntry,
    target: CuratedTable,
    measures: Sequence[str],
    record_key: Sequence[str] = RECORD_KEY,
    deduplicate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the measures and :data:`RECORD_COUNT_COLUMN` per ``target`` key for a batch's days.

    Normally only incoming records are processed: each record's previous contribution is subtracted
    from the stored totals and its latest revision is added. That update is not idempotent, so a
    micro-batch retried after a failure recomputes its days from the ledger instead.

    ``deduplicate`` can supply a cheaper way to select the latest revision per ``record_key``.
    """

    def get_contributions(*revision_dfs: DataFrame) -> DataFrame:
        df = union_by_name(revision_dfs)
        latest_df = (
            deduplicate(df)
            if deduplicate
            else get_latest_rows(df, record_key, "revision")
        )
        return latest_df.withColumn(RECORD_COUNT_COLUMN, F.lit(1))

    sum_columns = [*measures, RECORD_COUNT_COLUMN]
    if entry.follows_on:
        previous_df = get_contributions(entry.earlier_with_same(record_key))
        input_dfs = [
            # Skip stored totals for days new to the ledger; they are left over from an older stream.
            target.read_partitions(map(str, entry.known_days)),
            previous_df.withColumns({name: -F.col(name) for name in sum_columns}),
            get_contributions(previous_df, entry.arrived),
        ]
    else:
        input_dfs = [get_contributions(entry.earlier, entry.arrived)]
    grouped = repartition_by_keys(union_by_name(input_dfs), target.table.keys).groupBy(
        *target.table.keys
    )
    return grouped.agg(*sum_measures(*sum_columns)).where(
        F.col(RECORD_COUNT_COLUMN) > 0
    )
