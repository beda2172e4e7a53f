"""Budget threshold alerts per line, updated when spend is revised."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.datasets.facts import LINE_DAY_KEYS
from adtally.datasets.lines import line_setups, with_line_setup
from adtally.functions.dates import date_literal
from adtally.functions.measures import MONEY_TYPE, subtract_money, sum_money
from adtally.operators.frames import union_by_name
from adtally.operators.revisions import RECORD_KEY
from adtally.runtime.scratch import temporary_table
from adtally.sinks.curated import CuratedTable
from adtally.sources.tables import ENGAGEMENT, Table
from adtally.sources.warehouse import Warehouse
from adtally.streaming.ledger import LedgerEntry, record_batch
from adtally.streaming.progress import StreamSettings
from adtally.streaming.totals import RECORD_COUNT_COLUMN, updated_totals

THRESHOLD_PERCENTAGES = [50, 90, 100]

# Precision is low enough that multiplying by a percentage does not reduce the scale.
_FACTOR = "decimal(34,9)"
_PERCENTAGE = "decimal(3,0)"

# A threshold that is not currently reached still has a row, with a null ``reached_on``.
# ``line_spend`` is the line's total over all days.
BUDGET_ALERTS = Table(
    "budget_alerts",
    {
        "line_id": "bigint",
        "threshold_pct": "int",
        "reached_on": "date",
        "spend_to_date": MONEY_TYPE,
        "budget": MONEY_TYPE,
        "line_spend": MONEY_TYPE,
    },
    keys=("line_id", "threshold_pct"),
    curated=True,
)

_DAILY_SPEND = Table(
    "daily_spend",
    {
        "line_id": "bigint",
        "report_date": "date",
        "spend": MONEY_TYPE,
        RECORD_COUNT_COLUMN: "bigint",
    },
    keys=LINE_DAY_KEYS,
    curated=True,
)


def start_budget_alerts(
    warehouse: Warehouse, settings: StreamSettings
) -> StreamingQuery:
    """Maintain ``budget_alerts``: the first day on which each line's spend reached each threshold.

    Each micro-batch updates daily spend for the affected days. It then re-evaluates every line
    referenced by any revision of its records, so moving a record to another line also clears any
    alert that depended on it.

    Nothing changes before the earliest affected day, so daily spend is read from that day onward
    and prior spend is derived from each line's stored total. The full history is read only for the
    first micro-batch, on a retry, or when an affected line's budget has changed.
    """
    engagement_stream = settings.read(warehouse, ENGAGEMENT)
    input_stream = engagement_stream.select(*RECORD_KEY, "revision", "line_id", "spend")
    spend_table = CuratedTable(
        warehouse.spark, settings.folder(BUDGET_ALERTS, "daily"), _DAILY_SPEND
    )
    alerts_table = CuratedTable.of(warehouse, BUDGET_ALERTS)

    def read_spend_since(start_date: date) -> DataFrame:
        spend_df = spend_table.read_partitions(
            str(day) for day in spend_table.stored_days() if day >= start_date
        )
        return spend_df.drop(RECORD_COUNT_COLUMN)

    def compute_alerts(spend_df: DataFrame, lines_df: DataFrame) -> DataFrame:
        return _evaluate_thresholds(
            union_by_name([spend_df.join(lines_df, "line_id", "semi"), lines_df])
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        entry = record_batch(
            batch_df, batch_id, settings.folder(BUDGET_ALERTS, "ledger")
        )
        totals_df = updated_totals(entry, spend_table, ["spend"])
        if not entry.follows_on:
            spend_table.replace_partitions(totals_df)
            lines_df = with_line_setup(
                spend_table.read().select("line_id").distinct(), warehouse, "budget"
            )
            with temporary_table(
                compute_alerts(read_spend_since(date.min), lines_df), "alerts"
            ) as alerts_df:
                alerts_table.replace_all(alerts_df)
        elif entry.days:
            start_date = min(entry.days)
            state_df = _alert_state_before(
                start_date,
                entry,
                read_spend_since(start_date),
                alerts_table.read(),
                warehouse,
            )
            with temporary_table(state_df, "standing") as lines_df:
                spend_table.replace_partitions(totals_df)
                if not lines_df.where("has_new_budget").isEmpty():
                    start_date, lines_df = date.min, lines_df.select(
                        "line_id", "budget"
                    )
                with temporary_table(
                    compute_alerts(read_spend_since(start_date), lines_df), "alerts"
                ) as alerts_df:
                    alerts_table.upsert(alerts_df)

    return settings.start(input_stream, BUDGET_ALERTS, process_batch)


def read_active_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the alerts whose thresholds are currently reached."""
    return warehouse.read(BUDGET_ALERTS).dropna(subset="reached_on").drop("line_spend")


def _alert_state_before(
    start_date: date,
    entry: LedgerEntry,
    recent_spend_df: DataFrame,
    alerts_df: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Return each affected line's budget, plus its spend and alerts before ``start_date``."""
    revisions_df = union_by_name([entry.arrived, entry.earlier_with_same(RECORD_KEY)])
    affected_lines_df = revisions_df.select("line_id").distinct()
    existing_df = union_by_name([alerts_df, recent_spend_df]).join(
        affected_lines_df, "line_id", "semi"
    )
    alert = F.struct("threshold_pct", F.struct("reached_on", "spend_to_date"))
    is_prior_alert = F.col("reached_on") < date_literal(start_date)
    total_spend = F.coalesce(F.max("line_spend"), F.lit(0))
    lines_df = (
        union_by_name([existing_df, affected_lines_df])
        .groupBy("line_id")
        .agg(
            subtract_money(total_spend, sum_money("spend")).alias("spend"),
            F.collect_list(F.when(is_prior_alert, alert)).alias("raised"),
            F.max("budget").alias("judged_by"),
            (F.count("threshold_pct") > 0).alias("was_judged"),
        )
    )
    has_new_budget = F.col("was_judged") & ~F.col("budget").eqNullSafe(
        F.col("judged_by")
    )
    # The semi join is pushed below the shuffle that selects each line's latest booking.
    budgets_df = line_setups(warehouse, "budget").join(
        affected_lines_df, "line_id", "semi"
    )
    return lines_df.join(budgets_df, "line_id", "left").withColumns(
        {"raised": F.map_from_entries("raised"), "has_new_budget": has_new_budget}
    )


def _evaluate_thresholds(df: DataFrame) -> DataFrame:
    """Return one row per line and threshold, even if the line no longer has any spend.

    ``df`` contains each line's daily spend plus one row with a null date holding its ``budget``.
    If the daily history is partial, that row also holds the prior ``spend`` and ``raised`` alerts.
    """
    cumulative_window = Window.partitionBy("line_id").orderBy(
        F.asc_nulls_first("report_date")
    )
    scaled_spend = F.col("spend_to_date").cast(_FACTOR) * F.lit(100).cast(_PERCENTAGE)
    scaled_threshold = F.col("budget").cast(_FACTOR) * F.col("threshold_pct").cast(
        _PERCENTAGE
    )
    is_reached = (
        F.col("report_date").isNotNull()
        & (F.col("budget") > 0)
        & (scaled_spend >= scaled_threshold)
    )
    alert = F.when(
        is_reached, F.struct(F.col("report_date").alias("reached_on"), "spend_to_date")
    )
    if "raised" in df.columns:
        alert = F.coalesce(F.try_element_at("raised", "threshold_pct"), alert)
    return (
        df.withColumn("spend_to_date", F.sum("spend").over(cumulative_window))
        .withColumn("budget", F.first("budget").over(cumulative_window))
        .withColumn("threshold_pct", F.explode(F.lit(THRESHOLD_PERCENTAGES)))
        .groupBy("line_id", "threshold_pct", "budget")
        .agg(
            F.min(alert["reached_on"]).alias("reached_on"),
            F.min_by(alert["spend_to_date"], alert["reached_on"]).alias(
                "spend_to_date"
            ),
            sum_money("spend").alias("line_spend"),
        )
    )
