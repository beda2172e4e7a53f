"""Rolling metrics and spend anomaly detection per line.

The windows run over daily aggregates, so high-volume lines do not cause partition skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from adtally.datasets.facts import LINE_DAY_KEYS, partition_media_by_line_day
from adtally.functions.measures import (
    MONEY_TYPE,
    subtract_money,
    safe_divide,
    total,
    sum_measures,
)
from adtally.operators.grouping import repartition_by_keys
from adtally.sources.tables import ENGAGEMENT
from adtally.sources.warehouse import Warehouse, LocationsLike

PERIOD_DAYS = 12

# Enough precision and scale to hold any daily spend total and halve or multiply it exactly.
_DAILY_SPEND = "decimal(28,6)"


def rolling_line_metrics(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Compute rolling 12-day spend and revenue, and the prior period's spend, per line and day.

    Periods use calendar days, so days without rows count as 0. Each period sum is the difference of
    two running totals, because a sliding window would re-aggregate its frame for every row.
    """
    media = partition_media_by_line_day(Warehouse(spark, where))
    daily = media.groupBy(*LINE_DAY_KEYS).agg(*sum_measures("spend", "revenue"))

    def sum_to_date(measure: str, periods_ago: int) -> Column:
        window = _line_range_window(
            Window.unboundedPreceding, -periods_ago * PERIOD_DAYS
        )
        return F.coalesce(F.sum(measure).over(window), F.lit(0))

    def sum_over_period(measure: str, periods_ago: int) -> Column:
        return subtract_money(
            sum_to_date(measure, periods_ago), sum_to_date(measure, periods_ago + 1)
        )

    return daily.select(
        *LINE_DAY_KEYS,
        sum_over_period("spend", 0).alias("spend_12d"),
        sum_over_period("revenue", 0).alias("revenue_12d"),
        sum_over_period("spend", 1).alias("prior_spend_12d"),
        sum_to_date("spend", 0).alias("spend_to_date"),
    ).withColumn("roas_12d", safe_divide("revenue_12d", "spend_12d"))


def spend_anomalies(
    spark: SparkSession,
    where: LocationsLike,
    factor: int = 3,
    min_history_days: int = 6,
) -> DataFrame:
    """Flag days on which a line's spend is over ``factor`` times above or below its rolling median.

    The median is exact and covers the preceding 12 days, ignoring days without rows.
    """
    daily = (
        repartition_by_keys(Warehouse(spark, where).current(ENGAGEMENT), LINE_DAY_KEYS)
        .groupBy(*LINE_DAY_KEYS)
        .agg(total("spend").cast(_DAILY_SPEND).alias("spend"))
    )
    history = F.col("history")
    history_days = F.size("history")
    lower_middle, upper_middle = (
        F.get(history, F.shiftright(n, 1)) for n in (history_days - 1, history_days)
    )
    spend = F.col("spend")
    twice_median = F.col("twice_median")
    anomaly_kind = F.when(2 * spend > factor * twice_median, "spike").when(
        2 * factor * spend < twice_median, "drop"
    )
    recent_spend = F.collect_list("spend").over(_line_range_window(-PERIOD_DAYS, -1))
    return (
        daily.withColumn("recent", recent_spend)
        # Wrap the sort in a generator so it is evaluated once, not per reference in the filter.
        .withColumn("history", F.explode(F.array(F.sort_array("recent"))))
        .withColumns(
            {"history_days": history_days, "twice_median": lower_middle + upper_middle}
        )
        .where(
            (F.col("history_days") >= min_history_days)
            & (twice_median > 0)
            & anomaly_kind.isNotNull()
        )
        .select(
            *LINE_DAY_KEYS,
            spend.cast(MONEY_TYPE),
            (twice_median / 2).cast(MONEY_TYPE).alias("median_spend"),
            "history_days",
            anomaly_kind.alias("kind"),
        )
    )


def _line_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-line window between two inclusive calendar-day offsets from the current row."""
    window = Window.partitionBy("line_id").orderBy(F.unix_date("report_date"))
    return window.rangeBetween(start_offset, end_offset)
