"""Daily campaign spend forecasting."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.datasets.facts import LINE_DAY_KEYS
from adtally.datasets.lines import line_setups, with_line_setup
from adtally.functions.measures import sum_money, safe_divide, total, sum_measures
from adtally.operators.frames import union_by_name
from adtally.operators.grouping import repartition_by_keys
from adtally.operators.joins import lookup
from adtally.plans.period import Period
from adtally.runtime.scratch import materialize
from adtally.sources.tables import ENGAGEMENT
from adtally.sources.warehouse import Warehouse, LocationsLike

# A campaign is active if it has reported data within this many days.
_ACTIVE_WINDOW_DAYS = 7

# A line with no data for this many days is considered inactive.
_INACTIVITY_DAYS = 3

# A line's spend level weights days with this half-life and caps them at this multiple of its median.
_HALF_LIFE_DAYS = 21
_SPIKE_FACTOR = 2.0


def campaign_spend_forecast(
    spark: SparkSession,
    where: LocationsLike,
    today: date = date(2024, 6, 16),
    days_ahead: int = 7,
) -> DataFrame:
    """Forecast each active campaign's daily spend after ``today``, alongside its actual spend.

    The forecast is aggregated from lines. On each day of its booked flight, a line contributes its
    spend level times the network-wide weekday seasonality. An upcoming line is assumed to pace its
    budget evenly, capped at the highest line level in its campaign because budgets can be
    placeholders. Rows dated after ``today`` are used only for ``actual_spend``.
    """
    warehouse = Warehouse(spark, where)
    horizon = Period(today + timedelta(days=1), today + timedelta(days=days_ahead))
    current = repartition_by_keys(warehouse.current(ENGAGEMENT), LINE_DAY_KEYS)
    reported = current.where(F.col("report_date") <= F.lit(horizon.last))
    daily = materialize(
        reported.groupBy(*LINE_DAY_KEYS).agg(*sum_measures("spend")), "line-spend"
    )
    history = daily.where(F.col("report_date") <= F.lit(today)).select(
        "line_id",
        F.datediff(F.lit(today), "report_date").alias("days_ago"),
        F.weekday("report_date").alias("weekday"),
        F.greatest(F.col("spend").cast("double"), F.lit(0.0)).alias("spend"),
    )

    seasonality = F.lit(_compute_weekday_seasonality(history))
    levels = _compute_spend_levels(
        history.withColumn("spend", safe_divide("spend", seasonality[F.col("weekday")]))
    )
    lines = _project_spend_levels(levels, warehouse, today)

    day = F.col("report_date")
    in_flight = day.between(F.coalesce("starts", day), F.coalesce("flight_end", day))
    forecast = F.when(
        in_flight, F.col("level") * seasonality[F.weekday(day)]
    ).otherwise(0.0)
    line_days = lines.withColumn(
        "report_date", F.explode(F.sequence(*map(F.lit, horizon)))
    )
    forecasts = line_days.select(
        "campaign_id", "report_date", forecast.alias("forecast")
    )
    actuals = with_line_setup(horizon.restrict(daily), warehouse, "campaign_id")
    return (
        union_by_name([forecasts, actuals])
        .groupBy("campaign_id", "report_date")
        .agg(
            sum_money("spend").alias("actual_spend"),
            F.sum("forecast").alias("forecast_spend"),
        )
        .where(F.col("forecast_spend").isNotNull())
    )


def _compute_weekday_seasonality(history: DataFrame) -> list[float]:
    """Return average spend relative to the line mean for Monday to Sunday, defaulting to 1."""
    line_mean = F.avg("spend").over(Window.partitionBy("line_id"))
    ratios = history.select(
        "weekday", safe_divide("spend", line_mean).alias("relative")
    ).dropna()
    factors = dict(ratios.groupBy("weekday").avg("relative").collect())
    return [factors.get(weekday, 1.0) for weekday in range(7)]


def _compute_spend_levels(deseasonalized_df: DataFrame) -> DataFrame:
    """Compute each line's recency-weighted mean spend (spikes capped) and days since last seen."""
    median_spend = F.median(F.nullif("spend", F.lit(0.0))).over(
        Window.partitionBy("line_id")
    )
    weight = F.when(
        F.col("spend").isNotNull(), F.pow(0.5, F.col("days_ago") / _HALF_LIFE_DAYS)
    )
    capped_spend = F.least("spend", _SPIKE_FACTOR * F.col("typical"))
    return (
        deseasonalized_df.withColumn("typical", median_spend)
        .groupBy("line_id")
        .agg(
            safe_divide(total(weight * capped_spend), F.sum(weight)).alias("level"),
            F.min("days_ago").alias("silent_days"),
        )
    )


def _project_spend_levels(
    levels: DataFrame, warehouse: Warehouse, today: date
) -> DataFrame:
    """Return the lines of active campaigns with their daily spend ``level`` and its date range."""
    setups = line_setups(
        warehouse, "campaign_id", "budget", "flight_start", "flight_end"
    )
    campaign_lines = setups.dropna(subset="campaign_id")
    lines = materialize(campaign_lines.join(levels, "line_id", "left"), "lines")
    active_campaigns = (
        lines.where(F.col("silent_days") < _ACTIVE_WINDOW_DAYS)
        .groupBy("campaign_id")
        .agg(F.max("level").alias("busiest"))
    )
    is_delivering = F.col("silent_days") < _INACTIVITY_DAYS
    is_upcoming = F.col("flight_start") > F.lit(today)
    daily_budget = safe_divide("budget", F.datediff("flight_end", "flight_start") + 1)
    level = F.when(is_delivering, F.col("level")).when(
        is_upcoming & (daily_budget > 0), F.least(daily_budget, "busiest")
    )
    return lookup(lines, active_campaigns, ["campaign_id"], "inner").select(
        "campaign_id",
        F.coalesce(level, F.lit(0.0)).alias("level"),
        F.when(is_delivering, None).otherwise(F.col("flight_start")).alias("starts"),
        "flight_end",
    )
