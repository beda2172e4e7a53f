"""Spend response curves and cross-channel budget allocation.

Revenue is modeled as a power law of spend. The slope of the log-log regression is the elasticity:
the percentage change in revenue for a 1% increase in spend. Regressions are fitted from running
sums, so each fit is an ordinary aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.datasets.calendar import with_fiscal_columns
from adtally.datasets.facts import MEDIA_SOURCES, partition_media_by_line_day
from adtally.datasets.lines import aggregate_by_setup
from adtally.datasets.social import read_network_feed
from adtally.functions.measures import sum_money, safe_divide, sum_measures
from adtally.operators.frames import union_with_label
from adtally.plans.window import LoadWindow, common_end, latest_dates
from adtally.runtime.scratch import materialize
from adtally.sources.tables import SOCIAL_NETWORK
from adtally.sources.warehouse import Warehouse, LocationsLike

_MONEY_COLUMNS = ("spend", "revenue")

# Shrinkage strength: the advertiser and channel slopes get equal weight when the sum of squared
# deviations of the advertiser's log spend reaches this value.
_PRIOR_VARIATION = 5.0

# Budget allocation assumes positive, diminishing returns.
_ELASTICITY_BOUNDS = (0.05, 0.95)

# Number of evenly spaced budget shifts the grid search tries in each direction.
_SHIFT_STEPS = 50


def spend_response_curve(
    spark: SparkSession, where: LocationsLike, min_days: int = 10
) -> DataFrame:
    """Fit a least-squares regression of log daily revenue on log daily spend for each campaign.

    Only days with positive spend and revenue are used. A campaign needs ``min_days`` such days and
    non-constant spend. ``r_squared`` is null if its revenue is constant.
    """
    campaign_days = _daily_display_totals(Warehouse(spark, where), ["campaign_id"])
    log_cols = F.ln("revenue"), F.ln("spend")
    return (
        campaign_days.where(F.col("campaign_id").isNotNull() & _has_spend_and_revenue())
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("day_count"),
            F.when(_varies("spend"), F.regr_slope(*log_cols)).alias("elasticity"),
            F.regr_intercept(*log_cols).alias("intercept"),
            F.when(_varies("spend") & _varies("revenue"), F.regr_r2(*log_cols)).alias(
                "r_squared"
            ),
        )
        .where((F.col("day_count") >= min_days) & F.col("elasticity").isNotNull())
    )


def cross_channel_budget_allocation(
    spark: SparkSession,
    where: LocationsLike,
    budget_days: int = 28,
    max_shift: float = 0.3,
) -> DataFrame:
    """Propose how each advertiser should split its next budget between display and social.

    Elasticities are estimated within each campaign and fiscal month to control for campaign size
    and seasonality, then shrunk toward the channel estimate. The data is observational rather than
    experimental, so no channel's spend changes by more than the fraction ``max_shift``. The budget
    is the total spend in the last ``budget_days`` covered by the feeds. ``marginal_roas`` is the
    expected revenue from one additional unit of spend.

    ``marginal_roas`` and ``standard_error`` are based on ``estimated_elasticity``, which may be
    negative. The allocation uses ``elasticity``, the estimate clamped to [0.05, 0.95].
    ``is_bounded`` flags clamped estimates and ``at_limit`` flags shifts capped by ``max_shift``.
    Spend of unknown advertisers and channels with no spend in the last ``budget_days`` are excluded.
    """
    warehouse = Warehouse(spark, where)
    latest_by_source = latest_dates(warehouse, [*MEDIA_SOURCES, SOCIAL_NETWORK])
    end = common_end(day for day in latest_by_source.values() if day)
    recent_window = LoadWindow(end - timedelta(days=budget_days + 1), end)
    campaign_days = with_fiscal_columns(
        _daily_campaign_totals(warehouse), warehouse, "fiscal_year", "fiscal_month"
    )
    return optimize_budget_split(
        estimate_channel_elasticities(campaign_days, recent_window), max_shift
    )


def estimate_channel_elasticities(
    campaign_days: DataFrame, recent_window: LoadWindow
) -> DataFrame:
    """Return the elasticity and recent totals for each advertiser and channel with recent spend."""
    log_cols = [
        F.when(_has_spend_and_revenue(), F.ln(name)) for name in ("revenue", "spend")
    ]
    regression_stats = materialize(
        campaign_days.dropna(subset=["advertiser_id", "report_date"])
        .groupBy(
            "advertiser_id", "channel", "campaign_id", "fiscal_year", "fiscal_month"
        )
        .agg(
            F.regr_count(*log_cols).alias("days"),
            F.regr_sxx(*log_cols).alias("variation"),
            F.regr_sxy(*log_cols).alias("covariation"),
            F.regr_syy(*log_cols).alias("spread"),
            F.greatest(F.regr_count(*log_cols) - 1, F.lit(0)).alias("comparisons"),
            *(
                F.sum(F.when(recent_window.holds_row(), F.col(name))).alias(name)
                for name in _MONEY_COLUMNS
            ),
        )
        .groupBy("advertiser_id", "channel")
        .agg(
            *sum_measures("days", "variation", "covariation", "spread", "comparisons"),
            *(sum_money(name).alias(f"recent_{name}") for name in _MONEY_COLUMNS),
        ),
        "response-evidence",
    )
    channel_slope = F.coalesce(
        safe_divide(F.sum("covariation"), F.sum("variation")), F.lit(0.0)
    )
    channel_slopes = regression_stats.groupBy("channel").agg(
        channel_slope.alias("channel_slope")
    )
    slope = (F.col("covariation") + _PRIOR_VARIATION * F.col("channel_slope")) / (
        F.col("variation") + _PRIOR_VARIATION
    )
    residual_ss = (
        F.col("spread")
        - 2 * slope * F.col("covariation")
        + slope**2 * F.col("variation")
    )
    degrees_of_freedom = F.greatest(F.col("comparisons") - 1, F.lit(0))
    residual_variance = safe_divide(
        F.greatest(residual_ss, F.lit(0.0)), degrees_of_freedom
    )
    lower_bound, upper_bound = map(F.lit, _ELASTICITY_BOUNDS)
    active_channels = regression_stats.where(F.col("recent_spend") > 0)
    return active_channels.join(F.broadcast(channel_slopes), "channel").select(
        "advertiser_id",
        "channel",
        F.col("days").alias("observed_days"),
        slope.alias("estimated_elasticity"),
        F.sqrt(residual_variance / (F.col("variation") + _PRIOR_VARIATION)).alias(
            "standard_error"
        ),
        F.least(F.greatest(slope, lower_bound), upper_bound).alias("elasticity"),
        (~slope.between(lower_bound, upper_bound)).alias("is_bounded"),
        "recent_spend",
        "recent_revenue",
    )


def optimize_budget_split(channels: DataFrame, max_shift: float) -> DataFrame:
    """Find the budget shift between each advertiser's two channels that maximizes expected revenue.

    Total spend per advertiser is preserved. Advertisers with one channel are left unchanged.
    """
    first, second = (F.get("channels", index) for index in (0, 1))
    min_spend = F.least(
        first["recent_spend"], F.coalesce(second["recent_spend"], F.lit(0))
    )
    step_size = min_spend.cast("double") * (max_shift / _SHIFT_STEPS)

    def evaluate_shift(steps: Column) -> Column:
        gain = _revenue_change(first, steps * step_size) + _revenue_change(
            second, -steps * step_size
        )
        at_limit = (F.abs(steps) == _SHIFT_STEPS).alias("at_limit")
        return F.struct(
            gain, -F.abs(steps), (steps * step_size).alias("to_first"), at_limit
        )

    best_shift = F.array_max(
        F.transform(
            F.sequence(F.lit(-_SHIFT_STEPS), F.lit(_SHIFT_STEPS)), evaluate_shift
        )
    )
    channel = F.col("each")
    roas = safe_divide(_non_negative_revenue(channel), channel["recent_spend"])
    shift = F.when(F.col("position") == 0, 1).otherwise(-1) * F.col("best.to_first")
    channel_metrics = F.struct(*channels.drop("advertiser_id").columns)
    return (
        channels.groupBy("advertiser_id")
        .agg(F.sort_array(F.collect_list(channel_metrics)).alias("channels"))
        .withColumn("best", best_shift)
        .select(
            "advertiser_id", "best", F.posexplode("channels").alias("position", "each")
        )
        .select(
            "advertiser_id",
            "each.*",
            (channel["estimated_elasticity"] * roas).alias("marginal_roas"),
            (channel["recent_spend"] + shift).alias("proposed_spend"),
            _revenue_change(channel, shift).alias("expected_revenue_change"),
            "best.at_limit",
        )
    )


def _daily_display_totals(warehouse: Warehouse, setup_keys: Sequence[str]) -> DataFrame:
    media = partition_media_by_line_day(warehouse)
    return aggregate_by_setup(
        media, warehouse, setup_keys, ["report_date"], _MONEY_COLUMNS
    )


def _daily_campaign_totals(warehouse: Warehouse) -> DataFrame:
    group_keys = ["advertiser_id", "campaign_id"]
    channels = {
        "display": _daily_display_totals(warehouse, group_keys),
        "social": read_network_feed(warehouse)
        .groupBy(*group_keys, "report_date")
        .agg(*sum_measures(*_MONEY_COLUMNS)),
    }
    return union_with_label("channel", channels)


def _revenue_change(channel: Column, shift: Column) -> Column:
    growth = F.pow(
        1 + safe_divide(shift, channel["recent_spend"]), channel["elasticity"]
    )
    return _non_negative_revenue(channel) * (growth - 1)


def _non_negative_revenue(channel: Column) -> Column:
    """Return recent revenue floored at 0, since refunds can exceed sales."""
    return F.greatest(channel["recent_revenue"].cast("double"), F.lit(0.0))


def _has_spend_and_revenue() -> Column:
    return (F.col("spend") > 0) & (F.col("revenue") > 0)


def _varies(column: str) -> Column:
    return F.min(column) < F.max(column)
