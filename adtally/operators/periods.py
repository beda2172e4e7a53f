"""Build validity periods (SCD Type 2) from a version history."""

from __future__ import annotations

from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.runtime.scratch import materialize

# Number of time slices, each containing roughly the same number of versions.
_TIME_SLICES = 512


def build_validity_periods(
    versions: DataFrame, key: str, saved_at_col: str, num_slices: int = _TIME_SLICES
) -> DataFrame:
    """Collapse each run of a key's consecutive versions with equal attributes into one period.

    Attributes are all columns except ``key`` and ``saved_at_col``. The result has the key, a
    1-based ``version_no``, the attributes, ``valid_from``, ``valid_to`` (null for the last period)
    and the version count ``saves``. Comparisons are null-safe, and duplicates are counted once.

    No task sorts all versions of a key, even if they arrived in one burst. Runs are detected within
    each time slice. One summary row per key and slice then determines which runs continue into the
    next slice and how many periods and versions precede it. Slicing does not affect the result.
    """
    tracked_cols = versions.drop(key, saved_at_col).columns
    history = versions.select(
        key, F.col(saved_at_col).alias("at"), F.struct(*tracked_cols).alias("values")
    )
    runs = materialize(
        _runs_within_slices(_with_time_slice(history, num_slices).distinct(), key),
        "runs",
    )
    saves_before = F.col("saves_before") + F.col("position")
    next_run_start = _period_start(F.col("next_run.at"), F.col("next_run.position"))
    period_end = F.coalesce(next_run_start, "next_period")
    return (
        runs.join(_compute_slice_context(runs, key), [key, "slice"])
        .where((F.col("run_no") > 1) | ~F.col("carries_on"))
        .select(
            key,
            (
                F.col("periods_before")
                + F.col("run_no")
                - F.col("carries_on").cast("int")
            )
            .cast("int")
            .alias("version_no"),
            "values.*",
            F.col("at").alias("valid_from"),
            period_end["at"].alias("valid_to"),
            (F.coalesce(period_end["saves_before"], "all_saves") - saves_before).alias(
                "saves"
            ),
        )
    )


def _with_time_slice(history: DataFrame, num_slices: int) -> DataFrame:
    """Add a ``slice`` index by bucketing on approximate quantiles of all version timestamps."""
    since_epoch = F.col("at") - F.lit("1970-01-01").cast("timestamp_ntz")
    seconds_df = history.withColumn(
        "seconds", since_epoch.cast("decimal(20,6)").cast("double")
    )
    quantiles = seconds_df.approxQuantile(
        "seconds", [n / num_slices for n in range(num_slices)], 0.25 / num_slices
    )
    bucketizer = Bucketizer(
        splits=[-inf, *sorted(set(quantiles) or {0.0}), inf],
        inputCol="seconds",
        outputCol="slice",
    )
    return bucketizer.transform(seconds_df).select(
        *history.columns, F.col("slice").cast("int")
    )


def _runs_within_slices(history: DataFrame, key: str) -> DataFrame:
    """Return the first version of each run, with its ``position`` within its key and slice."""
    slice_window = Window.partitionBy(key, "slice")
    ordered_window = slice_window.orderBy("at")
    return (
        history.withColumns(
            {
                "position": F.row_number().over(ordered_window) - 1,
                "slice_saves": F.count("*").over(slice_window),
                "starts_run": ~F.col("values").eqNullSafe(
                    F.lag("values").over(ordered_window)
                ),
            }
        )
        .where("starts_run")
        .withColumns(
            {
                "run_no": F.row_number().over(ordered_window),
                "next_run": F.lead(F.struct("at", "position")).over(ordered_window),
            }
        )
    )


def _compute_slice_context(runs: DataFrame, key: str) -> DataFrame:
    """Per key and slice, compute offsets from earlier slices and the next period start after it."""
    summaries = runs.groupBy(key, "slice").agg(
        F.max("slice_saves").alias("saves"),
        F.count("*").alias("runs"),
        F.min_by(F.struct("at", "values", "next_run"), "at").alias("first"),
        F.max_by("values", "at").alias("last_values"),
    )
    key_window = Window.partitionBy(key)
    preceding_window = key_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = key_window.orderBy(F.desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_preceding(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(preceding_window), F.lit(0))

    previous_values = F.lag("last_values").over(key_window.orderBy("slice"))
    first_period = F.when(
        F.col("carries_on"),
        _period_start(F.col("first.next_run.at"), F.col("first.next_run.position")),
    ).otherwise(_period_start(F.col("first.at"), F.lit(0)))
    return (
        summaries.withColumn(
            "carries_on", F.col("first.values").eqNullSafe(previous_values)
        )
        .withColumn("saves_before", sum_preceding(F.col("saves")))
        .select(
            key,
            "slice",
            "carries_on",
            "saves_before",
            sum_preceding(F.col("runs") - F.col("carries_on").cast("int")).alias(
                "periods_before"
            ),
            F.sum("saves").over(key_window).alias("all_saves"),
            F.min(first_period).over(following_window).alias("next_period"),
        )
    )


def _period_start(start_time: Column, position: Column) -> Column:
    """Return a struct of ``start_time`` and the key's prior version count, or null if no start."""
    saves_before = F.col("saves_before") + position
    return F.when(
        start_time.isNotNull(),
        F.struct(start_time.alias("at"), saves_before.alias("saves_before")),
    )
