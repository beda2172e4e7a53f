"""Sandbox runs of the staging and validation steps that precede writes to curated tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.config.reader import read_packaged_config
from adtally.datasets.facts import to_fact_rows
from adtally.errors import CoercionError, DuplicateKeyError
from adtally.functions.measures import PRODUCT_MEASURES, sum_measures
from adtally.jobs.load import Loader
from adtally.operators.coercion import Schema, coerce, enforce, first_strict_failure
from adtally.operators.counting import count_distinct_ids
from adtally.operators.frames import literal_frame, union_with_label
from adtally.plans.load_config import parse_datasets
from adtally.plans.window import LoadWindow
from adtally.quality.text_values import converted_versions
from adtally.runtime.concurrency import run_concurrently
from adtally.sinks.curated import CuratedTable
from adtally.sinks.staging import WRITE_MODES, read_staged, stage
from adtally.sources.tables import BOOKINGS, ENGAGEMENT, GOLD_SKU, PRODUCTS
from adtally.sources.warehouse import Warehouse, LocationsLike
from adtally.trials.sandbox import create_sandbox

logger = logging.getLogger(__name__)

OVERLAPPING_WINDOWS = (
    LoadWindow(date(2024, 3, 31), date(2024, 5, 21)),
    LoadWindow(date(2024, 5, 10), date(2024, 7, 1)),
)


def staging_write_modes(
    spark: SparkSession,
    where: LocationsLike,
    windows: Sequence[LoadWindow] = OVERLAPPING_WINDOWS,
) -> DataFrame:
    """Stage successive windows of current engagement rows in each write mode; return daily totals.

    Overwrite keeps only the last window. Append keeps all of them, duplicating overlapping dates.
    """
    warehouse = create_sandbox(spark, where)
    engagement_df = warehouse.current(ENGAGEMENT)

    def stage_windows(mode: str) -> DataFrame:
        path = warehouse.locations.staging_path(f"engagement_{mode}")
        for window in windows:
            stage(window.restrict(engagement_df), path, mode)
        return read_staged(spark, path, engagement_df.schema)

    dfs_by_mode = dict(
        zip(WRITE_MODES, run_concurrently(spark, stage_windows, WRITE_MODES))
    )
    staged_df = union_with_label("write_mode", dfs_by_mode)
    group_keys = ["write_mode", "report_date"]
    return (
        staged_df.groupBy(*group_keys)
        .agg(F.count("*").alias("row_count"), *sum_measures("spend"))
        .join(
            count_distinct_ids(staged_df, group_keys, "record_id", "records"),
            group_keys,
        )
        .select(*group_keys, "row_count", "records", "spend")
    )


def coerce_strict_decimal(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Cast raw unit prices to decimals with scale 18, staging them only if all are valid.

    If validation fails, ``rejected`` flags the invalid rows.
    """
    warehouse = create_sandbox(spark, where)
    prices_df = warehouse.read(PRODUCTS).select(*PRODUCTS.keys, "unit_price")
    staged_df = _stage_if_valid(
        warehouse, "prices", prices_df, {"unit_price": "bignumeric"}
    )
    if staged_df is None:
        return converted_versions(prices_df, "unit_price", "bignumeric", "rejected")
    return staged_df.withColumn("rejected", F.lit(False))


def coerce_declared_schema(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Cast the campaign table to its configured schema and stage it in full if validation passes.

    Returns the key, status and declared columns. If validation fails, nothing is staged and
    ``failed_column`` names the first invalid column in each failing row.
    """
    warehouse = create_sandbox(spark, where)
    schema = read_packaged_config("booking_types")["schema"]
    bookings_df = warehouse.read(BOOKINGS)
    output_columns = [
        name
        for name in bookings_df.columns
        if name in {*BOOKINGS.keys, "status", *schema}
    ]
    staged_df = _stage_if_valid(warehouse, "bookings", bookings_df, schema)
    if staged_df is None:
        failed_column = first_strict_failure(bookings_df, schema).alias("failed_column")
        return coerce(
            bookings_df.select(*output_columns, failed_column), schema
        ).distinct()
    return staged_df.select(
        *output_columns, F.lit(None).cast("string").alias("failed_column")
    )


def load_stops_on_bad_value(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Stage the packaged typed extracts until a strict cast fails; return each one's outcome."""
    datasets = parse_datasets(read_packaged_config("typed_extracts"))
    outcomes = []
    try:
        for result in Loader(create_sandbox(spark, where)).run(datasets):
            outcomes.append(("loaded", None, None, result.staged_rows))
    except CoercionError as exc:
        logger.warning("%s ended the run: %s", datasets[len(outcomes)].name, exc)
        outcomes.append(("failed", exc.column, exc.tag, 0))
    outcomes += [("not_run", None, None, 0)] * (len(datasets) - len(outcomes))
    return literal_frame(
        spark,
        [
            (dataset.name, order, *outcome)
            for order, (dataset, outcome) in enumerate(zip(datasets, outcomes), start=1)
        ],
        "dataset string, run_order int, outcome string, failed_column string, failed_tag string, "
        "staged_rows bigint",
    )


def upsert_duplicate_key_guard(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Try to upsert new raw product rows into the SKU table and return any duplicate keys.

    ``cause`` indicates whether a key repeats due to multiple records, revisions or duplicate rows.
    An empty result means the batch was valid and has been upserted.
    """
    warehouse = create_sandbox(spark, where, [GOLD_SKU])
    target = CuratedTable.of(warehouse, GOLD_SKU)
    batch_df = LoadWindow(target.loaded_through(), date.max).restrict(
        warehouse.typed(PRODUCTS)
    )
    try:
        target.upsert(
            to_fact_rows(batch_df.fillna(0, PRODUCT_MEASURES), warehouse, GOLD_SKU)
        )
    except DuplicateKeyError as exc:
        logger.warning("%s", exc)

    cause = (
        F.when(F.col("records") > 1, "several_records")
        .when(F.col("versions") > 1, "revisions")
        .otherwise("copies")
    )
    return (
        batch_df.groupBy(*GOLD_SKU.keys, *PRODUCTS.keys)
        .count()
        .groupBy(*GOLD_SKU.keys)
        .agg(
            F.sum("count").alias("staged_rows"),
            F.count_distinct("record_id").alias("records"),
            F.count("*").alias("versions"),
        )
        .where(F.col("staged_rows") > 1)
        .withColumn("cause", cause)
    )


def _stage_if_valid(
    warehouse: Warehouse, name: str, df: DataFrame, schema: Schema
) -> DataFrame | None:
    """Cast, deduplicate and stage the rows. Return None without writing if a strict cast fails."""
    try:
        typed_df = enforce(df, schema)
    except CoercionError as exc:
        logger.warning("%s not staged: %s", name, exc)
        return None
    return stage(
        typed_df.distinct(), warehouse.locations.staging_path(name), "overwrite"
    )
