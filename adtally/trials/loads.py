"""Trial runs of the daily load and of the second channel's summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.config.reader import (
    Config,
    parse_tables,
    read_packaged_config,
    read_config,
)
from adtally.errors import ConfigError
from adtally.jobs.load import Loader, run_load
from adtally.jobs.social import run_social_summary
from adtally.operators.frames import literal_frame, union_with_label
from adtally.plans.load_config import parse_datasets
from adtally.plans.window import ALL_DAYS, DERIVE, DateParameter, parse_date_parameter
from adtally.quality.reconciliation import check_daily_amounts
from adtally.runtime.concurrency import run_concurrently
from adtally.sources.tables import (
    DATED_TABLES,
    FACT_TABLES,
    GOLD_DISCREPANCY,
    GOLD_GENDER,
    GOLD_HISTORY,
    SOCIAL_SUMMARY,
    Table,
)
from adtally.sources.warehouse import Warehouse, LocationsLike
from adtally.trials.sandbox import (
    daily_dataset,
    latest_partition_date,
    create_sandbox,
    deduplicate_loaded_rows,
)


def daily_load_job(
    spark: SparkSession,
    where: LocationsLike,
    datasets: str = "meta,sku , line,,discrepancy,history,age,gender,video,LINE",
) -> DataFrame:
    """Run the daily load with derived dates; account for each selected dataset.

    The default request is as untidy as one typed into a scheduler; the configured order wins.
    ``gold_rows`` counts the distinct rows of the dataset's stored table afterwards.
    """
    warehouse = create_sandbox(
        spark, where, DATED_TABLES.values(), [GOLD_HISTORY, GOLD_DISCREPANCY]
    )
    watermarks = {
        table: latest_partition_date(warehouse, table)
        for table in DATED_TABLES.values()
    }
    results = run_load(
        spark, read_packaged_config("daily_load"), warehouse.locations, datasets
    )
    runs_df = literal_frame(
        spark,
        [
            (
                run.dataset.name,
                order,
                run.window.start,
                run.window.end,
                run.ran,
                run.staged_rows,
            )
            for order, run in enumerate(results, start=1)
        ],
        "dataset string, run_order int, start_date date, end_date date, ran boolean, "
        "staged_rows bigint",
    )
    if not results:
        return runs_df.withColumn("gold_rows", F.lit(0).cast("bigint"))
    key_dfs = run_concurrently(
        spark, lambda run: _read_row_keys(warehouse, run.dataset.target), results
    )
    deduplicated_dfs = {
        run.dataset.name: deduplicate_loaded_rows(
            keys_df, watermarks.get(run.dataset.target)
        )
        for run, keys_df in zip(results, key_dfs)
    }
    counts_df = union_with_label("dataset", deduplicated_dfs).groupBy("dataset").count()
    return runs_df.join(
        counts_df.toDF("dataset", "gold_rows"), "dataset", "left"
    ).fillna(0, "gold_rows")


def load_line_facts(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Incrementally load delivery and conversions and return the curated line table."""
    return _load_and_read(spark, where, "line")


def load_age_facts(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Incrementally load metrics by line and age band and return the curated age table."""
    return _load_and_read(spark, where, "age")


def load_gender_facts(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Load all dates after the curated gender table's own watermark and return the table."""
    return _load_and_read(spark, where, "gender")


def load_sku_facts(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Incrementally load units and sales by line and product and return the curated SKU table."""
    return _load_and_read(spark, where, "sku")


def load_line_meta(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Refresh metadata for all lines reported on new dates and return the curated table."""
    return _load_and_read(spark, where, "meta")


def backfill_explicit_window(
    spark: SparkSession,
    where: LocationsLike,
    start_date: DateParameter = "2024-04-06",
    end_date: DateParameter = "2024-04-19",
) -> DataFrame:
    """Backfill the curated age table between two dates (both exclusive) and return it.

    Late-arriving and revised metrics replace existing values. Rows missing from the sources
    are retained.
    """
    return _load_and_read(
        spark,
        where,
        "age",
        parse_date_parameter(start_date),
        parse_date_parameter(end_date),
    )


def first_load_empty_target(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Run an initial load of the gender table through the latest date both sources have reached."""
    warehouse = create_sandbox(spark, where, empty=[GOLD_GENDER])
    run_load(spark, read_packaged_config("daily_load"), warehouse.locations, "gender")
    return warehouse.read(GOLD_GENDER)


def load_campaign_history(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Build a new history table from the existing curated line facts and metadata."""
    return _load_from_gold(spark, where, "history")


def load_campaign_discrepancy(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Build a new discrepancy table from the existing curated tables."""
    return _load_from_gold(spark, where, "discrepancy")


def load_then_verify(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Load the four fact tables, then reconcile them against the sources by date."""
    warehouse = create_sandbox(spark, where, FACT_TABLES.values())
    run_load(
        spark,
        read_packaged_config("daily_load"),
        warehouse.locations,
        list(FACT_TABLES),
    )
    return check_daily_amounts(spark, warehouse.locations)


def configured_sql_dataset(
    spark: SparkSession, where: LocationsLike, config: Config | None = None
) -> DataFrame:
    """Load the configured datasets from their SQL templates and return the last target table.

    Defaults to the packaged example config, which loads daily metrics per campaign.
    """
    config = read_config(config or read_packaged_config("campaign_daily"))
    targets = [dataset.target for dataset in parse_datasets(config) if dataset.target]
    if not targets:
        raise ConfigError("no configured dataset has a target")
    warehouse = create_sandbox(
        spark, where, set(targets), declared=parse_tables(config)
    )
    run_load(spark, config, warehouse.locations)
    return warehouse.read(targets[-1])


def configured_sql_upsert(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Refresh and return line metadata using a configured upsert that never clears an attribute.

    If a value in a line's latest booking is missing or unparseable, the existing value is retained.
    """
    return configured_sql_dataset(
        spark, where, read_packaged_config("lasting_descriptions")
    ).distinct()


def social_fiscal_summary(spark: SparkSession, where: LocationsLike) -> DataFrame:
    """Rebuild, write and return the social channel's fiscal-week summary from its two feeds."""
    warehouse = create_sandbox(spark, where, empty=[SOCIAL_SUMMARY])
    return run_social_summary(
        spark, read_packaged_config("social_summary"), warehouse.locations
    )


def _read_row_keys(warehouse: Warehouse, table: Table) -> DataFrame:
    """Read only the key and date columns. Rows that match on these are duplicates."""
    key_columns = [
        name for name in table.columns if name in {*table.keys, table.dated_by}
    ]
    return warehouse.read(table).select(key_columns)


def _load_and_read(
    spark: SparkSession,
    where: LocationsLike,
    dataset_name: str,
    start: DateParameter = DERIVE,
    end: DateParameter = DERIVE,
) -> DataFrame:
    """Load a dataset and return its distinct rows, as earlier runs may have left duplicates."""
    target = DATED_TABLES[dataset_name]
    warehouse = create_sandbox(spark, where, [target])
    watermark = latest_partition_date(warehouse, target)
    run_load(
        spark,
        read_packaged_config("daily_load"),
        warehouse.locations,
        dataset_name,
        start,
        end,
    )
    return deduplicate_loaded_rows(warehouse.read(target), watermark)


def _load_from_gold(
    spark: SparkSession, where: LocationsLike, dataset_name: str
) -> DataFrame:
    """Load a dataset derived only from gold tables, without checking source readiness."""
    dataset = daily_dataset(dataset_name)
    warehouse = create_sandbox(spark, where, empty=[dataset.target])
    Loader(warehouse).load(dataset, ALL_DAYS)
    return warehouse.read(dataset.target)
