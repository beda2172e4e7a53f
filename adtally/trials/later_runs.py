"""Trial runs of jobs that update already populated tables."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtally.config.reader import parse_tables, read_packaged_config
from adtally.functions.measures import subtract_money, sum_money
from adtally.jobs.closing import FiscalMonth, close_month
from adtally.jobs.load import Loader, run_load
from adtally.operators.frames import literal_frame, union_by_name
from adtally.operators.joins import full_outer_join_as_structs
from adtally.plans.window import DateParameter, LoadWindow, distinct_days
from adtally.runtime.scratch import materialize, new_scratch_path
from adtally.sinks.curated import CuratedTable
from adtally.sinks.partitions import rebalance_for_write
from adtally.sinks.staging import read_staged
from adtally.sources.tables import (
    ENGAGEMENT,
    GOLD_DISCREPANCY,
    GOLD_HISTORY,
    GOLD_LINE,
    GOLD_META,
    SPEND_LEDGER,
)
from adtally.sources.warehouse import CATALOG, Warehouse, LocationsLike
from adtally.trials.sandbox import (
    daily_dataset,
    latest_partition_date,
    create_sandbox,
    deduplicate_loaded_rows,
)


def load_with_lookback(
    spark: SparkSession,
    where: LocationsLike,
    lookback_days: int = 12,
    first_run: datetime = datetime(2024, 6, 23, 12),
    runs: int = 5,
) -> DataFrame:
    """Replay daily line loads with a lookback window and measure the late spend they recover.

    Each run sees only the source rows available as of its run time. The result has one row per
    loaded day. ``recovered_spend`` is the change in that day's spend since its first load, and
    ``missed_spend`` is the remaining difference from rows that arrived after its last load.
    """
    warehouse = create_sandbox(spark, where, [GOLD_LINE])
    dataset = replace(daily_dataset("line"), lookback_days=lookback_days)
    target = CuratedTable.of(warehouse, GOLD_LINE)
    staging_args = warehouse.locations.staging_path(dataset.name), StructType.fromDDL(
        GOLD_LINE.ddl
    )
    run_spend_dfs = [
        literal_frame(
            spark, [], "report_date date, run_no int, spend_then decimal(38,9)"
        )
    ]
    loaded_days: set[date] = set()
    for run_no in range(runs):
        as_of_warehouse = Warehouse(
            spark, warehouse.locations, as_of=first_run + timedelta(days=run_no)
        )
        (result,) = Loader(as_of_warehouse).run([dataset])
        if result.staged_rows:
            staged_days = distinct_days(read_staged(spark, *staging_args))
            loaded_days.update(staged_days)
            grouped_by_day = target.read_partitions(map(str, staged_days)).groupBy(
                "report_date"
            )
            spend_df = grouped_by_day.agg(sum_money("spend").alias("spend_then"))
            run_spend_dfs.append(
                materialize(spend_df, "loaded-days").withColumn("run_no", F.lit(run_no))
            )

    gold_df = target.read().select(
        "report_date", F.col("spend").alias("stored"), "revenue"
    )
    final_spend_df = warehouse.current(ENGAGEMENT).select("report_date", "spend")
    return (
        LoadWindow.of_days(loaded_days)
        .restrict(union_by_name([*run_spend_dfs, gold_df, final_spend_df]))
        .groupBy("report_date")
        .agg(
            F.count("run_no").cast("int").alias("loads"),
            F.min_by("spend_then", "run_no").alias("first_spend"),
            F.count("stored").alias("gold_rows"),
            sum_money("stored").alias("gold_spend"),
            sum_money("revenue").alias("gold_revenue"),
            sum_money("spend").alias("final_spend"),
        )
        .withColumn("recovered_spend", subtract_money("gold_spend", "first_spend"))
        .withColumn("missed_spend", subtract_money("final_spend", "gold_spend"))
    )


def load_catalog_tables(
    spark: SparkSession,
    where: LocationsLike,
    start_date: DateParameter = "2024-04-09",
    end_date: DateParameter = "2024-04-17",
) -> DataFrame:
    """Return a catalog table of line facts after an incremental load and a date range backfill.

    Staging and gold are new namespaces in the session catalog, stored in the shared scratch
    directory. The gold table is a regular catalog table created before the first load.
    """
    input_warehouse = Warehouse(spark, where)
    staging_namespace = _new_namespace(spark, "staging")
    gold_namespace = _new_namespace(spark, "gold")
    table_name = f"{gold_namespace}.line_facts"
    rebalance_for_write(
        input_warehouse.read(GOLD_LINE), "report_date"
    ).write.partitionBy("report_date").saveAsTable(table_name)

    sandbox_locations = create_sandbox(spark, where, empty=[GOLD_LINE]).locations
    paths = {**sandbox_locations.paths, GOLD_LINE.name: CATALOG + table_name}
    locations = replace(
        sandbox_locations,
        staging=CATALOG + staging_namespace,
        gold=CATALOG + gold_namespace,
        paths=paths,
    )
    run_load(spark, read_packaged_config("daily_load"), locations, "line")
    run_load(
        spark,
        read_packaged_config("daily_load"),
        locations,
        "line",
        start_date,
        end_date,
    )
    return spark.table(table_name).select(*GOLD_LINE.columns).distinct()


def load_audiences(
    spark: SparkSession, where: LocationsLike, existing_df: DataFrame
) -> DataFrame:
    """Seed an audience table with ``existing_df``, load new age and gender data, and return it.

    Each dataset resumes from the latest day of its own ``breakdown``, so a lagging dataset does not
    skip any days.
    """
    config = read_packaged_config("shared_audience")
    audience_table = parse_tables(config)["gold_audience"]
    warehouse = create_sandbox(spark, where, empty=[audience_table])
    CuratedTable.of(warehouse, audience_table).replace_partitions(existing_df)
    last_existing_date = latest_partition_date(warehouse, audience_table)
    run_load(spark, config, warehouse.locations)
    return deduplicate_loaded_rows(warehouse.read(audience_table), last_existing_date)


def refresh_campaign_tables(
    spark: SparkSession, where: LocationsLike, start_date: DateParameter = "2024-03-31"
) -> DataFrame:
    """Compare campaign history and discrepancies before and after reloading the line tables.

    Both are refreshed before and after a backfill of line facts and metadata from ``start_date``.
    The result has one row per campaign and ``item``, which is ``history`` or a discrepancy type.
    The counts are the number of lines or discrepancies, respectively.
    """
    warehouse = create_sandbox(
        spark, where, [GOLD_LINE, GOLD_META], [GOLD_HISTORY, GOLD_DISCREPANCY]
    )
    derived_datasets = [
        replace(daily_dataset(name), sources=()) for name in ("history", "discrepancy")
    ]

    def refresh_and_read() -> DataFrame:
        list(Loader(warehouse).run(derived_datasets))
        history_df = warehouse.read(GOLD_HISTORY).withColumnRenamed(
            "line_count", "count"
        )
        discrepancies_df = warehouse.read(GOLD_DISCREPANCY).toDF(
            "campaign_id", "item", "count"
        )
        return union_by_name(
            [history_df.withColumn("item", F.lit("history")), discrepancies_df]
        )

    snapshots = {"before": materialize(refresh_and_read(), "campaigns-before")}
    run_load(
        spark,
        read_packaged_config("daily_load"),
        warehouse.locations,
        "line,meta",
        start_date,
    )
    snapshots["after"] = refresh_and_read()
    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("after").isNull(), "removed")
        .when(F.col("before").eqNullSafe(F.col("after")), "unchanged")
        .otherwise("updated")
    )
    measure_columns = [
        F.col(label)[measure].alias(f"{measure}_{label}")
        for measure in ("count", "spend")
        for label in snapshots
    ]
    joined_df = full_outer_join_as_structs(snapshots, ["campaign_id", "item"])
    return joined_df.select(
        "campaign_id", "item", change_type.alias("change"), *measure_columns
    )


def fiscal_month_close(
    spark: SparkSession,
    where: LocationsLike,
    year: int = 2024,
    first_month: int = 2,
    last_month: int = 4,
) -> DataFrame:
    """Close a range of fiscal months in order and return the newly built spend ledger.

    A ``charge`` records an advertiser's spend in the month being closed. An ``adjustment`` records
    changes to an earlier month caused by late rows, revisions or updated bookings.
    """
    warehouse = create_sandbox(spark, where, empty=[SPEND_LEDGER])
    for month in range(first_month, last_month + 1):
        close_month(
            warehouse, FiscalMonth(year, month), opened=FiscalMonth(year, first_month)
        )
    return warehouse.read(SPEND_LEDGER).drop("month_end", "close_year", "spend_year")


def _new_namespace(spark: SparkSession, layer: str) -> str:
    name = f"trial_{layer}_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE NAMESPACE {name} LOCATION {{folder}}",
        folder=new_scratch_path(spark, layer),
    )
    return name
