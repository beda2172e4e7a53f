"""Registry of all queries by name.

A query takes ``(spark, where)``, has defaults for any further parameters and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from adtally.models import audiences, categories, click_rate, forecast, response
from adtally.quality import (
    completeness,
    deliveries,
    previews,
    reconciliation,
    text_values,
)
from adtally.reports import bookings, channels, estimates, performance, products, trends
from adtally.trials import later_runs, loads, publishing, recovery, staging, streams

Query = Callable[..., DataFrame]

DRY_RUNS: tuple[Query, ...] = (
    loads.daily_load_job,
    loads.load_line_facts,
    loads.load_age_facts,
    loads.load_gender_facts,
    loads.load_sku_facts,
    loads.load_line_meta,
    loads.load_campaign_history,
    loads.load_campaign_discrepancy,
    loads.first_load_empty_target,
    loads.backfill_explicit_window,
    loads.load_then_verify,
    loads.configured_sql_dataset,
    loads.configured_sql_upsert,
    loads.social_fiscal_summary,
    later_runs.load_with_lookback,
    later_runs.load_catalog_tables,
    later_runs.refresh_campaign_tables,
    later_runs.fiscal_month_close,
    recovery.restart_after_stop,
    recovery.catch_up_in_slices,
    recovery.successive_daily_loads,
    recovery.reload_changed_days,
    recovery.repair_gold_copies,
    recovery.compact_delivery_logs,
    staging.staging_write_modes,
    staging.coerce_strict_decimal,
    staging.coerce_declared_schema,
    staging.load_stops_on_bad_value,
    staging.upsert_duplicate_key_guard,
    publishing.verification_report_job,
    publishing.configured_sql_check,
    publishing.export_gold_files,
    publishing.advertiser_html_reports,
    streams.stream_line_facts,
    streams.stream_sku_facts,
    streams.stream_source_frontier,
    streams.stream_arrival_monitor,
    streams.stream_budget_alerts,
)

CHECKS: tuple[Query, ...] = (
    reconciliation.check_gold_vs_source,
    reconciliation.check_daily_amounts,
    reconciliation.check_two_sided_period,
    reconciliation.check_line_drift,
    reconciliation.check_breakdown_totals,
    reconciliation.check_campaign_moves,
    reconciliation.check_social_overlap,
    completeness.check_report_date_rows,
    completeness.check_meta_completeness,
    completeness.check_missing_days,
    completeness.check_unknown_lines,
    completeness.check_held_up_lines,
    deliveries.source_freshness,
    deliveries.source_measure_profile,
    deliveries.late_arrival_profile,
    deliveries.restatement_impact,
    previews.load_window_plan,
    previews.upsert_change_audit,
    text_values.coerce_lenient_decimal,
    text_values.coerce_lenient_date,
    text_values.coerce_date_patterns,
    text_values.coerce_reject_log,
)

REPORTS: tuple[Query, ...] = (
    performance.campaign_scorecard,
    performance.advertiser_rollup,
    performance.audience_mix,
    performance.conversion_lag_curve,
    products.top_skus_per_campaign,
    products.brand_halo_share,
    trends.rolling_line_metrics,
    trends.spend_anomalies,
    bookings.line_setup_versions,
    bookings.line_renewal_chains,
    bookings.spend_by_status_in_force,
    bookings.budget_pacing,
    bookings.out_of_flight_delivery,
    channels.cross_channel_fiscal_summary,
    channels.social_year_over_year,
    estimates.approx_distinct_skus,
    estimates.approx_cpm_quantiles,
    estimates.approx_frequent_skus,
)

MODELS: tuple[Query, ...] = (
    audiences.age_gender_raking,
    audiences.line_audience_clusters,
    categories.sku_category_model,
    click_rate.click_rate_model,
    forecast.campaign_spend_forecast,
    response.spend_response_curve,
    response.cross_channel_budget_allocation,
)


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {query.__name__: query for query in (*DRY_RUNS, *CHECKS, *REPORTS, *MODELS)}
