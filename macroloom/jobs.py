"""Registry of the jobs exposed by the CLI, grouped by category."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from macroloom.plans.cycles import dating, peers, signals
from macroloom.plans.ingestion import archive, catalogue, fetching, hashes, provider
from macroloom.plans.layers import (
    audiences,
    cleaning,
    dashboard,
    export,
    indicators,
    refresh,
    staging,
)
from macroloom.plans.models import dynamics, per_series, pooled
from macroloom.plans.quality import anomalies, checks, mart, sketches, timeliness
from macroloom.plans.reports import charts, conditions, regions
from macroloom.plans.revisions import features, history, loads, releases
from macroloom.plans.transforms import adjustments, frequencies, growth
from macroloom.streaming import agencies, alerts, monitoring, observations, yields

Job = Callable[..., DataFrame]

JOBS_BY_CATEGORY: dict[str, tuple[Job, ...]] = {
    "Ingestion": (
        fetching.start_data_folder,
        fetching.refetch_plan,
        provider.ingest_observations,
        provider.ingest_json_folder,
        provider.ingest_revision_log,
        provider.ingest_quarantine,
        provider.ingest_run_summary,
        archive.archive_responses,
        catalogue.series_metadata,
        hashes.revision_state_upsert,
        hashes.rebuild_hash_store,
    ),
    "Layers": (
        refresh.refresh_all_layers,
        refresh.refresh_layer,
        cleaning.clean_observations,
        cleaning.clean_raw_folder,
        cleaning.import_raw_files,
        cleaning.incremental_clean,
        staging.load_warehouse_table,
        staging.load_cleaned_folder,
        staging.stage_observations,
        indicators.macro_indicators,
        dashboard.economic_dashboard,
        dashboard.dashboard_changes,
        audiences.audience_views,
        staging.export_table,
        export.export_plain_dataset,
    ),
    "Reports": (
        charts.report_extract,
        charts.report_totals,
        charts.recession_bands,
        charts.inversion_bands,
        conditions.business_cycle_spells,
        conditions.policy_stance,
        conditions.labor_market_tightness,
        conditions.economic_health_score,
        regions.district_rollup,
        regions.economy_rankings,
        regions.diffusion_index,
    ),
    "Revisions": (
        loads.revision_summary,
        loads.revision_diff,
        loads.load_change_kinds,
        loads.merge_new_observations,
        history.vintage_history,
        history.snapshot_as_of,
        history.vintage_interval_audit,
        releases.first_release_bias,
        releases.benchmark_revisions,
        releases.realtime_growth,
        releases.revision_settling,
        features.feature_store_monthly,
        features.loan_macro_features,
    ),
    "Quality": (
        checks.raw_data_checks,
        checks.series_quality_summary,
        checks.spread_reconciliation,
        mart.mart_data_checks,
        mart.year_ago_audit,
        timeliness.late_releases,
        timeliness.release_punctuality,
        timeliness.stale_series,
        timeliness.gap_runs,
        anomalies.anomaly_triage,
        anomalies.flatline_runs,
        anomalies.trailing_anomalies,
        anomalies.repeated_outlier_clipping,
        anomalies.distribution_drift,
        sketches.approx_value_quantiles,
        sketches.approx_load_coverage,
    ),
    "Transforms": (
        frequencies.monthly_panel,
        frequencies.frequency_rollup,
        frequencies.monthly_output_estimate,
        growth.unit_transformations,
        growth.daily_year_over_year,
        adjustments.gap_interpolation,
        adjustments.inflation_adjusted_series,
        adjustments.seasonal_adjustment,
        adjustments.trend_cycle_filter,
    ),
    "Cycles": (
        signals.inversion_lead_times,
        signals.unemployment_rise_alerts,
        signals.lead_lag_correlation,
        dating.recession_impact,
        dating.cycle_turning_points,
        dating.common_cycle_factor,
        dating.regime_switching_model,
        peers.comovement_groups,
        peers.similar_economies,
        peers.economy_clusters,
    ),
    "Models": (
        per_series.smoothing_forecast,
        per_series.forecast_backtest,
        per_series.autoregressive_forecast,
        per_series.policy_rule_fit,
        pooled.recession_probability,
        pooled.gdp_nowcast,
        pooled.house_price_forecast,
        pooled.loan_default_model,
        dynamics.policy_shock_responses,
        dynamics.growth_unemployment_panel,
        dynamics.structural_breaks,
    ),
    "Streams": (
        observations.stream_ingest_responses,
        observations.stream_current_values,
        observations.stream_monthly_yields,
        agencies.ingest_agency_files,
        yields.stream_quote_board,
        yields.stream_yield_bars,
        yields.stream_live_spread,
        alerts.stream_inversion_alerts,
        monitoring.stream_quote_anomalies,
        monitoring.stream_feed_sessions,
        monitoring.stream_feed_health,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs
}
