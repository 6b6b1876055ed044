"""Registry of the jobs available on the command line, keyed by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rainledger.plans import (
    archive,
    catalogue,
    climate,
    consolidation,
    drought,
    evaluation,
    forecast,
    history,
    learning,
    quality,
    spatial,
    staged,
    training,
)
from rainledger.streaming import deliveries, feed, serving

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        forecast.country_forecast,
        forecast.country_forecast_corrected,
        forecast.country_forecast_horizon,
        forecast.country_drought_outlook,
        forecast.forecast_intervals,
        history.country_history,
        history.country_history_from_csv,
        history.country_history_backfill,
        history.history_year_coverage,
        history.country_year_change,
        history.country_anomaly_history,
        history.precipitation_rollup,
        history.station_yearly_means,
        history.element_yearly_means_sql,
        catalogue.station_catalogue_export,
        catalogue.country_catalogue_export,
        catalogue.station_catalogue_upsert,
        catalogue.station_lenient_read,
        catalogue.station_numeric_keys,
        training.training_table_build,
        training.train_plain_model,
        training.train_ridge_model,
        training.scaled_examples,
        training.gradient_descent_fit,
        training.country_models,
        staged.point_forecast,
        staged.staged_forecast_run,
        evaluation.scaling_bounds,
        evaluation.holdout_predictions,
        evaluation.holdout_error_by_country,
        evaluation.saved_model_evaluation,
        evaluation.penalty_cross_validation,
        evaluation.forecast_backtest,
        evaluation.random_split_trials,
        archive.observation_csv_ingest,
        archive.strict_delivery_load,
        archive.delivery_file_audit,
        archive.observation_upsert,
        archive.yearly_mean_refresh,
        archive.archive_compaction,
        archive.daily_weather_table,
        archive.station_inventory,
        archive.join_loss_audit,
        archive.approx_rain_quantiles,
        archive.approx_reporting_counts,
        consolidation.supplier_rain_blend,
        consolidation.duplicate_gauge_merge,
        consolidation.reference_network_selection,
        consolidation.observation_version_history,
        consolidation.archive_as_of,
        quality.quality_screened_history,
        quality.stuck_gauge_runs,
        quality.copied_station_months,
        quality.wet_only_station_years,
        quality.element_consistency_check,
        quality.neighbour_rain_check,
        quality.monthly_gap_fill,
        quality.station_break_points,
        quality.station_homogenisation,
        climate.monthly_climate_means,
        climate.monthly_normals,
        climate.annual_rain_indices,
        climate.wet_day_percentiles,
        climate.rain_return_levels,
        climate.rainy_season_dates,
        climate.rain_persistence,
        climate.station_trends,
        climate.driest_wettest_stations,
        climate.aridity_index,
        drought.monthly_anomalies,
        drought.dry_spells,
        drought.driest_90_days,
        drought.standardized_precipitation_index,
        drought.precipitation_evaporation_index,
        drought.drought_events,
        drought.drought_recovery_odds,
        drought.drought_pattern_modes,
        drought.country_drought_extent,
        drought.drought_regions,
        drought.soil_moisture_drought_index,
        spatial.grid_cell_history,
        spatial.global_area_weighted_mean,
        spatial.nearest_stations,
        spatial.site_rain_interpolation,
        spatial.neighbour_correlation,
        spatial.kriged_rain_map,
        learning.nonlinear_rain_model,
        learning.forecast_method_comparison,
        learning.monthly_rain_forecast,
        learning.rain_regime_clusters,
        learning.dry_month_classifier,
        deliveries.stream_csv_ingest,
        deliveries.stream_country_history,
        feed.stream_observation_state,
        feed.stream_feed_lateness,
        feed.stream_record_rain_alerts,
        feed.stream_dry_streaks,
        serving.stream_request_scoring,
        serving.stream_model_refresh,
    )
}
