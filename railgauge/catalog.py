"""Registry of the jobs and reports that can be run by name against the tables in a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from railgauge.jobs import (
    delivery,
    facts,
    ingest,
    maintenance,
    publish,
    realtime,
    search,
    serving,
)
from railgauge.models import causes, forecasts, regimes, topics, weather_effects
from railgauge.reports import (
    audits,
    network,
    notices,
    panels,
    places,
    rain,
    records,
    reliability,
    timelines,
    trains,
    weather,
)
from railgauge.streaming import dedupe, enrichment, live_tables, monitors

_QUERIES = (
    facts.delay_facts_build,
    facts.fact_catch_up_insert,
    facts.late_weather_repair,
    facts.fact_correction_merge,
    ingest.status_xml_ingest,
    ingest.weather_json_ingest,
    ingest.collect_cycle,
    ingest.payloads_to_rain_report,
    maintenance.epoch_backfill,
    maintenance.snapshot_keyed_update,
    maintenance.snapshot_upsert,
    maintenance.snapshot_archive_append,
    publish.incremental_publish,
    publish.message_decode,
    realtime.realtime_route_ingest,
    realtime.realtime_feed_decode,
    realtime.realtime_entity_archive,
    serving.serving_rebuild,
    serving.dashboard_refresh,
    serving.publish_to_serving_cycle,
    delivery.topic_sink_delivery,
    delivery.serving_export_replace,
    search.notice_search,
    dedupe.stream_snapshot_dedupe,
    dedupe.stream_dedupe_bounded_state,
    enrichment.stream_enrich,
    enrichment.processed_consume,
    live_tables.stream_current_line_status,
    live_tables.stream_sliding_delay_counts,
    live_tables.stream_stream_weather_join,
    monitors.stream_late_snapshots,
    monitors.stream_long_delay_alerts,
    audits.poll_gap_audit,
    audits.weather_match_coverage,
    audits.publish_reconciliation,
    audits.publish_run_counts,
    audits.weather_schema_profile,
    audits.publish_latency,
    audits.snapshot_quality_audit,
    network.line_codelay_pairs,
    network.network_wide_disruptions,
    network.incident_clusters,
    network.delay_spread_rank,
    notices.delay_text_clean,
    notices.notice_catalog,
    notices.unexplained_delay_terms,
    notices.approx_frequent_delay_terms,
    notices.approx_distinct_notices,
    panels.panel_temperature,
    panels.panel_humidity_ozone,
    panels.panel_rain_signal,
    panels.panel_delay_types,
    panels.panel_raining,
    places.notice_detail_extraction,
    places.cause_hotspots,
    rain.rain_risk_by_line,
    rain.rain_effect_adjusted,
    rain.rain_lag_effect,
    rain.rain_spell_impact,
    rain.rain_effect_bootstrap,
    records.line_status_flags,
    records.weather_bucket_join,
    records.weather_asof_next,
    records.weather_asof_nearest,
    records.snapshot_dedupe,
    records.snapshot_point_lookup,
    records.latest_records,
    reliability.line_daily_reliability,
    reliability.delay_hour_of_week,
    reliability.disruption_rollup,
    reliability.worst_lines_by_month,
    reliability.rolling_delay_rate,
    reliability.unusual_delay_hours,
    timelines.delay_episodes,
    timelines.episode_duration_by_cause,
    timelines.delay_survival_curve,
    timelines.line_status_history,
    timelines.planned_work_calendar,
    timelines.status_transitions,
    timelines.status_outlook,
    trains.route_activity_all_routes,
    trains.trip_last_position,
    trains.stop_headways,
    trains.arrival_prediction_drift,
    trains.alert_lifetimes,
    trains.stalled_trains_by_status,
    trains.segment_times_by_rain,
    weather.weather_daily_summary,
    weather.delay_by_temperature_band,
    weather.weather_delay_correlation,
    weather.approx_weather_quantiles,
    causes.delay_cause_classifier,
    forecasts.delay_nowcast,
    forecasts.episode_duration_model,
    regimes.weather_regimes,
    regimes.delay_rate_by_regime,
    topics.delay_notice_topics,
    weather_effects.delay_weather_model,
    weather_effects.hourly_delay_regression,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    query.__name__: query for query in _QUERIES
}
