"""Registry of jobs that run on a directory of recorded tables, indexed by area and name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stoplag.models import anomalies, forecast, late_trips, profiles
from stoplag.plans import (
    alerts,
    audits,
    board,
    corrections,
    decoding,
    delays,
    heat,
    heat_images,
    passengers,
    registry,
    routes,
    sightings,
    sketches,
    spread,
    stop_reports,
    timetable,
)
from stoplag.streaming import (
    archive,
    chain,
    current,
    dashboard,
    differential,
    processor,
    producer,
    vehicle_delays,
    windows,
)

Job = Callable[..., DataFrame]

AREAS: dict[str, tuple[Job, ...]] = {
    "Feeds and topics": (
        producer.publish_stop_updates_stream,
        producer.publish_vehicle_positions_stream,
        decoding.publish_stop_updates_protobuf,
        decoding.decode_feed_polls,
        decoding.flatten_trip_snapshots,
        decoding.decode_update_messages,
        decoding.decode_delay_frames,
        archive.archive_update_topic_stream,
        differential.differential_trip_feed_stream,
    ),
    "Stop delays": (
        processor.stop_delays_stream,
        processor.stop_delays_restart_stream,
        processor.stop_delays_live_topics,
        chain.feed_to_dashboard_stream,
        chain.binary_feed_top_stops_stream,
        delays.stop_delays_batch,
        delays.stop_delays_sql,
        delays.stop_delays_backfill,
        delays.reprocess_update_topic,
        delays.extract_event_delays,
        delays.stop_window_integer_averages,
        delays.export_stop_delays_json,
        corrections.merge_late_corrections,
    ),
    "Live figures": (
        windows.sliding_stop_delays_stream,
        windows.hourly_delay_rollup_stream,
        windows.dedup_snapshot_delays_stream,
        windows.delay_episodes_stream,
        windows.silent_stops_stream,
        windows.heat_grid_timeline_stream,
        current.latest_call_predictions_stream,
        current.latest_vehicle_positions_stream,
        vehicle_delays.vehicle_delay_join_stream,
    ),
    "Dashboard": (
        dashboard.stop_board_stream,
        dashboard.latest_window_upsert_stream,
        dashboard.dashboard_refresh_stream,
        board.top_delayed_stops,
        board.delay_display_texts,
        board.board_summary,
        board.board_versions,
    ),
    "Heat map": (
        heat.heat_points,
        heat.heat_grid,
        heat.heat_surface,
        heat.heat_tile_pyramid,
        heat.heat_intensity_approx,
        heat_images.heatmap_image_tiles,
        dashboard.live_heat_map_stream,
        spread.delay_hotspot_clusters,
        spread.downstream_delay_reach,
    ),
    "Stop registry": (
        registry.load_stops_csv,
        registry.merge_stops_registry,
        registry.validate_stops,
        registry.station_roots,
    ),
    "Timetable and routes": (
        timetable.propagate_stop_delays,
        timetable.delays_from_event_times,
        timetable.resolve_missing_stop_ids,
        routes.route_punctuality,
        routes.cancellations_and_skips,
        routes.segment_delay_gain,
        routes.prediction_error_by_horizon,
        sightings.observed_vehicle_arrivals,
        passengers.excess_wait_times,
        passengers.missed_connections,
    ),
    "Alerts": (
        current.alert_state_stream,
        alerts.active_alerts,
        alerts.alert_display_texts,
        alerts.alert_affected_stops,
        alerts.delays_under_alerts,
    ),
    "Stop reports": (
        stop_reports.delay_by_vehicle_type,
        stop_reports.station_delays,
        stop_reports.top_stops_per_window,
        stop_reports.stop_punctuality,
        sketches.delay_quantiles_approx,
        sketches.reporting_stops_approx,
        sketches.busiest_stops_approx,
    ),
    "Audits": (
        audits.late_update_audit,
        audits.join_loss_audit,
        audits.delay_value_profile,
        audits.validate_trip_snapshots,
        audits.feed_poll_health,
    ),
    "Models": (
        forecast.forecast_stop_delays,
        forecast.forecast_coming_delays,
        late_trips.predict_late_trips,
        profiles.cluster_stop_profiles,
        anomalies.delay_anomalies,
    ),
}
JOBS: dict[str, Job] = {job.__name__: job for jobs in AREAS.values() for job in jobs}


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def writes_output(job: Job) -> bool:
    """Return whether a job writes its own results to an ``output`` directory."""
    return "output" in inspect.signature(job).parameters
