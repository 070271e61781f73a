"""Compare every job that has an exact result with its DuckDB reference query on all three datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stoplag.models import anomalies, anomalies_sql
from stoplag.operators.joins import BROADCAST_THRESHOLD_KEY
from stoplag.plans import (
    alerts,
    alerts_sql,
    audits,
    audits_sql,
    board,
    board_sql,
    corrections,
    corrections_sql,
    decoding,
    decoding_sql,
    delays,
    delays_sql,
    heat,
    heat_sql,
    passengers,
    passengers_sql,
    registry,
    registry_sql,
    routes,
    routes_sql,
    sightings,
    sightings_sql,
    spread,
    spread_sql,
    stop_reports,
    stop_reports_sql,
    timetable,
    timetable_sql,
)
from stoplag.streaming import (
    archive,
    archive_sql,
    chain,
    chain_sql,
    current,
    current_sql,
    dashboard,
    dashboard_sql,
    differential,
    differential_sql,
    processor,
    processor_sql,
    producer,
    producer_sql,
    vehicle_delays,
    vehicle_delays_sql,
    windows,
    windows_sql,
)
from stoplag.streaming.replay import BATCH_BYTES_KEY
from tests.support import (
    assert_same_rows,
    run_sql,
    list_table_files,
    find_referenced_tables,
)

REFERENCE_SQL = {
    alerts.active_alerts: alerts_sql.ACTIVE_ALERTS,
    alerts.alert_display_texts: alerts_sql.ALERT_DISPLAY_TEXTS,
    alerts.alert_affected_stops: alerts_sql.ALERT_AFFECTED_STOPS,
    alerts.delays_under_alerts: alerts_sql.DELAYS_UNDER_ALERTS,
    anomalies.delay_anomalies: anomalies_sql.DELAY_ANOMALIES,
    archive.archive_update_topic_stream: archive_sql.ARCHIVE_UPDATE_TOPIC,
    audits.late_update_audit: audits_sql.LATE_UPDATE_AUDIT,
    audits.join_loss_audit: audits_sql.JOIN_LOSS_AUDIT,
    audits.delay_value_profile: audits_sql.DELAY_VALUE_PROFILE,
    audits.validate_trip_snapshots: audits_sql.VALIDATE_TRIP_SNAPSHOTS,
    audits.feed_poll_health: audits_sql.FEED_POLL_HEALTH,
    board.top_delayed_stops: board_sql.TOP_DELAYED_STOPS,
    board.delay_display_texts: board_sql.DELAY_DISPLAY_TEXTS,
    board.board_summary: board_sql.BOARD_SUMMARY,
    board.board_versions: board_sql.BOARD_VERSIONS,
    chain.feed_to_dashboard_stream: chain_sql.FEED_TO_DASHBOARD,
    corrections.merge_late_corrections: corrections_sql.MERGE_LATE_CORRECTIONS,
    current.latest_call_predictions_stream: current_sql.LATEST_CALL_PREDICTIONS,
    current.alert_state_stream: current_sql.ALERT_STATE,
    current.latest_vehicle_positions_stream: current_sql.LATEST_VEHICLE_POSITIONS,
    dashboard.stop_board_stream: dashboard_sql.STOP_BOARD,
    dashboard.dashboard_refresh_stream: dashboard_sql.DASHBOARD_REFRESH,
    dashboard.latest_window_upsert_stream: dashboard_sql.LATEST_WINDOW_UPSERT,
    decoding.flatten_trip_snapshots: decoding_sql.FLATTEN_TRIP_SNAPSHOTS,
    decoding.decode_update_messages: decoding_sql.DECODE_UPDATE_MESSAGES,
    decoding.decode_delay_frames: decoding_sql.DECODE_DELAY_FRAMES,
    delays.stop_delays_backfill: delays_sql.STOP_DELAYS,
    delays.extract_event_delays: delays_sql.EXTRACT_EVENT_DELAYS,
    delays.stop_window_integer_averages: delays_sql.STOP_WINDOW_INTEGER_AVERAGES,
    delays.stop_delays_batch: delays_sql.STOP_DELAYS,
    delays.stop_delays_sql: delays_sql.STOP_DELAYS,
    delays.reprocess_update_topic: delays_sql.TOPIC_STOP_DELAYS,
    heat.heat_points: heat_sql.HEAT_POINTS,
    heat.heat_grid: heat_sql.HEAT_GRID,
    heat.heat_tile_pyramid: heat_sql.HEAT_TILE_PYRAMID,
    heat.heat_surface: heat_sql.HEAT_SURFACE,
    processor.stop_delays_stream: processor_sql.CLOSED_STOP_DELAYS,
    processor.stop_delays_restart_stream: processor_sql.STOP_DELAYS_RESTART,
    processor.stop_delays_live_topics: processor_sql.CLOSED_STOP_DELAYS,
    producer.publish_stop_updates_stream: producer_sql.PUBLISH_STOP_UPDATES,
    producer.publish_vehicle_positions_stream: producer_sql.PUBLISH_VEHICLE_POSITIONS,
    registry.load_stops_csv: registry_sql.LOAD_STOPS_CSV,
    registry.merge_stops_registry: registry_sql.MERGE_STOPS_REGISTRY,
    registry.validate_stops: registry_sql.VALIDATE_STOPS,
    registry.station_roots: registry_sql.STATION_ROOTS,
    routes.route_punctuality: routes_sql.ROUTE_PUNCTUALITY,
    routes.cancellations_and_skips: routes_sql.CANCELLATIONS_AND_SKIPS,
    routes.segment_delay_gain: routes_sql.SEGMENT_DELAY_GAIN,
    routes.prediction_error_by_horizon: routes_sql.PREDICTION_ERROR_BY_HORIZON,
    spread.downstream_delay_reach: spread_sql.DOWNSTREAM_DELAY_REACH,
    stop_reports.delay_by_vehicle_type: stop_reports_sql.DELAY_BY_VEHICLE_TYPE,
    stop_reports.station_delays: stop_reports_sql.STATION_DELAYS,
    stop_reports.top_stops_per_window: stop_reports_sql.TOP_STOPS_PER_WINDOW,
    stop_reports.stop_punctuality: stop_reports_sql.STOP_PUNCTUALITY,
    timetable.propagate_stop_delays: timetable_sql.PROPAGATE_STOP_DELAYS,
    timetable.delays_from_event_times: timetable_sql.DELAYS_FROM_EVENT_TIMES,
    timetable.resolve_missing_stop_ids: timetable_sql.RESOLVE_MISSING_STOP_IDS,
    differential.differential_trip_feed_stream: differential_sql.TRIP_CHANGES,
    passengers.excess_wait_times: passengers_sql.EXCESS_WAIT_TIMES,
    passengers.missed_connections: passengers_sql.MISSED_CONNECTIONS,
    sightings.observed_vehicle_arrivals: sightings_sql.OBSERVED_VEHICLE_ARRIVALS,
    vehicle_delays.vehicle_delay_join_stream: vehicle_delays_sql.VEHICLE_DELAY_JOIN,
    windows.dedup_snapshot_delays_stream: windows_sql.DEDUP_SNAPSHOT_DELAYS,
    windows.sliding_stop_delays_stream: windows_sql.SLIDING_STOP_DELAYS,
    windows.hourly_delay_rollup_stream: windows_sql.HOURLY_DELAY_ROLLUP,
    windows.heat_grid_timeline_stream: windows_sql.HEAT_GRID_TIMELINE,
    windows.delay_episodes_stream: windows_sql.DELAY_EPISODES,
    windows.silent_stops_stream: windows_sql.SILENT_STOPS,
}


def compare(spark, job, data_dir: str, as_if_large: bool) -> None:
    """Assert that a job's output matches its reference SQL.

    ``as_if_large`` disables broadcast joins and splits streams into multiple micro-batches.
    """
    sql = REFERENCE_SQL[job]
    if as_if_large:
        files_per_table = (
            list_table_files(data_dir, name) for name in find_referenced_tables(sql)
        )
        max_table_bytes = max(
            sum(file.stat().st_size for file in files) for files in files_per_table
        )
        spark.conf.set(BATCH_BYTES_KEY, max_table_bytes * 2 // 3)
        spark.conf.set(BROADCAST_THRESHOLD_KEY, -1)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(job(spark, data_dir), run_sql(data_dir, sql))


@pytest.fixture(scope="module", params=["recorded", "awkward", "empty"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one job on small tables leaves cores idle."""
    dataset_args = request.getfixturevalue(request.param), request.param == "awkward"
    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    cases = (test.callspec.params for test in selected_tests)
    jobs = [case["job"] for case in cases if case["comparisons"] == request.param]
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(compare, spark.newSession(), job, *dataset_args)
            for job in jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()
