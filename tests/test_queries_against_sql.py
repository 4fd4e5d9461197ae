"""Check the column names, types and values of every query that has a SQL equivalent against DuckDB."""

import pytest

from keystrand.plans import (
    alerts,
    alerts_sql,
    learning,
    learning_sql,
    messages,
    messages_sql,
    recovery,
    recovery_sql,
    sensors,
    sensors_sql,
    shards,
    shards_sql,
    tables,
    tables_sql,
    topics,
    topics_sql,
    totals,
    totals_sql,
    user_code,
    user_code_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL = {
    alerts.sensor_alert_backfill: alerts_sql.ALERTS,
    alerts.previous_reading: alerts_sql.BASELINES,
    alerts.alerts_by_kind_threshold: alerts_sql.ALERTS_BY_KIND,
    alerts.alert_order_comparison: alerts_sql.ALERTS_IN_BOTH_ORDERS,
    alerts.alert_episodes: alerts_sql.EPISODES,
    alerts.alert_spike_or_shift: alerts_sql.SPIKES_AND_SHIFTS,
    alerts.noisiest_sensors_daily: alerts_sql.NOISIEST_SENSORS,
    alerts.sensor_alert_stream: alerts_sql.ALERTS_AND_READINGS,
    alerts.sensor_state_export: alerts_sql.LAST_READINGS,
    alerts.sensor_alert_snapshot_restore: alerts_sql.ALERTS_ACROSS_REDEPLOYMENT,
    sensors.encode_reading_lines: sensors_sql.READING_LINES,
    sensors.late_reading_profile: sensors_sql.LATENESS,
    sensors.stuck_sensor_runs: sensors_sql.STUCK_RUNS,
    sensors.sensor_hourly_stats_stream: sensors_sql.HOURLY_STATS,
    sensors.sensor_silence_stream: sensors_sql.SILENCES,
    learning.alert_threshold_sweep: learning_sql.THRESHOLD_SWEEP,
    learning.learned_alert_thresholds: learning_sql.LEARNED_THRESHOLDS,
    totals.running_total_job: totals_sql.RUNNING_TOTALS,
    totals.running_total_stream: totals_sql.RUNNING_TOTALS,
    totals.running_total_backfill_handover: totals_sql.TOTALS_BY_PHASE,
    messages.tag_lookup_job: messages_sql.LOOKUP_LINES,
    messages.tag_lookup_stream: messages_sql.LOOKUPS,
    messages.encode_tag_lines: messages_sql.ENCODED_LINES,
    messages.filter_by_recipient: messages_sql.ADDRESSED_MESSAGES,
    messages.sender_tag_table: messages_sql.CURRENT_TABLES,
    messages.probe_table_as_of: messages_sql.TABLES_AT_PROBES,
    messages.probe_table_stream: messages_sql.TABLES_AT_PROBES,
    messages.sender_tag_history: messages_sql.TABLE_HISTORY,
    messages.sender_dispatch_summary: messages_sql.DISPATCH_SUMMARY,
    messages.tag_line_round_trip_audit: messages_sql.LINE_DAMAGE,
    messages.message_chain_roots: messages_sql.CHAIN_ROOTS,
    tables.table_fan_out_job: tables_sql.BOTH_SINKS,
    tables.table_fan_out_stream: tables_sql.BOTH_SINKS,
    tables.typed_sink_insert: tables_sql.TYPED_ORDERS,
    tables.readings_database_upsert: tables_sql.UPSERTED_READINGS,
    tables.item_table_change_preview: tables_sql.ITEM_CHANGES,
    topics.payload_text_decode: topics_sql.PAYLOAD_TEXTS,
    topics.decode_tag_lines: topics_sql.DECODED_TAGS,
    topics.topic_relay_job: topics_sql.RELAYED_VALUES,
    topics.topic_replay_from_time: topics_sql.RECORDS_SINCE,
    topics.topic_archive_stream: topics_sql.ARCHIVE_SUMMARY,
    topics.topic_route_by_type: topics_sql.ROUTED_RECORDS,
    topics.topic_dedup_stream: topics_sql.FIRST_COPIES,
    topics.topic_running_quantity: topics_sql.RUNNING_QUANTITIES,
    topics.topic_to_database_job: topics_sql.MESSAGES_WITH_LOOKUPS,
    topics.sender_table_upsert_stream: topics_sql.SENDER_TABLES,
    shards.shard_read_from_latest: shards_sql.RECORDS_AFTER_TIPS,
    shards.shard_read_across_resharding: shards_sql.KEY_POSITIONS,
    user_code.user_map_convert_units: user_code_sql.CONVERTED_UNITS,
    user_code.user_flat_map_findings: user_code_sql.FINDINGS,
    user_code.user_map_state_stream: user_code_sql.LATEST_OF_EACH_KIND,
    user_code.user_processor_upgrade: user_code_sql.EXTREMES_ACROSS_AN_UPGRADE,
    recovery.consumer_lag_report: recovery_sql.LAG_OF_STOPPED_RELAYS,
    messages.tag_line_stream_job: messages_sql.LINES_ACROSS_A_MOVE,
    tables.sql_inserts_stream_job: tables_sql.THREE_SINKS,
    tables.sensor_status_to_database_job: tables_sql.SERIES_STATUS,
    totals.running_total_snapshot_rollback: totals_sql.TOTALS_BY_RUN,
}
# Floating-point means vary slightly with summation order. All other results must match exactly.
TOLERANCES = {sensors.sensor_hourly_stats_stream: 1e-9}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir),
        REFERENCE_SQL[query],
        data_dir,
        TOLERANCES.get(query, 0.0),
    )
