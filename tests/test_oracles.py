"""Each query against DuckDB SQL stating its result, on the sf0.01 and odd tables."""

import pytest

from oracle import diff, duck, tables_dir
from quayside.analytics import logs, runs
from quayside.plans import catalog, copies, feed, landing

CASES = {
    "run_history_recent": (runs.run_history_recent, runs.RECENT_RUNS_SQL),
    "run_throughput": (runs.run_throughput, runs.THROUGHPUT_SQL),
    "run_history_daily": (runs.run_history_daily, runs.DAILY_SUMMARY_SQL),
    "history_gaps": (runs.history_gaps, runs.RUN_GAPS_SQL),
    "subscriber_history_job": (feed.subscriber_history_job, feed.SUBSCRIBER_HISTORY_SQL),
    "stale_loads": (runs.stale_loads, runs.STALE_PIPELINES_SQL),
    "log_level_counts": (logs.log_level_counts, logs.LEVEL_COUNTS_SQL),
    "log_search": (logs.log_search, logs.SEARCH_SQL),
    "log_classify": (logs.log_classify, logs.CLASSIFY_SQL),
    "log_parse_entries": (logs.log_parse_entries, logs.PARSE_ENTRIES_SQL),
    "load_failure_summary": (logs.load_failure_summary, logs.FAILURE_SUMMARY_SQL),
    "run_history_from_log": (logs.run_history_from_log, logs.LOGGED_RUNS_SQL),
    "incremental_delta": (feed.incremental_delta, feed.INCREMENTAL_DELTA_SQL),
    "row_count": (feed.row_count, feed.ROW_COUNT_SQL),
    "watermark_max": (feed.watermark_max, feed.WATERMARK_MAX_SQL),
    "latest_per_key": (feed.latest_per_key, feed.LATEST_PER_KEY_SQL),
    "composite_key_upsert": (feed.composite_key_upsert, feed.COMPOSITE_KEY_UPSERT_SQL),
    "incremental_upsert_job": (feed.incremental_upsert_job, feed.INCREMENTAL_UPSERT_SQL),
    "upsert_change_counts": (feed.upsert_change_counts, feed.UPSERT_CHANGE_COUNTS_SQL),
    "upsert_idempotence_check": (feed.upsert_idempotence_check, feed.UPSERT_IDEMPOTENCE_SQL),
    "schema_evolve_append": (feed.schema_evolve_append, feed.SCHEMA_EVOLVE_APPEND_SQL),
    "schema_ignore_append": (feed.schema_ignore_append, feed.SCHEMA_IGNORE_APPEND_SQL),
    "full_refresh_job": (feed.full_refresh_job, feed.FULL_REFRESH_SQL),
    "late_row_audit": (feed.late_row_audit, feed.LATE_ROW_AUDIT_SQL),
    "feed_row_validation": (feed.feed_row_validation, feed.FEED_VALIDATION_SQL),
    "feed_quarantine_counts": (feed.feed_quarantine_counts, feed.QUARANTINE_COUNTS_SQL),
    "schema_retype_report": (feed.schema_retype_report, feed.RETYPE_REPORT_SQL),
    "partition_key_moves": (feed.partition_key_moves, feed.PARTITION_KEY_MOVES_SQL),
    "csv_header_drift": (landing.csv_header_drift, landing.HEADER_DRIFT_SQL),
    "duplicate_delivery_report": (feed.duplicate_delivery_report, feed.DUPLICATE_DELIVERY_SQL),
    "value_frequency": (feed.value_frequency, feed.VALUE_FREQUENCY_SQL),
    "top_keys_by_rows": (feed.top_keys_by_rows, feed.TOP_KEYS_SQL),
    "watermark_lag": (feed.watermark_lag, feed.WATERMARK_LAG_SQL),
    "query_source_copy": (feed.query_source_copy, feed.QUERY_SOURCE_COPY_SQL),
    "parquet_copy_job": (copies.parquet_copy_job, copies.PARQUET_COPY_SQL),
    "codec_round_trip": (copies.codec_round_trip, copies.CODEC_ROUND_TRIP_SQL),
    "ordered_preview": (copies.ordered_preview, copies.ORDERED_PREVIEW_SQL),
    "events_catch_up_load": (copies.events_catch_up_load, copies.EVENTS_CATCH_UP_SQL),
    "list_tables": (catalog.list_tables, catalog.LIST_TABLES_SQL),
    "load_config_check": (catalog.load_config_check, catalog.CONFIG_CHECK_SQL),
    "watermark_state_read": (catalog.watermark_state_read, catalog.STATE_READ_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    path = tables_dir(request.param)
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables, name):
    path, con = tables
    fn, sql = CASES[name]
    assert diff(fn(spark, path), con, sql) is None
