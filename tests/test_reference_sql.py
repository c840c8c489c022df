"""Each query with reference SQL returns exactly what the SQL returns, in DuckDB."""

from __future__ import annotations

import pytest

from candela.plans import bars, history, intake, jobs, monitoring, reports, warehouse
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = {
    "decode_trades": (intake.decode_trades, intake.DECODE_TRADES_SQL),
    "validate_trades": (intake.validate_trades, intake.VALIDATE_TRADES_SQL),
    "reject_trades": (intake.reject_trades, intake.REJECT_TRADES_SQL),
    "ingest_counts": (intake.ingest_counts, intake.INGEST_COUNTS_SQL),
    "duplicate_event_versions": (intake.duplicate_event_versions, intake.DUPLICATE_EVENT_VERSIONS_SQL),
    "arrival_lateness": (monitoring.arrival_lateness, monitoring.ARRIVAL_LATENESS_SQL),
    "ohlcv_bars": (bars.ohlcv_bars, bars.OHLCV_BARS_SQL),
    "session_bars": (bars.session_bars, bars.SESSION_BARS_SQL),
    "vwap_bars": (bars.vwap_bars, bars.VWAP_BARS_SQL),
    "symbol_activity": (bars.symbol_activity, bars.SYMBOL_ACTIVITY_SQL),
    "daily_price_change": (reports.daily_price_change, reports.DAILY_PRICE_CHANGE_SQL),
    "sector_daily_report": (reports.sector_daily_report, reports.SECTOR_DAILY_REPORT_SQL),
    "answer_report_requests": (reports.answer_report_requests, reports.ANSWER_REPORT_REQUESTS_SQL),
    "check_trade_prices": (reports.check_trade_prices, reports.CHECK_TRADE_PRICES_SQL),
    "continuous_bars": (reports.continuous_bars, reports.CONTINUOUS_BARS_SQL),
    "bar_revisions": (history.bar_revisions, history.BAR_REVISIONS_SQL),
    "trace_trades": (history.trace_trades, history.TRACE_TRADES_SQL),
    "payload_fields": (intake.payload_fields, intake.PAYLOAD_FIELDS_SQL),
    "bar_avg_price": (bars.bar_avg_price, bars.BAR_AVG_PRICE_SQL),
    "hourly_bars": (bars.hourly_bars, bars.HOURLY_BARS_SQL),
    "daily_bars": (bars.daily_bars, bars.DAILY_BARS_SQL),
    "bucket_trades": (bars.bucket_trades, bars.BUCKET_TRADES_SQL),
    "recent_trades": (bars.recent_trades, bars.RECENT_TRADES_SQL),
    "latest_trades": (bars.latest_trades, bars.LATEST_TRADES_SQL),
    "recent_buckets": (bars.recent_buckets, bars.RECENT_BUCKETS_SQL),
    "trades_for_buckets": (bars.trades_for_buckets, bars.TRADES_FOR_BUCKETS_SQL),
    "rebuild_all_bars": (warehouse.rebuild_all_bars, warehouse.REBUILD_ALL_BARS_SQL),
    "new_facts": (warehouse.new_facts, warehouse.NEW_FACTS_SQL),
    "check_references": (warehouse.check_references, warehouse.CHECK_REFERENCES_SQL),
    "orphan_trades": (warehouse.orphan_trades, warehouse.ORPHAN_TRADES_SQL),
    "upsert_dim_time": (warehouse.upsert_dim_time, warehouse.UPSERT_DIM_TIME_SQL),
    "stage_fact_drift": (warehouse.stage_fact_drift, warehouse.STAGE_FACT_DRIFT_SQL),
    "query_bars": (reports.query_bars, reports.QUERY_BARS_SQL),
    "filter_bars": (reports.filter_bars, reports.FILTER_BARS_SQL),
    "report_rows": (reports.report_rows, reports.REPORT_ROWS_SQL),
    "join_fact_time": (reports.join_fact_time, reports.JOIN_FACT_TIME_SQL),
    "attach_timestamps": (reports.attach_timestamps, reports.ATTACH_TIMESTAMPS_SQL),
    "resolve_time_bounds": (reports.resolve_time_bounds, reports.RESOLVE_TIME_BOUNDS_SQL),
    "list_symbols": (reports.list_symbols, reports.LIST_SYMBOLS_SQL),
    "latest_bars_per_symbol": (reports.latest_bars_per_symbol, reports.LATEST_BARS_PER_SYMBOL_SQL),
    "dead_letters": (jobs.dead_letters, jobs.DEAD_LETTERS_SQL),
    "purge_dead_letters": (jobs.purge_dead_letters, jobs.PURGE_DEAD_LETTERS_SQL),
    "job_ledger": (jobs.job_ledger, jobs.JOB_LEDGER_SQL),
    "find_job": (jobs.find_job, jobs.FIND_JOB_SQL),
    "list_jobs": (jobs.list_jobs, jobs.LIST_JOBS_SQL),
    "replay_candidates": (jobs.replay_candidates, jobs.REPLAY_CANDIDATES_SQL),
    "job_status_summary": (jobs.job_status_summary, jobs.JOB_STATUS_SUMMARY_SQL),
    "attempt_metrics": (jobs.attempt_metrics, jobs.ATTEMPT_METRICS_SQL),
    "job_stats": (jobs.job_stats, jobs.JOB_STATS_SQL),
    "rebuilds_per_bucket": (jobs.rebuilds_per_bucket, jobs.REBUILDS_PER_BUCKET_SQL),
    "layer_counts": (monitoring.layer_counts, monitoring.LAYER_COUNTS_SQL),
    "layer_integrity": (monitoring.layer_integrity, monitoring.LAYER_INTEGRITY_SQL),
    "layer_sync": (monitoring.layer_sync, monitoring.LAYER_SYNC_SQL),
    "latency_summary": (monitoring.latency_summary, monitoring.LATENCY_SUMMARY_SQL),
    "breaking_point": (monitoring.breaking_point, monitoring.BREAKING_POINT_SQL),
    "freshness_summary": (monitoring.freshness_summary, monitoring.FRESHNESS_SUMMARY_SQL),
    "bar_freshness": (monitoring.bar_freshness, monitoring.BAR_FRESHNESS_SQL),
    "throughput_rates": (monitoring.throughput_rates, monitoring.THROUGHPUT_RATES_SQL),
    "peak_throughput": (monitoring.peak_throughput, monitoring.PEAK_THROUGHPUT_SQL),
    "backlog_trend": (monitoring.backlog_trend, monitoring.BACKLOG_TREND_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    fn, sql = CASES[name]
    folder = data_dir(scale)
    assert_same(fn(spark, folder), folder, sql)
