"""Ledger folding, attempt metrics and percentile ranks on small hand-made logs."""

from __future__ import annotations

import datetime as dt

from candela import schemas
from candela.operators import jobs as J
from candela.operators import monitoring as M


def attempts(spark, rows):
    # Attempt rows below are made up for the test: (job_id, seq, retry, ok, duration, error).
    t0 = dt.datetime(2026, 4, 2, 10, 0)
    full = [
        (j, "BUILD_STAGING_1M", "VCB", t0, seq, retry, ok, dur, err, t0 + dt.timedelta(seconds=seq))
        for j, seq, retry, ok, dur, err in rows
    ]
    return spark.createDataFrame(full, schemas.JOB_ATTEMPTS)


def test_fail_twice_then_succeed(spark):
    a = attempts(spark, [("j", 1, 0, False, None, "boom"), ("j", 2, 1, False, None, "boom"), ("j", 3, 2, True, 12, None)])
    row = J.job_ledger(a).collect()[0]
    assert (row.status, row.retry_count, row.duration_ms, row.error_msg) == ("SUCCESS", 2, 12, None)
    m = J.attempt_metrics(a).collect()[0]
    assert (m.attempts, m.successes, m.failures) == (3, 1, 2)
    assert m.success_rate_text == "33.33%" and m.mean_duration_text == "12.00ms"


def test_four_failures_give_failed_and_one_dead_letter(spark):
    long_error = "x" * 800
    a = attempts(spark, [("k", i + 1, i, False, None, long_error) for i in range(4)])
    row = J.job_ledger(a).collect()[0]
    assert (row.status, row.retry_count, len(row.error_msg)) == ("FAILED", 3, 500)
    assert J.exhausted_attempts(a).count() == 1


def test_logged_twice_counts_once_and_running_stays_running(spark):
    rows = [("r", 1, 0, None, None, None)]
    a = attempts(spark, rows + rows)
    assert J.job_ledger(a).collect()[0].status == "RUNNING"
    m = J.attempt_metrics(a).collect()[0]
    assert (m.attempts, m.success_rate, m.mean_duration_ms) == (0, 0.0, 0.0)


def test_percentile_ranks(spark):
    # Request-log and probe rows below are made up for the test.
    t = dt.datetime(2026, 4, 2, 10, 0, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([(i, "run", "ingest", 1, 0, 202, i, t) for i in range(1, 51)], schemas.REQUEST_LOG)
    row = M.latency_summary(log).collect()[0]
    assert (row.p95_ms, row.p99_ms, row.min_ms, row.max_ms, row.verdict) == (47, 49, 1, 50, "ok")
    probes = spark.createDataFrame([(i, "low", "VCB", i, True, t) for i in range(1, 51)], schemas.DELAY_SAMPLES)
    assert M.freshness_summary(probes).collect()[0].p95_ms == 48
    one = spark.createDataFrame([(1, "low", "VCB", 7, True, t)], schemas.DELAY_SAMPLES)
    assert M.freshness_summary(one).collect()[0].p95_ms == 7


def test_error_share_truncates_and_sets_verdict(spark):
    t = dt.datetime(2026, 4, 2, 10, 0, tzinfo=dt.timezone.utc)
    rows = [(i, "run", "ingest", 5, 0, 202 if i > 2 else 0, 10, t) for i in range(1, 31)]
    row = M.latency_summary(spark.createDataFrame(rows, schemas.REQUEST_LOG)).collect()[0]
    assert (row.errors, row.error_pct, row.rps, row.verdict) == (2, 6.66, 1.5, "break")


def test_groups_without_values_get_null_statistics(spark):
    t = dt.datetime(2026, 4, 2, 10, 0, tzinfo=dt.timezone.utc)
    # Made-up probes: one stage only missed, one found without a delay.
    rows = [(1, "low", "VCB", None, False, t), (2, "high", "VCB", None, True, t)]
    out = {r.stage: r for r in M.freshness_summary(spark.createDataFrame(rows, schemas.DELAY_SAMPLES)).collect()}
    assert (out["low"].missed, out["low"].found_samples, out["low"].mean_ms, out["low"].p95_ms) == (1, 0, None, None)
    assert out["high"].found_samples == 0 and out["high"].min_ms is None
    log = spark.createDataFrame([(1, "run", "report_hit", 1, 0, 0, None, t)], schemas.REQUEST_LOG)
    row = M.latency_summary(log).collect()[0]
    assert (row.total, row.ok, row.p99_ms, row.mean_ms, row.verdict) == (1, 0, None, None, "degraded")


def test_rates_carry_across_days_and_gaps(spark):
    # Made-up counter readings: one series over three days with an empty day
    # between, repeated and same-time readings, and a null partition.
    d = dt.datetime
    rows = [
        ("r/raw_rows", d(2026, 4, 1, 23, 59, 50), None, 100),
        ("r/raw_rows", d(2026, 4, 1, 23, 59, 55), None, 150),
        ("r/raw_rows", d(2026, 4, 1, 23, 59, 55), None, 140),
        ("r/raw_rows", d(2026, 4, 2, 0, 0, 5), None, 250),
        ("r/raw_rows", d(2026, 4, 2, 0, 0, 5), None, 250),
        ("r/raw_rows", d(2026, 4, 4, 0, 0, 0), None, 10),
        ("r/offset", d(2026, 4, 2, 0, 0, 0), 1, 5),
    ]
    snaps = spark.createDataFrame(rows, schemas.COUNTER_SNAPSHOTS)
    got = [(r.ts, r.prev_ts, r.delta) for r in M.throughput_rates(snaps).orderBy("ts").collect()]
    assert got == [
        (d(2026, 4, 1, 23, 59, 55), d(2026, 4, 1, 23, 59, 50), 50),
        (d(2026, 4, 2, 0, 0, 5), d(2026, 4, 1, 23, 59, 55), 100),
        (d(2026, 4, 4, 0, 0, 0), d(2026, 4, 2, 0, 0, 5), -240),
    ]
    peak = M.peak_throughput(snaps).collect()
    assert len(peak) == 1 and peak[0].readings == 4 and peak[0].peak_rate == 10.0
