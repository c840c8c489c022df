"""Rebuild jobs: the attempt log, the ledger, dead letters and job dashboards.

The attempt log is append-only; the ledger is its fold to one row per job.
Every statistic is computed from these tables, so it survives restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.numbers import round_half_up
from candela.functions.timecols import minute_start
from candela.operators.reports import page_of
from candela.operators.warehouse import orphan_buckets
from candela.schemas import JOB_TYPE_STAGING

MAX_RETRIES = 3
MAX_ERROR_LENGTH = 500


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """Attempts with rows logged twice counted once (copies share attempt_seq)."""
    return attempts.dropDuplicates(["attempt_seq"])


def _exhausted(ok: Column, retry: Column) -> Column:
    return (ok == F.lit(False)) & (retry >= MAX_RETRIES)


def job_ledger(attempts: DataFrame) -> DataFrame:
    """Fold attempts to one ledger row per job.

    Status follows the latest attempt: ok gives SUCCESS, running gives
    RUNNING, a failure with retries left stays RUNNING (a retry follows), and
    a failure at retry_count >= 3 is FAILED.  Duration is that of the latest
    success; the error is that of the latest final failure unless a success
    follows it, cut to 500 characters.
    """
    a = distinct_attempts(attempts).select(
        "job_id",
        "job_type",
        "symbol",
        "time_bucket",
        "attempt_seq",
        "retry_count",
        "ok",
        "duration_ms",
        F.substring("error_msg", 1, MAX_ERROR_LENGTH).alias("error_msg"),
        "at",
    )
    seq = F.col("attempt_seq")
    ok_seq = F.when(F.col("ok"), seq)
    fail_seq = F.when(_exhausted(F.col("ok"), F.col("retry_count")), seq)
    g = a.groupBy("job_id").agg(
        F.max_by(F.struct("job_type", "symbol", "time_bucket"), seq).alias("req"),
        F.max_by(F.struct("ok", "retry_count"), seq).alias("last"),
        F.max_by("duration_ms", ok_seq).alias("duration_ms"),
        F.max(ok_seq).alias("_ok_seq"),
        F.max(fail_seq).alias("_fail_seq"),
        F.max_by("error_msg", fail_seq).alias("_err"),
        F.min("at").alias("created_at"),
        F.max("at").alias("updated_at"),
    )
    last_ok = F.col("last.ok")
    status = (
        F.when(last_ok, F.lit("SUCCESS"))
        .when(last_ok.isNull(), F.lit("RUNNING"))
        .when(F.col("last.retry_count") >= MAX_RETRIES, F.lit("FAILED"))
        .otherwise(F.lit("RUNNING"))
    )
    err = F.when(
        F.col("_fail_seq").isNotNull() & (F.col("_ok_seq").isNull() | (F.col("_ok_seq") < F.col("_fail_seq"))),
        F.col("_err"),
    )
    return g.select(
        "job_id",
        "req.job_type",
        "req.symbol",
        "req.time_bucket",
        status.alias("status"),
        F.col("last.retry_count").alias("retry_count"),
        "duration_ms",
        err.alias("error_msg"),
        "created_at",
        "updated_at",
    )


def exhausted_attempts(attempts: DataFrame) -> DataFrame:
    """Quarantine rows for attempts that used up their retries (a request's fourth try)."""
    a = distinct_attempts(attempts).where(_exhausted(F.col("ok"), F.col("retry_count")))
    return a.select("job_id", "job_type", "symbol", "time_bucket", "retry_count", F.lit("retries_exhausted").alias("reason"))


def dead_letters(attempts: DataFrame, trades: DataFrame, symbols: DataFrame) -> DataFrame:
    """The dead-letter set: exhausted attempts plus buckets of unknown symbols."""
    buckets = trades.select("symbol", minute_start("event_time").alias("time_bucket"))
    return exhausted_attempts(attempts).unionByName(orphan_buckets(buckets, symbols))


def bucket_trade_counts(buckets: DataFrame, trades: DataFrame) -> DataFrame:
    """Number of trades in each (symbol, time_bucket) of ``buckets`` (0 when empty)."""
    b = buckets.select("symbol", "time_bucket").distinct()
    t = trades.select("symbol", minute_start("event_time").alias("time_bucket"))
    counts = t.join(b, ["symbol", "time_bucket"], "left_semi").groupBy("symbol", "time_bucket").agg(
        F.count(F.lit(1)).alias("trade_count")
    )
    return b.join(counts, ["symbol", "time_bucket"], "left").select(
        "symbol", "time_bucket", F.coalesce("trade_count", F.lit(0)).cast("bigint").alias("trade_count")
    )


def replay_outcomes(quarantine: DataFrame, trades: DataFrame, symbols: DataFrame) -> DataFrame:
    """Outcome of rebuilding each quarantined bucket with retries reset.

    ``loaded`` when the symbol is known and the bucket has trades, ``empty``
    when known without trades (a success), ``failed`` while the symbol is
    still unknown.
    """
    counts = bucket_trade_counts(quarantine, trades)
    known = symbols.select("symbol").distinct().withColumn("_known", F.lit(True))
    j = counts.join(known, "symbol", "left")
    outcome = (
        F.when(F.col("_known").isNull(), F.lit("failed"))
        .when(F.col("trade_count") > 0, F.lit("loaded"))
        .otherwise(F.lit("empty"))
    )
    return j.select("symbol", "time_bucket", "trade_count", outcome.alias("outcome"))


def replay_job_results(jobs: DataFrame, trades: DataFrame, symbols: DataFrame) -> DataFrame:
    """Rebuild result of each given ledger job under its own job id, retries reset."""
    j = jobs.select("job_id", "symbol", "time_bucket")
    counts = bucket_trade_counts(j, trades)
    known = symbols.select("symbol").distinct().withColumn("_known", F.lit(True))
    r = j.join(counts, ["symbol", "time_bucket"], "left").join(known, "symbol", "left")
    status = F.when(F.col("_known"), F.lit("SUCCESS")).otherwise(F.lit("FAILED"))
    return r.select(
        "job_id", "symbol", "time_bucket", "trade_count", status.alias("status"), F.lit(0).alias("retry_count")
    )


def find_job(runs: DataFrame, job_ids: DataFrame) -> DataFrame:
    """Ledger rows whose job_id equals a looked-up id exactly; unknown ids give nothing."""
    return runs.join(job_ids.select("job_id").distinct(), "job_id", "left_semi").select(*runs.columns)


def list_jobs(runs: DataFrame, status: str | None = None, page: int = 0, size: int = 20) -> DataFrame:
    """A page of ledger rows, newest created_at first, ties by job_id."""
    r = runs if status is None else runs.where(F.col("status") == status)
    return page_of(r, [F.desc("created_at"), F.asc("job_id")], F.to_date("created_at"), page, size)


def replay_candidates(runs: DataFrame, k: int = 10) -> DataFrame:
    """The k newest successful job ids."""
    return list_jobs(runs, "SUCCESS", 0, k).select("rn", "job_id")


def _attempt_counts(attempts: DataFrame) -> DataFrame:
    a = distinct_attempts(attempts)
    return a.agg(
        F.count_if(F.col("ok").isNotNull()).alias("attempts"),
        F.count_if(F.col("ok")).alias("successes"),
        F.count_if(F.col("ok") == F.lit(False)).alias("failures"),
        F.sum(F.when(F.col("ok"), F.col("duration_ms"))).alias("_dur_sum"),
        F.count(F.when(F.col("ok"), F.col("duration_ms"))).alias("_dur_n"),
    ).select(
        "attempts",
        "successes",
        "failures",
        F.coalesce(F.try_divide(F.col("successes") * 100.0, F.col("attempts")), F.lit(0.0)).alias("success_rate"),
        F.coalesce(F.try_divide(F.col("_dur_sum").cast("double"), F.col("_dur_n")), F.lit(0.0)).alias("mean_duration_ms"),
    )


def attempt_metrics(attempts: DataFrame) -> DataFrame:
    """Attempt-level success rate and mean duration, as numbers and display text."""
    m = _attempt_counts(attempts)
    return m.select(
        "*",
        F.format_string("%.2f%%", F.round("success_rate", 2)).alias("success_rate_text"),
        F.format_string("%.2fms", F.round("mean_duration_ms", 2)).alias("mean_duration_text"),
    )


def job_stats(runs: DataFrame, attempts: DataFrame, dead: DataFrame) -> DataFrame:
    """One-row dashboard: ledger counts by status, attempt rates, dead letters.

    The three parts are one-row aggregates combined as scalar subqueries.
    """
    m = _attempt_counts(attempts)
    dl = dead.agg(F.count(F.lit(1)))
    base = runs.agg(
        F.count(F.lit(1)).alias("total_jobs"),
        F.count_if(F.col("status") == "SUCCESS").alias("success_jobs"),
        F.count_if(F.col("status") == "FAILED").alias("failed_jobs"),
        F.count_if(F.col("status") == "RUNNING").alias("running_jobs"),
    )
    return base.select(
        "*",
        m.select("success_rate").scalar().alias("success_rate"),
        m.select("mean_duration_ms").scalar().alias("mean_duration_ms"),
        dl.scalar().alias("dead_letters"),
    )


def job_status_summary(runs: DataFrame) -> DataFrame:
    """Job count and mean duration (one decimal, half up) per status."""
    g = runs.groupBy("status").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.sum("duration_ms").alias("_s"),
        F.count("duration_ms").alias("_n"),
    )
    avg = round_half_up(F.try_divide(F.col("_s").cast("double"), F.col("_n")), 1)
    return g.select(
        F.row_number().over(Window.orderBy("status")).cast("bigint").alias("rn"), "status", "jobs", avg.alias("avg_duration_ms")
    )


def rebuilds_per_bucket(runs: DataFrame) -> DataFrame:
    """Per symbol: jobs, distinct buckets, jobs per bucket and the busiest bucket's jobs."""
    per_bucket = runs.groupBy("symbol", "time_bucket").agg(F.count(F.lit(1)).alias("_n"))
    g = per_bucket.groupBy("symbol").agg(
        F.sum("_n").cast("bigint").alias("jobs"),
        F.count(F.lit(1)).alias("buckets"),
        F.max("_n").alias("max_jobs"),
    )
    return g.select("symbol", "jobs", "buckets", (F.col("jobs") / F.col("buckets")).cast("double").alias("jobs_per_bucket"), "max_jobs")


def attempt_rows(requests: DataFrame, results: DataFrame, base_seq: Column, at: Column | None = None) -> DataFrame:
    """Attempt-log rows for processed rebuild requests.

    ``results`` carries job_id, ok, duration_ms and error_msg per request.
    ``base_seq`` is one past the largest attempt_seq already logged, so new
    attempts sort after every earlier one.
    """
    ts = at if at is not None else F.localtimestamp()
    r = requests.join(results, "job_id", "inner")
    return r.select(
        "job_id",
        F.coalesce("job_type", F.lit(JOB_TYPE_STAGING)).alias("job_type"),
        "symbol",
        "time_bucket",
        (base_seq + F.monotonically_increasing_id()).alias("attempt_seq"),
        F.coalesce("retry_count", F.lit(0)).cast("int").alias("retry_count"),
        "ok",
        "duration_ms",
        "error_msg",
        ts.cast("timestamp_ntz").alias("at"),
    )
