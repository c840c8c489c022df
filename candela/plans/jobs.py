"""Job-ledger jobs: fold, dead letters, lookups and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela import session as S
from candela.operators import bars as B
from candela.operators import jobs as J
from candela.sources.tables import TableSet, conform, read_written, write_table

LEDGER_COLUMNS = (
    "job_id", "job_type", "symbol", "time_bucket", "status", "retry_count", "duration_ms", "error_msg", "created_at", "updated_at"
)


def _dead(t: TableSet) -> DataFrame:
    return J.dead_letters(t.read("job_attempts"), B.trades_of_raw(t.read("raw_trades")), t.read("symbols"))


def job_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The attempt log folded to one ledger row per job, written as a table."""
    ledger = J.job_ledger(TableSet(spark, root).read("job_attempts"))
    out = S.new_run_dir(spark, "job_ledger")
    write_table(ledger, f"{out}/job_ledger")
    return spark.read.parquet(f"{out}/job_ledger").select(*LEDGER_COLUMNS)


def dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """The dead-letter set, written to the quarantine table."""
    out = S.new_run_dir(spark, "dead_letters")
    write_table(conform(_dead(TableSet(spark, root)), "quarantine"), f"{out}/quarantine")
    return read_written(spark, f"{out}/quarantine", "quarantine")


def purge_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Count the quarantined requests, then leave an empty quarantine table.

    The count is taken from a materialized copy written before the quarantine
    is emptied; the ledger is not read or changed.
    """
    out = S.new_run_dir(spark, "purge_dead_letters")
    q = f"{out}/quarantine_before"
    write_table(conform(_dead(TableSet(spark, root)), "quarantine"), q)
    purged = spark.read.parquet(q).agg(F.count(F.lit(1)).alias("purged"))
    write_table(purged, f"{out}/purged")
    emptied = spark.read.parquet(q).limit(0)
    write_table(conform(emptied, "quarantine"), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/purged").select("purged")


def find_job(spark: SparkSession, root: str, job_ids: tuple[str, ...] = ("no-such-job",)) -> DataFrame:
    """Ledger rows of the first recorded job and of the given ids."""
    runs = TableSet(spark, root).read("job_runs")
    first = runs.orderBy("id").limit(1).select("job_id")
    wanted = first.unionByName(spark.createDataFrame([(j,) for j in job_ids], "job_id string"))
    return J.find_job(runs, wanted)


def list_jobs(spark: SparkSession, root: str, status: str | None = "FAILED", page: int = 0, size: int = 20) -> DataFrame:
    """A page of the ledger filtered by status, newest first."""
    r = J.list_jobs(TableSet(spark, root).read("job_runs"), status, page, size)
    return r.select("rn", "job_id", "symbol", "time_bucket", "status", "retry_count", "duration_ms", "error_msg", "created_at")


def replay_candidates(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The newest successful job ids."""
    return J.replay_candidates(TableSet(spark, root).read("job_runs"), k)


def job_stats(spark: SparkSession, root: str) -> DataFrame:
    """One-row job dashboard."""
    t = TableSet(spark, root)
    return J.job_stats(t.read("job_runs"), t.read("job_attempts"), _dead(t))


def job_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Job count and mean duration per status."""
    return J.job_status_summary(TableSet(spark, root).read("job_runs"))


def attempt_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Attempt success rate and mean duration."""
    return J.attempt_metrics(TableSet(spark, root).read("job_attempts"))


def rebuilds_per_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild jobs per bucket, per symbol."""
    return J.rebuilds_per_bucket(TableSet(spark, root).read("job_runs"))


# Reference SQL (DuckDB, tables registered as views under their names).
_ATTEMPTS_SQL = "(select * from job_attempts qualify row_number() over (partition by attempt_seq) = 1)"
_DEAD_SQL = f"""
select job_id, job_type, symbol, time_bucket, retry_count, 'retries_exhausted' as reason
from {_ATTEMPTS_SQL} a where ok = false and retry_count >= 3
union all
select null, 'BUILD_STAGING_1M', symbol, time_bucket, 0, 'unknown_symbol'
from (select distinct upper(symbol) as symbol, date_trunc('minute', event_time) as time_bucket from raw_trades)
where symbol not in (select symbol from symbols)"""

DEAD_LETTERS_SQL = _DEAD_SQL

PURGE_DEAD_LETTERS_SQL = f"select count(*) as purged from ({_DEAD_SQL})"

JOB_LEDGER_SQL = f"""
with a as {_ATTEMPTS_SQL},
g as (select job_id,
        arg_max(job_type, attempt_seq) as job_type, arg_max(symbol, attempt_seq) as symbol,
        arg_max(time_bucket, attempt_seq) as time_bucket,
        arg_max(struct_pack(ok := ok), attempt_seq).ok as last_ok, arg_max(retry_count, attempt_seq) as retry_count,
        max(case when ok then attempt_seq end) as ok_seq,
        max(case when ok = false and retry_count >= 3 then attempt_seq end) as fail_seq,
        min("at") as created_at, max("at") as updated_at
      from a group by job_id)
select g.job_id, g.job_type, g.symbol, g.time_bucket,
       case when last_ok then 'SUCCESS' when last_ok is null then 'RUNNING'
            when g.retry_count >= 3 then 'FAILED' else 'RUNNING' end as status,
       g.retry_count, s.duration_ms,
       case when fail_seq is not null and (ok_seq is null or ok_seq < fail_seq) then left(e.error_msg, 500) end as error_msg,
       created_at, updated_at
from g left join a s on s.attempt_seq = g.ok_seq left join a e on e.attempt_seq = g.fail_seq"""

FIND_JOB_SQL = """
select * from job_runs where job_id in ((select job_id from job_runs order by id limit 1), 'no-such-job')"""

LIST_JOBS_SQL = """
select row_number() over (order by created_at desc, job_id) as rn, job_id, symbol, time_bucket, status,
       retry_count, duration_ms, error_msg, created_at
from job_runs where status = 'FAILED' order by created_at desc, job_id limit 20"""

REPLAY_CANDIDATES_SQL = """
select row_number() over (order by created_at desc, job_id) as rn, job_id
from job_runs where status = 'SUCCESS' order by created_at desc, job_id limit 10"""

JOB_STATUS_SUMMARY_SQL = """
select row_number() over (order by status) as rn, status, count(*) as jobs,
       cast(round(cast(sum(duration_ms) as decimal(38,6)) / count(duration_ms), 1) as double) as avg_duration_ms
from job_runs group by status"""

_ATTEMPT_COUNTS_SQL = f"""
select count(ok) as attempts, count(*) filter (where ok) as successes, count(*) filter (where ok = false) as failures,
       coalesce(100.0 * count(*) filter (where ok) / nullif(count(ok), 0), 0.0) as success_rate,
       coalesce(avg(case when ok then duration_ms end), 0.0) as mean_duration_ms
from {_ATTEMPTS_SQL} a"""

ATTEMPT_METRICS_SQL = f"""
select *, printf('%.2f%%', round(cast(success_rate as decimal(38,10)), 2)) as success_rate_text,
       printf('%.2fms', round(cast(mean_duration_ms as decimal(38,10)), 2)) as mean_duration_text
from ({_ATTEMPT_COUNTS_SQL})"""

JOB_STATS_SQL = f"""
select count(*) as total_jobs, count(*) filter (where status = 'SUCCESS') as success_jobs,
       count(*) filter (where status = 'FAILED') as failed_jobs,
       count(*) filter (where status = 'RUNNING') as running_jobs,
       (select success_rate from ({_ATTEMPT_COUNTS_SQL})) as success_rate,
       (select mean_duration_ms from ({_ATTEMPT_COUNTS_SQL})) as mean_duration_ms,
       (select count(*) from ({_DEAD_SQL})) as dead_letters
from job_runs"""

REBUILDS_PER_BUCKET_SQL = """
select symbol, sum(n) as jobs, count(*) as buckets, sum(n) / count(*) as jobs_per_bucket, max(n) as max_jobs
from (select symbol, time_bucket, count(*) as n from job_runs group by 1, 2) group by symbol"""
