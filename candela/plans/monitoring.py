"""Health and load-test report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.operators import ingest as I
from candela.operators import monitoring as M
from candela.operators import warehouse as W
from candela.plans.intake import DECODED_MESSAGES_SQL
from candela.sources.tables import TableSet


def layer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the raw, staging and fact layers."""
    t = TableSet(spark, root)
    return M.layer_counts({n: t.read(n) for n in ("raw_trades", "bar_stage", "bar_fact")})


def layer_integrity(spark: SparkSession, root: str) -> DataFrame:
    """Counts of four layers with a note each."""
    t = TableSet(spark, root)
    return M.layer_integrity(t.read("raw_trades"), t.read("bar_stage"), t.read("bar_fact"), t.read("job_runs"))


def layer_sync(spark: SparkSession, root: str) -> DataFrame:
    """Whether staging and fact hold the same number of bars."""
    t = TableSet(spark, root)
    return W.layer_sync(t.read("bar_stage"), t.read("bar_fact"))


def latency_summary(spark: SparkSession, root: str) -> DataFrame:
    """Load-test summary per run, phase and level."""
    return M.latency_summary(TableSet(spark, root).read("request_log"))


def breaking_point(spark: SparkSession, root: str) -> DataFrame:
    """First breaking concurrency level of each run and phase."""
    return M.breaking_point(M.latency_summary(TableSet(spark, root).read("request_log")))


def approx_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate latency percentiles per phase and level."""
    return M.approx_latency_percentiles(TableSet(spark, root).read("request_log"))


def freshness_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-stage summary of freshness probes."""
    return M.freshness_summary(TableSet(spark, root).read("delay_samples"))


def bar_freshness(spark: SparkSession, root: str) -> DataFrame:
    """How long after its minute each staging bar was written, per day."""
    return M.bar_freshness(TableSet(spark, root).read("bar_stage"))


def throughput_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rows per second between consecutive counter readings."""
    return M.throughput_rates(TableSet(spark, root).read("counter_snapshots"))


def peak_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Peak rate of each counter series."""
    return M.peak_throughput(TableSet(spark, root).read("counter_snapshots"))


def backlog_trend(spark: SparkSession, root: str) -> DataFrame:
    """Consumer lag over time with its trend."""
    return M.backlog_trend(TableSet(spark, root).read("counter_snapshots"))


def arrival_lateness(spark: SparkSession, root: str) -> DataFrame:
    """How late accepted trades reach the broker, per event day."""
    msgs = TableSet(spark, root).read("trade_msgs")
    acc = I.accepted_trades(msgs, keep=("msg_id", "broker_ts")).dropDuplicates(["msg_id"])
    return M.arrival_lateness(acc)


def approx_distinct_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buckets touched per event day."""
    acc = I.validate_trades(TableSet(spark, root).read("trade_msgs"))
    return M.approx_distinct_buckets(acc)


# Reference SQL (DuckDB, tables registered as views under their names).
LAYER_COUNTS_SQL = """
select 'raw_trades' as layer, count(*) as rows from raw_trades
union all select 'bar_stage', count(*) from bar_stage
union all select 'bar_fact', count(*) from bar_fact"""

LAYER_INTEGRITY_SQL = """
select 'raw_trades' as layer, count(*) as rows, '-' as note from raw_trades
union all select 'bar_stage', count(*), cast(count(distinct symbol) as varchar) || ' symbols' from bar_stage
union all select 'bar_fact', count(*), cast(count(distinct symbol) as varchar) || ' symbols' from bar_fact
union all select 'job_runs', count(*),
  cast(count(*) filter (where status = 'SUCCESS') as varchar) || '/' || cast(count(*) as varchar) || ' success'
  from job_runs"""

LAYER_SYNC_SQL = """
select (select count(*) from bar_stage) as stage_rows, (select count(*) from bar_fact) as fact_rows,
       (select count(*) from bar_stage) = (select count(*) from bar_fact) as in_sync"""

LATENCY_SUMMARY_SQL = """
with c as (
  select run_id, phase, level, count(*) as total,
         count(*) filter (where (phase = 'ingest' and status_code = 202)
                             or (phase in ('report_hit', 'report_miss') and status_code = 200)) as ok
  from request_log group by 1, 2, 3),
v as (
  select run_id, phase, level, latency_ms,
         row_number() over (partition by run_id, phase, level order by latency_ms) as rk,
         count(*) over (partition by run_id, phase, level) as n
  from request_log where latency_ms is not null),
s as (
  select run_id, phase, level, min(latency_ms) as min_ms, avg(latency_ms) as mean_ms, max(latency_ms) as max_ms,
         max(case when rk = greatest(1, (n * 95) // 100) then latency_ms end) as p95_ms,
         max(case when rk = greatest(1, (n * 99) // 100) then latency_ms end) as p99_ms
  from v group by 1, 2, 3),
j as (
  select c.*, total - ok as errors, floor((total - ok) * 10000 / total) / 100.0 as error_pct,
         floor(total * 10 / 20) / 10.0 as rps, min_ms, mean_ms, p95_ms, p99_ms, max_ms
  from c left join s using (run_id, phase, level))
select run_id, phase, level, total, ok, errors, error_pct, rps, min_ms, mean_ms, p95_ms, p99_ms, max_ms,
  case when phase = 'ingest' then
         case when error_pct > 5 or coalesce(p99_ms > 1000, false) then 'break'
              when error_pct > 1 or coalesce(p99_ms > 500, false) then 'warn' else 'ok' end
       when phase = 'report_hit' then
         case when error_pct > 1 or coalesce(p99_ms > 200, false) then 'degraded' else 'ok' end
       when phase = 'report_miss' then
         case when error_pct > 1 or coalesce(p99_ms > 1000, false) then 'degraded' else 'ok' end
  end as verdict
from j"""

BREAKING_POINT_SQL = f"""
with v as ({LATENCY_SUMMARY_SQL}),
b as (select run_id, phase, count(*) as levels,
             min(case when verdict in ('break', 'degraded') then level end) as break_level
      from v group by 1, 2)
select b.run_id, b.phase, b.levels, b.break_level,
       max(case when v.verdict = 'ok' and (b.break_level is null or v.level < b.break_level) then v.level end)
         as last_good_level
from b join v using (run_id, phase) group by 1, 2, 3, 4"""


def _upper95_stats_sql(source: str, key: str, value: str) -> str:
    return f"""
select {key}, min({value}) as min_ms, avg({value}) as mean_ms, max({value}) as max_ms,
       max(case when rk = (n * 95) // 100 + 1 then {value} end) as p95_ms
from (select {key}, {value}, row_number() over (partition by {key} order by {value}) as rk,
             count(*) over (partition by {key}) as n from {source} where {value} is not null)
group by {key}"""


FRESHNESS_SUMMARY_SQL = f"""
with c as (select stage, count(*) filter (where found and e2e_ms is not null) as found_samples,
                  count(*) filter (where found = false) as missed from delay_samples group by stage),
s as ({_upper95_stats_sql("(select * from delay_samples where found and e2e_ms is not null)", "stage", "e2e_ms")})
select stage, found_samples, missed, min_ms, mean_ms, p95_ms, max_ms from c left join s using (stage)"""

BAR_FRESHNESS_SQL = f"""
with d as (select cast(time_bucket as date) as day,
                  epoch_ms(created_at) - epoch_ms(time_bucket + interval 1 minute) as delay_ms from bar_stage),
s as ({_upper95_stats_sql("d", "day", "delay_ms")})
select day, (select count(*) from d where d.day = s.day) as bars, min_ms, mean_ms, p95_ms, max_ms from s"""

_READINGS_SQL = "(select series, partition, ts, max(value) as value from counter_snapshots group by 1, 2, 3)"

THROUGHPUT_RATES_SQL = f"""
select * from (
  select series, partition, ts, lag(ts) over w as prev_ts, value - lag(value) over w as delta,
         (value - lag(value) over w) / ((epoch_us(ts) - epoch_us(lag(ts) over w)) / 1e6) as rate
  from {_READINGS_SQL} r window w as (partition by series, partition order by ts))
where prev_ts is not null"""

PEAK_THROUGHPUT_SQL = f"""
select series, partition, max(rate) as peak_rate, arg_min(ts, (-rate, ts)) as peak_ts, count(*) + 1 as readings
from ({THROUGHPUT_RATES_SQL}) group by 1, 2"""

BACKLOG_TREND_SQL = f"""
with r as (select regexp_extract(series, '^(.*)/[^/]*$', 1) as run, regexp_extract(series, '/([^/]*)$', 1) as metric,
                  partition, ts, value from {_READINGS_SQL} x),
p as (select run, ts, partition, max(case when metric = 'topic_end_offset' then value end) as e,
             max(case when metric = 'group_offset' then value end) as g
      from r where metric in ('topic_end_offset', 'group_offset') group by 1, 2, 3),
l as (select run, ts, cast(sum(e - g) as bigint) as lag from p where e is not null and g is not null group by 1, 2)
select run, ts, lag, lag - lag(lag) over (partition by run order by ts) as change,
       case when lag - lag(lag) over (partition by run order by ts) is null then 'stable'
            when lag - lag(lag) over (partition by run order by ts) > 500 then 'critical'
            when lag - lag(lag) over (partition by run order by ts) > 50 then 'growing'
            when lag - lag(lag) over (partition by run order by ts) < -50 then 'shrinking' else 'stable' end as trend
from l"""

ARRIVAL_LATENESS_SQL = DECODED_MESSAGES_SQL + """,
v as (select cast(event_time as date) as day,
             cast(trunc((epoch_us(broker_ts) - epoch_us(event_time)) / 1000) as bigint) as lateness_ms
      from r where reason is null),
s as (select day, lateness_ms, row_number() over (partition by day order by lateness_ms) as rk,
             count(*) over (partition by day) as n from v)
select day, count(*) as trades, min(lateness_ms) as min_ms,
       max(case when rk = (n * 95) // 100 + 1 then lateness_ms end) as p95_ms, max(lateness_ms) as max_ms,
       count(*) filter (where lateness_ms > 3600000) as over_hour
from s group by day"""
