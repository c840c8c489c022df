"""Warehouse jobs: loads, rebuilds, replays and resets over a folder of tables.

Jobs that change tables write them under a fresh run folder in the shared work
area and return the table the caller asked about.  A job that rebuilds some
buckets writes only the days these lie on; the other days stay where they are.
"""

from __future__ import annotations

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela import session as S
from candela.functions.timecols import minute_start
from candela.operators import bars as B
from candela.operators import ingest as I
from candela.operators import jobs as J
from candela.operators import warehouse as W
from candela.plans.pipeline import StepResult, Warehouse, changed_symbols, checkpointed, rebuild_buckets, refresh_hot_rows
from candela.operators.reports import latest_bars_per_symbol
from candela.sources.store import days_of, on_days, write_days, write_partitioned
from candela.sources.tables import TableSet, conform, empty, read_written, write_table

FACT_COLUMNS = ("symbol", "time_id", "avg_price", "max_price", "min_price", "open_price", "close_price", "total_volume", "trade_count")
STAGE_COLUMNS = ("symbol", "time_bucket", "open_price", "close_price", "high_price", "low_price", "total_volume", "event_count")


def _warehouse(t: TableSet) -> Warehouse:
    return Warehouse(t.read("raw_trades"), t.read("bar_stage"), t.read("bar_fact"), t.read("minute_dim"), t.read("symbols"))


def _new_bars(t: TableSet) -> DataFrame:
    trades = W.known_symbol_trades(B.trades_of_raw(t.read("raw_trades")), t.read("symbols"))
    return B.ohlcv_bars(trades).where(~W.bar_failed())


def upsert_staging_bars(spark: SparkSession, root: str) -> DataFrame:
    """Staging merged with bars recomputed from all raw trades of known symbols."""
    t = TableSet(spark, root)
    merged = W.upsert_staging_bars(t.read("bar_stage"), _new_bars(t))
    return write_partitioned(merged, S.new_run_dir(spark, "upsert_staging_bars"), "bar_stage")


def upsert_dim_time(spark: SparkSession, root: str) -> DataFrame:
    """The time dimension with every traded minute added."""
    t = TableSet(spark, root)
    minutes = t.read("raw_trades").select(minute_start("event_time").alias("ts"))
    return W.upsert_dim_time(t.read("minute_dim"), minutes)


def _load(spark: SparkSession, root: str, mode: str) -> DataFrame:
    t = TableSet(spark, root)
    loaded = W.load_fact_bars(t.read("bar_fact"), B.bars_as_facts(_new_bars(t)), mode)
    return write_partitioned(loaded, S.new_run_dir(spark, f"load_fact_bars_{mode}"), "bar_fact")


def load_fact_bars(spark: SparkSession, root: str) -> DataFrame:
    """Facts after loading recomputed bars in refresh mode, written partitioned by date."""
    return _load(spark, root, "refresh")


def load_fact_bars_insert_only(spark: SparkSession, root: str) -> DataFrame:
    """Facts after loading recomputed bars with existing facts left frozen."""
    return _load(spark, root, "insert_only")


def new_facts(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed bars that have no fact yet."""
    t = TableSet(spark, root)
    return W.new_facts(t.read("bar_fact"), B.bars_as_facts(_new_bars(t)))


def seed_dim_symbol(spark: SparkSession, root: str) -> DataFrame:
    """The symbol dimension seeded with every traded symbol."""
    t = TableSet(spark, root)
    seen = B.trades_of_raw(t.read("raw_trades")).select("symbol")
    return W.seed_dim_symbol(t.read("symbols"), seen)


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Every traded bucket marked loadable or orphaned."""
    t = TableSet(spark, root)
    buckets = B.trades_of_raw(t.read("raw_trades")).select("symbol", minute_start("event_time").alias("time_bucket"))
    return W.check_references(buckets, t.read("symbols"), t.read("minute_dim"))


def orphan_trades(spark: SparkSession, root: str) -> DataFrame:
    """Stored trades of unknown symbols, per symbol."""
    t = TableSet(spark, root)
    return W.orphan_trades(B.trades_of_raw(t.read("raw_trades")), t.read("symbols"))


def stage_fact_drift(spark: SparkSession, root: str) -> DataFrame:
    """Minutes where staging and fact disagree."""
    t = TableSet(spark, root)
    return W.stage_fact_drift(t.read("bar_stage"), t.read("bar_fact"))


def reset_layers(spark: SparkSession, root: str) -> DataFrame:
    """Copies of the six tables with raw, staging, fact and time emptied; their row counts."""
    t = TableSet(spark, root)
    out = S.new_run_dir(spark, "reset_layers")
    emptied = ("raw_trades", "bar_stage", "bar_fact", "minute_dim")
    kept = ("symbols", "job_runs")
    for name in emptied:
        write_table(t.read(name).limit(0), f"{out}/{name}")
    for name in kept:
        write_table(t.read(name), f"{out}/{name}")
    parts = [
        read_written(spark, f"{out}/{n}", n).agg(F.count(F.lit(1)).alias("rows_after")).select(F.lit(n).alias("table_name"), "rows_after")
        for n in emptied + kept
    ]
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


def rebuild_all_bars(spark: SparkSession, root: str) -> DataFrame:
    """Recompute staging, time rows and facts from the whole raw layer.

    Staging holds bars of known symbols, the time dimension gains every traded
    minute, the fact table is overwritten, and buckets of unknown symbols are
    quarantined.
    """
    t = TableSet(spark, root)
    wh = _warehouse(t)
    out = S.new_run_dir(spark, "rebuild_all_bars")
    trades = B.trades_of_raw(wh.raw)
    buckets = trades.select("symbol", minute_start("event_time").alias("time_bucket")).distinct()
    fresh = Warehouse(wh.raw, empty(spark, "bar_stage"), empty(spark, "bar_fact"), wh.dim, wh.symbols)
    res = rebuild_buckets(fresh, buckets, "refresh", True, materialize=checkpointed)
    write_partitioned(res.warehouse.stage, out, "bar_stage")
    write_partitioned(res.warehouse.dim, out, "minute_dim")
    write_table(conform(res.quarantine, "quarantine"), f"{out}/quarantine")
    fact = write_partitioned(res.warehouse.fact, out, "bar_fact")
    return fact.select(*FACT_COLUMNS)


def apply_late_trades(spark: SparkSession, root: str) -> DataFrame:
    """Apply all landed messages as one batch in insert-only mode; staging afterwards."""
    t = TableSet(spark, root)
    wh = _warehouse(t)
    accepted = checkpointed(I.accepted_trades(t.read("trade_msgs")))
    buckets = checkpointed(I.touched_buckets(accepted, wh.raw))
    days = checkpointed(days_of(buckets))
    out = S.new_run_dir(spark, "apply_late_trades")
    # Stored versions lie in touched buckets too, so these days are all that the merge can change.
    raw = write_partitioned(I.merge_raw(on_days(wh.raw, "raw_trades", days), I.latest_versions(accepted, "msg_id")), out, "raw_trades")
    res = rebuild_buckets(replace(_bars_on(wh, days), raw=raw), buckets, "insert_only", drop_empty=False, materialize=checkpointed)
    write_partitioned(res.warehouse.dim, out, "minute_dim")
    write_partitioned(res.warehouse.fact, out, "bar_fact")
    return write_days(wh.stage, res.warehouse.stage, days, out, "bar_stage").select(*STAGE_COLUMNS)


def process_rebuild_requests(spark: SparkSession, root: str) -> DataFrame:
    """Worker job: rebuild every bucket requested by the ledger's jobs, in refresh mode.

    A bucket without trades changes nothing and counts as a success; buckets
    of unknown symbols write nothing and are quarantined.  Each job's attempt
    is logged and its ledger row updated; hot rows of changed symbols are
    refreshed.
    """
    t = TableSet(spark, root)
    runs = t.read("job_runs")
    started = time.monotonic()
    out = S.new_run_dir(spark, "process_rebuild_requests")
    res, fact = rebuild_and_write(t, runs.select("symbol", "time_bucket"), out)
    elapsed = int((time.monotonic() - started) * 1000)
    _record_jobs(spark, t, runs, res.quarantine, out, elapsed)
    hot = latest_bars_per_symbol(t.read("bar_fact"), None)
    write_table(refresh_hot_rows(hot, fact, changed_symbols(res.bars, res.buckets)), f"{out}/hot_bars")
    return fact.select(*FACT_COLUMNS)


def _record_jobs(spark: SparkSession, t: TableSet, jobs: DataFrame, quarantine: DataFrame, out: str, duration_ms: int) -> None:
    """Log one attempt per processed job and write the ledger with its outcome.

    A job whose bucket is quarantined cannot succeed later by itself, so its
    attempt counts as the last one and the job as failed.
    """
    held = quarantine.select("symbol", "time_bucket", F.regexp_replace("reason", "_", " ").alias("error_msg"))
    r = jobs.select("job_id", "job_type", "symbol", "time_bucket").join(held, ["symbol", "time_bucket"], "left")
    ok = F.col("error_msg").isNull()
    results = r.select("job_id", ok.alias("ok"), F.when(ok, F.lit(duration_ms).cast("bigint")).alias("duration_ms"), "error_msg")
    log = t.read("job_attempts")
    base = log.agg(F.coalesce(F.max("attempt_seq"), F.lit(-1)) + 1).scalar()
    tries = F.when(ok, F.lit(0)).otherwise(F.lit(J.MAX_RETRIES)).alias("retry_count")
    attempts = J.attempt_rows(r.select("job_id", "job_type", "symbol", "time_bucket", tries), results, base)
    write_table(attempts, f"{out}/job_attempts_added")
    changed = J.job_ledger(spark.read.parquet(f"{out}/job_attempts_added"))
    new = ["status", "retry_count", "duration_ms", "error_msg"]
    updates = changed.select("job_id", F.struct(*new).alias("_new"))
    merged = t.read("job_runs").join(updates, "job_id", "left")
    write_table(
        merged.select(*[
            F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) if c in new else F.col(c)
            for c in t.read("job_runs").columns
        ]),
        f"{out}/job_runs",
    )


def replay_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every quarantined bucket with retries reset; report each outcome.

    Loaded buckets get staging bars and facts; buckets that succeed (loaded or
    empty) leave the quarantine; still-unknown symbols stay quarantined.
    """
    t = TableSet(spark, root)
    trades = B.trades_of_raw(t.read("raw_trades"))
    dead = J.dead_letters(t.read("job_attempts"), trades, t.read("symbols"))
    out = S.new_run_dir(spark, "replay_dead_letters")
    write_table(conform(dead, "quarantine"), f"{out}/quarantine_before")
    quarantine = read_written(spark, f"{out}/quarantine_before", "quarantine")
    outcomes = J.replay_outcomes(quarantine, trades, t.read("symbols"))
    write_table(outcomes, f"{out}/replay_outcomes")
    outcomes = spark.read.parquet(f"{out}/replay_outcomes")
    loaded = outcomes.where(F.col("outcome") == "loaded").select("symbol", "time_bucket")
    rebuild_and_write(t, loaded, out)
    still = quarantine.join(outcomes.where(F.col("outcome") == "failed").select("symbol", "time_bucket"), ["symbol", "time_bucket"], "left_semi")
    write_table(still, f"{out}/quarantine")
    summary = outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("buckets"))
    write_table(summary, f"{out}/replay_summary")
    return outcomes.select("symbol", "time_bucket", "trade_count", "outcome")


def replay_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the buckets of failed ledger jobs under their own job ids.

    Replaying twice gives the same rows and bars: the rebuild is a pure
    recompute from raw, and the ledger update keys on job_id.
    """
    t = TableSet(spark, root)
    failed = t.read("job_runs").where(F.col("status") == "FAILED")
    return replay_and_write(t, failed, S.new_run_dir(spark, "replay_jobs"))


def _bars_on(wh: Warehouse, days: DataFrame) -> Warehouse:
    """The warehouse with only the staging bars and facts of some days."""
    return replace(wh, stage=on_days(wh.stage, "bar_stage", days), fact=on_days(wh.fact, "bar_fact", days))


def rebuild_and_write(t: TableSet, buckets: DataFrame, out: str) -> tuple[StepResult, DataFrame]:
    """Rebuild the named buckets; returns the step's result and the whole fact table.

    Writes staging bars and facts of the buckets' days, the minutes and the
    buckets of unknown symbols to ``out``.
    """
    wh = _warehouse(t)
    days = checkpointed(days_of(buckets))
    res = rebuild_buckets(_bars_on(wh, days), buckets, "refresh", drop_empty=False, materialize=checkpointed)
    write_partitioned(res.warehouse.stage, out, "bar_stage")
    write_partitioned(res.warehouse.dim, out, "minute_dim")
    write_table(conform(res.quarantine, "quarantine"), f"{out}/quarantine")
    return res, write_days(wh.fact, res.warehouse.fact, days, out, "bar_fact")


def replay_and_write(t: TableSet, jobs: DataFrame, out: str) -> DataFrame:
    """Rebuild the buckets of ledger jobs, write the tables and the ledger to ``out``; the result of each job."""
    results = J.replay_job_results(jobs, B.trades_of_raw(t.read("raw_trades")), t.read("symbols"))
    write_table(results, f"{out}/replay_results")
    results = t.spark.read.parquet(f"{out}/replay_results")
    rebuild_and_write(t, jobs.select("symbol", "time_bucket"), out)
    runs = t.read("job_runs")
    upd = results.select("job_id", F.col("status").alias("_st"), F.col("retry_count").alias("_rc"))
    ledger = runs.join(upd, "job_id", "left").select(
        *[
            F.coalesce("_st", "status").alias("status") if c == "status"
            else F.coalesce("_rc", "retry_count").alias("retry_count") if c == "retry_count"
            else F.col(c)
            for c in runs.columns
        ]
    )
    write_table(ledger, f"{out}/job_runs")
    return results.select("job_id", "symbol", "time_bucket", "trade_count", "status", "retry_count")


# Reference SQL (DuckDB, tables registered as views under their names).
_TRADES_SQL = "(select event_id, upper(symbol) as symbol, price, volume, event_time from raw_trades)"
_AVG_SQL = (
    "cast(cast((2 * cast(sum(price) * 10000 as hugeint) + count(*)) // (2 * count(*)) as decimal(18,0)) * 0.0001"
    " as decimal(18,4))"
)
_NEW_FACTS_SQL = f"""
select symbol, epoch_ms(date_trunc('minute', event_time)) // 60000 as time_id, {_AVG_SQL} as avg_price,
       max(price) as max_price, min(price) as min_price,
       first(price order by event_time, event_id) as open_price,
       last(price order by event_time, event_id) as close_price,
       cast(sum(volume) as bigint) as total_volume, count(*) as trade_count
from {_TRADES_SQL} t where symbol in (select symbol from symbols) group by 1, 2"""

REBUILD_ALL_BARS_SQL = _NEW_FACTS_SQL

NEW_FACTS_SQL = f"""
select * from ({_NEW_FACTS_SQL}) n
where not exists (select 1 from bar_fact f where f.symbol = n.symbol and f.time_id = n.time_id)"""

CHECK_REFERENCES_SQL = f"""
select symbol, time_bucket, time_id,
       (reason is null) as loadable, reason
from (select b.*, case when b.symbol not in (select symbol from symbols) then 'unknown_symbol'
                        when b.time_id not in (select time_id from minute_dim) then 'unknown_minute' end as reason
      from (select distinct symbol, date_trunc('minute', event_time) as time_bucket,
                   epoch_ms(date_trunc('minute', event_time)) // 60000 as time_id from {_TRADES_SQL} t) b)"""

ORPHAN_TRADES_SQL = f"""
select symbol, count(*) as trades, cast(sum(volume) as bigint) as volume, min(event_time) as first_time,
       max(event_time) as last_time, count(distinct date_trunc('minute', event_time)) as buckets
from {_TRADES_SQL} t where symbol not in (select symbol from symbols) group by symbol"""

UPSERT_DIM_TIME_SQL = f"""
select * from minute_dim
union all
select time_id, ts, minute(ts), hour(ts), day(ts), month(ts), year(ts)
from (select distinct epoch_ms(date_trunc('minute', event_time)) // 60000 as time_id,
             date_trunc('minute', event_time) as ts from raw_trades)
where time_id not in (select time_id from minute_dim)"""

STAGE_FACT_DRIFT_SQL = """
with s as (select symbol, epoch_ms(time_bucket) // 60000 as time_id, open_price, close_price, high_price,
                  low_price, total_volume, event_count from bar_stage),
j as (select coalesce(s.symbol, f.symbol) as symbol, coalesce(s.time_id, f.time_id) as time_id,
             case when f.symbol is null then 'stage_only' when s.symbol is null then 'fact_only'
                  when s.open_price <> f.open_price or s.close_price <> f.close_price
                    or s.high_price <> f.max_price or s.low_price <> f.min_price
                    or s.total_volume <> f.total_volume or s.event_count <> f.trade_count then 'differs' end as status,
             s.event_count as stage_count, f.trade_count as fact_count
      from s full outer join bar_fact f on s.symbol = f.symbol and s.time_id = f.time_id)
select * from j where status is not null"""
