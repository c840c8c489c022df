"""Recovery jobs: repair, resumed and replayed rebuilds, and symbols added late.

Each job writes the tables it changes under a fresh run folder in the shared
work area and returns the table the caller asked about.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela import session as S
from candela.functions.timecols import ts_of_time_id
from candela.operators import bars as B
from candela.operators import jobs as J
from candela.operators import warehouse as W
from candela.operators.reports import latest_bars_per_symbol
from candela.plans.pipeline import checkpointed, refresh_hot_rows
from candela.plans.streams import WAREHOUSE_TABLES, run_stream_job
from candela.plans.warehouse import FACT_COLUMNS, rebuild_and_write, replay_and_write
from candela.sources.store import days_of, on_days, write_days, write_partitioned
from candela.sources.tables import TableSet, write_table


def repair_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Find minutes whose staging bar or fact disagrees with the raw layer, and rebuild only those.

    Returns what was found before the repair.  Stored bars without trades are
    reported as unexpected and stay as they are.
    """
    t = TableSet(spark, root)
    stage, fact = t.read("bar_stage"), t.read("bar_fact")
    expected = B.ohlcv_bars(W.known_symbol_trades(B.trades_of_raw(t.read("raw_trades")), t.read("symbols"))).where(~W.bar_failed())
    wrong = ("stale", "missing", "unexpected")
    found = checkpointed(
        W.compare_bars(expected, stage, fact).where(F.col("stage_status").isin(*wrong) | F.col("fact_status").isin(*wrong))
    )
    bars = found.where("expected is not null").select(
        "symbol", ts_of_time_id("time_id").alias("time_bucket"), "expected.*", "stage_status", "fact_status"
    ).withColumnRenamed("n", "trade_count")
    for_stage, for_fact = bars.where("stage_status <> 'ok'"), bars.where("fact_status <> 'ok'")
    out = S.new_run_dir(spark, "repair_warehouse")
    days = checkpointed(days_of(bars))
    write_partitioned(W.upsert_staging_bars(on_days(stage, "bar_stage", days), for_stage), out, "bar_stage")
    write_partitioned(W.upsert_dim_time(t.read("minute_dim"), bars.select(F.col("time_bucket").alias("ts"))), out, "minute_dim")
    loaded = W.load_fact_bars(on_days(fact, "bar_fact", days), B.bars_as_facts(for_fact), "refresh")
    repaired = write_days(fact, loaded, days, out, "bar_fact")
    write_table(refresh_hot_rows(latest_bars_per_symbol(fact, None), repaired, for_fact.select("symbol")), f"{out}/hot_bars")
    return found.select("symbol", "time_id", "stage_status", "fact_status", F.col("expected.n").alias("trade_count"))


def replay_jobs_by_id(spark: SparkSession, root: str, job_ids: DataFrame | None = None) -> DataFrame:
    """Rebuild the buckets of the named jobs, whatever their status, and report ids the ledger lacks.

    ``job_ids`` has a column ``job_id``; by default it names every job of the
    ledger and the attempt log.  Replaying again gives the same tables.
    """
    t = TableSet(spark, root)
    runs = t.read("job_runs")
    if job_ids is None:
        job_ids = runs.select("job_id").unionByName(t.read("job_attempts").select("job_id"))
    ids = job_ids.select("job_id").distinct()
    named = runs.join(ids, "job_id", "left_semi").dropDuplicates(["job_id"])
    results = replay_and_write(t, named, S.new_run_dir(spark, "replay_jobs_by_id"))
    found = results.withColumn("found", F.lit(True))
    return ids.join(found, "job_id", "left").select(
        "job_id", F.coalesce("found", F.lit(False)).alias("found"), "symbol", "time_bucket", "trade_count", "status", "retry_count"
    )


def resume_open_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Run again every job that a stopped worker left running; the whole ledger afterwards.

    A resumed job succeeds, also without trades, unless its symbol is unknown;
    then it fails at once and its bucket is quarantined.
    """
    t = TableSet(spark, root)
    runs = t.read("job_runs")
    running = runs.where(F.col("status") == "RUNNING")
    out = S.new_run_dir(spark, "resume_open_jobs")
    started = time.monotonic()
    rebuild_and_write(t, running.select("symbol", "time_bucket"), out)
    elapsed = int((time.monotonic() - started) * 1000)
    results = J.replay_job_results(running.withColumn("job_id", F.col("id")), B.trades_of_raw(t.read("raw_trades")), t.read("symbols"))
    new = results.select(F.col("job_id").alias("id"), F.col("status").alias("_status"), "trade_count")
    resumed = F.col("_status").isNotNull()
    values = {
        "status": F.col("_status"),
        "duration_ms": F.lit(elapsed).cast("bigint"),
        "error_msg": F.when(F.col("_status") == "FAILED", F.lit("unknown symbol")),
        "updated_at": F.localtimestamp(),
    }
    merged = runs.join(new, "id", "left").withColumns({c: F.when(resumed, v).otherwise(F.col(c)) for c, v in values.items()})
    columns = list(runs.columns)
    columns.insert(columns.index("retry_count") + 1, "trade_count")
    write_table(merged.select(*columns), f"{out}/job_runs")
    return spark.read.parquet(f"{out}/job_runs")


def onboard_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Stream all messages, add the traded symbols the dimension lacks, and load their held-back bars.

    Returns the facts of the new symbols.  Their minutes from before the
    stream are loaded too, and their buckets leave the stream's quarantine.
    """
    job = run_stream_job(spark, root, "onboard_symbols", ("rejects", "counts", "raw", "bars"), WAREHOUSE_TABLES)
    store = job.store
    traded = B.trades_of_raw(store.read("raw_trades"))
    known = store.read("symbols")
    new = checkpointed(traded.select("symbol").distinct().join(known.select("symbol"), "symbol", "left_anti"))
    store.initialize("symbols", W.seed_dim_symbol(known, new))
    job.replay_quarantine(B.minute_buckets(traded.join(new, "symbol", "left_semi")))
    return store.read("bar_fact").join(new, "symbol", "left_semi").select(*FACT_COLUMNS)
