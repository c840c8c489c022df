"""Streaming jobs over a folder of tables, run to completion and restarted once.

Each job streams ``trade_msgs`` from the earliest record into a fresh store
under the shared work area, then starts the same query again on the same
checkpoint: the second run must find nothing new, which is what a restart
after a stop looks like.  The returned DataFrame reads the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela import session as S
from candela.operators.reports import latest_bars_per_symbol
from candela.sources.store import TableStore
from candela.sources.tables import TableSet
from candela.streaming.change_feed import FactFeed
from candela.streaming.trade_stream import TradeStreamJob, intake_totals, load_starting_state

WAREHOUSE_TABLES = ("raw_trades", "bar_stage", "bar_fact", "minute_dim", "symbols")


def _message_files(root: str) -> str:
    """Glob of the landed message files under a folder of tables.

    The file stream source watches a folder or a glob; a glob lets it pick up
    ``trade_msgs.parquet`` and any later files landed beside it.
    """
    return f"{root.rstrip('/')}/trade_msgs*.parquet"


def run_stream_job(
    spark: SparkSession, root: str, name: str, steps: tuple[str, ...], tables: tuple[str, ...] = ()
) -> TradeStreamJob:
    """Stream all landed messages into a fresh store that starts with ``tables``; the finished job."""
    run = S.new_run_dir(spark, name)
    store = TableStore(spark, f"{run}/tables")
    t = TableSet(spark, root)
    load_starting_state(store, {n: t.read(n) for n in tables})
    if "hot" in steps:
        store.initialize("hot_bars", latest_bars_per_symbol(t.read("bar_fact"), None))
    job = TradeStreamJob(spark, store, steps)
    for _ in range(2):
        job.run(_message_files(root), f"{run}/checkpoint")
    return job


def read_trade_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct landed message, read as a stream across a restart."""
    store = run_stream_job(spark, root, "read_trade_stream", ("messages",)).store
    return store.read_batches("trade_msgs")


def stream_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of rejected messages kept by the stream."""
    store = run_stream_job(spark, root, "stream_rejects", ("rejects",)).store
    return store.read_batches("rejected_messages")


def stream_ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running intake counters over the stream."""
    store = run_stream_job(spark, root, "stream_ingest_counts", ("counts",)).store
    return intake_totals(store)


def stream_raw_trades(spark: SparkSession, root: str) -> DataFrame:
    """The raw layer maintained by the stream, with rebuild requests and rejects per batch."""
    store = run_stream_job(spark, root, "stream_raw_trades", ("rejects", "raw"), ("raw_trades",)).store
    return store.read("raw_trades")


def stream_bars(spark: SparkSession, root: str) -> DataFrame:
    """The fact table maintained by the full streaming pipeline."""
    store = run_stream_job(spark, root, "stream_bars", ("rejects", "counts", "raw", "bars"), WAREHOUSE_TABLES).store
    return store.read("bar_fact").drop("created_at")


def refresh_latest_bars(spark: SparkSession, root: str) -> DataFrame:
    """The newest-twenty-per-symbol table kept current by the streaming pipeline."""
    store = run_stream_job(spark, root, "refresh_latest_bars", ("rejects", "raw", "bars", "hot"), WAREHOUSE_TABLES).store
    return store.read("hot_bars")


def fact_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every change of the fact table, per day of messages, as published for downstream copies."""
    run = S.new_run_dir(spark, "fact_change_feed")
    store = TableStore(spark, f"{run}/tables")
    t = TableSet(spark, root)
    load_starting_state(store, {n: t.read(n) for n in WAREHOUSE_TABLES})
    feed = FactFeed(TradeStreamJob(spark, store, ("raw", "bars")))
    for _ in range(2):
        feed.land(_message_files(root), f"{run}/checkpoint")
        feed.publish()
    return feed.read()
