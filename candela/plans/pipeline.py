"""The batch step shared by streaming, backfill, replay and the rebuild worker.

A batch of accepted trades (or a set of requested buckets) is applied to the
warehouse by recomputing every touched (symbol, minute) bucket from all of
its raw trades.  There is no watermark: a trade of any age updates its
bucket, and because high and low cannot be retracted from running state the
bar is always recomputed from the raw layer.  The step is a pure function of
(tables, new trades), so any split into batches gives the same tables.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.timecols import time_id
from candela.operators import bars as B
from candela.operators import warehouse as W
from candela.operators.jobs import MAX_RETRIES
from candela.operators.reports import latest_bars_per_symbol


@dataclass(frozen=True)
class Warehouse:
    """The warehouse tables as DataFrames."""

    raw: DataFrame
    stage: DataFrame
    fact: DataFrame
    dim: DataFrame
    symbols: DataFrame


@dataclass(frozen=True)
class StepResult:
    """Tables after a step, plus what the step produced along the way."""

    warehouse: Warehouse
    buckets: DataFrame
    bars: DataFrame
    quarantine: DataFrame


def bucket_bars(trades: DataFrame, buckets: DataFrame) -> DataFrame:
    """Minute bars (with exact average) of the named buckets, from all their trades."""
    return B.bars_of_buckets(B.trades_for_buckets(trades, buckets))


Materialize = Callable[[DataFrame], DataFrame]


def _keep(df: DataFrame) -> DataFrame:
    return df


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize a result reused by several writes in the shared checkpoint folder.

    A reliable checkpoint both avoids recomputing the result for every table
    written from it and cuts the lineage, so a lost executor does not send
    the job back to the raw input.
    """
    return df.checkpoint(eager=True)


def bars_with_retries(trades: DataFrame, buckets: DataFrame, materialize: Materialize) -> tuple[DataFrame, DataFrame]:
    """Minute bars of the named buckets, and quarantine rows of those that failed at every try.

    A bucket fails by itself: its bar tells the error, and only failed buckets are tried again.
    Their trades are looked up once for all tries.
    """
    tried = materialize(bucket_bars(trades, buckets))
    bars = tried.where(~W.bar_failed())
    failed = tried.where(W.bar_failed()).select("symbol", "time_bucket")
    for attempt in range(MAX_RETRIES):
        if failed.isEmpty():
            break
        if attempt == 0:
            trades = materialize(B.trades_for_buckets(trades, failed).select("event_id", "symbol", "price", "volume", "event_time"))
        tried = materialize(bucket_bars(trades, failed))
        bars = bars.unionByName(tried.where(~W.bar_failed()))
        failed = tried.where(W.bar_failed()).select("symbol", "time_bucket")
    return bars, W.quarantine_rows(failed, "retries_exhausted", MAX_RETRIES)


def rebuild_buckets(
    wh: Warehouse,
    buckets: DataFrame,
    mode: str = "refresh",
    drop_empty: bool = True,
    now: Column | None = None,
    materialize: Materialize = _keep,
    distinct: bool = False,
) -> StepResult:
    """Recompute staging, time rows and facts of the given (symbol, time_bucket) buckets.

    Only buckets of known symbols are written; the others become quarantine
    rows, as do those that fail at every try.  With ``drop_empty`` a bucket
    that has no trades left or fails loses its staging bar and fact (refresh
    mode only); otherwise it keeps them.  ``mode="insert_only"`` adds facts only for keys that have none.
    ``materialize`` is applied to the recomputed bars, which every output
    table reads.  Buckets that are known to be ``distinct``, and cheap to read
    again, are used as they are.
    """
    b = buckets.select("symbol", "time_bucket")
    if not distinct:
        b = materialize(b.distinct())
    known = b.join(wh.symbols.select("symbol"), "symbol", "left_semi")
    bars, failed = bars_with_retries(B.trades_of_raw(wh.raw), known, materialize)
    quarantine = W.orphan_buckets(b, wh.symbols).unionByName(failed)

    replaced = known if drop_empty else bars.select("symbol", "time_bucket")
    stage_kept = wh.stage.join(replaced, ["symbol", "time_bucket"], "left_anti")
    stage = stage_kept.unionByName(B.bars_as_staging(bars, now).select(*wh.stage.columns))

    dim = W.upsert_dim_time(wh.dim, bars.select(F.col("time_bucket").alias("ts")))

    facts_new = B.bars_as_facts(bars)
    if mode == "insert_only":
        fact = W.load_fact_bars(wh.fact, facts_new, "insert_only", now)
    else:
        replaced_keys = replaced.select("symbol", time_id("time_bucket").alias("time_id"))
        fact_kept = wh.fact.join(replaced_keys, ["symbol", "time_id"], "left_anti")
        ts = now if now is not None else F.localtimestamp()
        fact = fact_kept.unionByName(facts_new.withColumn("created_at", ts.cast("timestamp_ntz")).select(*wh.fact.columns))
    return StepResult(replace(wh, stage=stage, fact=fact, dim=dim), b, bars, quarantine)


def changed_symbols(bars: DataFrame, buckets: DataFrame) -> DataFrame:
    """Symbols whose facts a step may have changed."""
    return buckets.select("symbol").unionByName(bars.select("symbol")).distinct()


def refresh_hot_rows(hot: DataFrame, fact: DataFrame, symbols: DataFrame, n: int = 20) -> DataFrame:
    """The newest-n-per-symbol table with only the given symbols' rows recomputed."""
    s = symbols.select("symbol").distinct()
    kept = hot.join(s, "symbol", "left_anti")
    fresh = latest_bars_per_symbol(fact.join(s, "symbol", "left_semi"), None, n)
    return kept.unionByName(fresh.select(*hot.columns))


def advance_hot_rows(hot: DataFrame, fact: DataFrame, buckets: DataFrame, rebuilt: DataFrame, n: int = 20) -> DataFrame:
    """The newest-n-per-symbol table after some (symbol, time_bucket) buckets were rebuilt.

    ``rebuilt`` holds the facts those buckets have now, and ``hot`` was right
    before.  A symbol's new rows come from these two; only a symbol that lost
    a fact it had among its newest needs its older ones, from ``fact``.
    Buckets and rebuilt facts may be many, so they are cut down to the few that
    ``hot`` holds before they are compared with each other.
    """
    key = ["symbol", "time_id"]
    held = hot.select(key)
    changed = buckets.select("symbol").distinct()
    touched = buckets.select("symbol", time_id("time_bucket").alias("time_id")).join(held, key, "left_semi")
    lost = touched.join(rebuilt.select(key).join(held, key, "left_semi"), key, "left_anti").select("symbol").distinct().checkpoint(eager=True)
    columns = [c for c in hot.columns if c != "rn"]
    known = hot.join(changed, "symbol", "left_semi").join(touched, key, "left_anti").select(columns).unionByName(rebuilt.select(columns))
    if not lost.isEmpty():
        older = fact.join(lost, "symbol", "left_semi").select(columns)
        known = known.join(lost, "symbol", "left_anti").select(columns).unionByName(older)
    kept = hot.join(changed, "symbol", "left_anti")
    return kept.select(hot.columns).unionByName(latest_bars_per_symbol(known, None, n).select(hot.columns))
