"""Star-schema maintenance: staging bars, the time and symbol dimensions, facts.

Upserts are anti-joins plus unions on the table key, which Spark plans as
shuffle or broadcast joins by measured size.  The dimensions are small by
construction (one row per listed symbol; one row per traded minute), so
joins against them are left to the planner's size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.timecols import calendar_parts, minute_start, time_id
from candela.operators.bars import bars_as_facts, bars_as_staging, ohlcv_bars
from candela.schemas import JOB_TYPE_STAGING

# Column defaults of the symbol dimension.
SYMBOL_DEFAULTS = {"company_name": "", "sector": "", "exchange": "HOSE"}

FACT_MODES = ("refresh", "insert_only")


def known_symbol_trades(trades: DataFrame, symbols: DataFrame) -> DataFrame:
    """Trades whose symbol equals a dimension symbol exactly."""
    return trades.join(symbols.select("symbol"), "symbol", "left_semi")


def upsert_staging_bars(stage: DataFrame, bars: DataFrame, now: Column | None = None) -> DataFrame:
    """Staging after inserting new bars or overwriting the measures of existing ones."""
    new = bars_as_staging(bars, now)
    kept = stage.join(new.select("symbol", "time_bucket"), ["symbol", "time_bucket"], "left_anti")
    return kept.unionByName(new.select(*stage.columns))


def minute_rows(minutes: DataFrame) -> DataFrame:
    """Time-dimension rows for distinct minute starts in column ``ts``."""
    m = minutes.select("ts").distinct()
    return m.select(time_id("ts").alias("time_id"), "ts", *calendar_parts("ts"))


def upsert_dim_time(dim: DataFrame, minutes: DataFrame) -> DataFrame:
    """The time dimension with a row added for each new minute; no gap filling."""
    new = minute_rows(minutes).join(dim.select("time_id"), "time_id", "left_anti")
    return dim.unionByName(new.select(*dim.columns))



def new_facts(fact: DataFrame, facts: DataFrame) -> DataFrame:
    """Fact-shaped bars whose (symbol, time_id) has no fact yet."""
    return facts.join(fact.select("symbol", "time_id"), ["symbol", "time_id"], "left_anti")


def load_fact_bars(fact: DataFrame, facts: DataFrame, mode: str = "refresh", now: Column | None = None) -> DataFrame:
    """The fact table after loading fact-shaped bars.

    ``refresh`` replaces the values of existing keys; ``insert_only`` leaves
    existing facts frozen at their first write and only adds new keys.
    """
    if mode not in FACT_MODES:
        raise ValueError(f"mode must be one of {FACT_MODES}")
    ts = now if now is not None else F.localtimestamp()
    incoming = facts.withColumn("created_at", ts.cast("timestamp_ntz"))
    if mode == "insert_only":
        added = new_facts(fact, incoming)
        return fact.unionByName(added.select(*fact.columns))
    kept = fact.join(incoming.select("symbol", "time_id"), ["symbol", "time_id"], "left_anti")
    return kept.unionByName(incoming.select(*fact.columns))


def fact_bars_of_trades(trades: DataFrame, symbols: DataFrame) -> DataFrame:
    """Fact-shaped minute bars of the trades of known symbols."""
    return bars_as_facts(ohlcv_bars(known_symbol_trades(trades, symbols)))


def seed_dim_symbol(symbols: DataFrame, seen: DataFrame, now: Column | None = None) -> DataFrame:
    """The symbol dimension with a defaulted row for every listed symbol not present."""
    ts = now if now is not None else F.localtimestamp()
    new = seen.select("symbol").distinct().join(symbols.select("symbol"), "symbol", "left_anti")
    added = new.select(
        "symbol",
        *[F.lit(v).alias(k) for k, v in SYMBOL_DEFAULTS.items()],
        ts.cast("timestamp_ntz").alias("created_at"),
    )
    return symbols.unionByName(added.select(*symbols.columns))


def check_references(buckets: DataFrame, symbols: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """Mark (symbol, time_bucket) buckets loadable or orphaned.

    ``reason`` is null when loadable, ``unknown_symbol`` when the symbol is
    missing (compared exactly), else ``unknown_minute`` when the minute is not
    in the time dimension (when one is given).
    """
    b = buckets.select("symbol", "time_bucket").distinct().withColumn("time_id", time_id("time_bucket"))
    sym = symbols.select("symbol").distinct().withColumn("_sym", F.lit(True))
    b = b.join(sym, "symbol", "left")
    reason = F.when(F.col("_sym").isNull(), F.lit("unknown_symbol"))
    if dim is not None:
        tid = dim.select("time_id").distinct().withColumn("_min", F.lit(True))
        b = b.join(tid, "time_id", "left")
        reason = reason.when(F.col("_min").isNull(), F.lit("unknown_minute"))
    return b.select(
        "symbol", "time_bucket", "time_id", reason.isNull().alias("loadable"), reason.alias("reason")
    )


def bar_failed() -> Column:
    """Whether a bar could not be made: its volumes add up to more than the tables hold."""
    return F.col("total_volume").isNull()


def quarantine_rows(buckets: DataFrame, reason: str, retry_count: int) -> DataFrame:
    """Quarantine rows for (symbol, time_bucket) buckets."""
    return buckets.select(
        F.lit(None).cast("string").alias("job_id"),
        F.lit(JOB_TYPE_STAGING).alias("job_type"),
        "symbol",
        "time_bucket",
        F.lit(retry_count).alias("retry_count"),
        F.lit(reason).alias("reason"),
    )


def orphan_buckets(buckets: DataFrame, symbols: DataFrame) -> DataFrame:
    """Quarantine rows for buckets whose symbol is unknown."""
    b = buckets.select("symbol", "time_bucket").join(symbols.select("symbol"), "symbol", "left_anti")
    return quarantine_rows(b.distinct(), "unknown_symbol", 0)


def orphan_trades(trades: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per unknown symbol: trades, volume, first and last time, distinct minutes."""
    o = trades.join(symbols.select("symbol"), "symbol", "left_anti")
    return o.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count_distinct(minute_start("event_time")).alias("buckets"),
    )


def stage_fact_drift(stage: DataFrame, fact: DataFrame) -> DataFrame:
    """Keys present in only one of staging and fact, or whose measures differ."""
    s = stage.select(
        "symbol",
        time_id("time_bucket").alias("time_id"),
        F.struct("open_price", "close_price", F.col("high_price").alias("hi"), F.col("low_price").alias("lo"),
                 "total_volume", F.col("event_count").alias("n")).alias("s"),
        F.col("event_count").alias("stage_count"),
    )
    f = fact.select(
        "symbol",
        "time_id",
        F.struct("open_price", "close_price", F.col("max_price").alias("hi"), F.col("min_price").alias("lo"),
                 "total_volume", F.col("trade_count").alias("n")).alias("f"),
        F.col("trade_count").alias("fact_count"),
    )
    j = s.join(f, ["symbol", "time_id"], "full_outer")
    status = (
        F.when(F.col("f").isNull(), F.lit("stage_only"))
        .when(F.col("s").isNull(), F.lit("fact_only"))
        .when(F.col("s") != F.col("f"), F.lit("differs"))
    )
    return j.select("symbol", "time_id", status.alias("status"), "stage_count", "fact_count").where(
        F.col("status").isNotNull()
    )


def layer_sync(stage: DataFrame, fact: DataFrame) -> DataFrame:
    """One row: staging and fact row counts and whether they agree."""
    both = stage.select(F.lit(1).alias("_s"), F.lit(0).alias("_f")).unionByName(
        fact.select(F.lit(0).alias("_s"), F.lit(1).alias("_f"))
    )
    counts = both.agg(
        F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("stage_rows"),
        F.coalesce(F.sum("_f"), F.lit(0)).cast("bigint").alias("fact_rows"),
    )
    return counts.withColumn("in_sync", F.col("stage_rows") == F.col("fact_rows"))


def compare_bars(expected: DataFrame, stage: DataFrame, fact: DataFrame) -> DataFrame:
    """Expected minute bars held against staging and facts, one row per (symbol, time_id) in any of them.

    ``stage_status`` and ``fact_status`` are ok, stale (a measure differs),
    missing, unexpected (stored but not expected) or null (neither).
    ``expected`` holds the expected bar, null if there is none.  All three
    sides are combined in one aggregate, so the keys are shuffled once.
    """
    bar = F.struct("open_price", "close_price", "high_price", "low_price", "total_volume", F.col("trade_count").alias("n"), "avg_price")
    staged = F.struct("open_price", "close_price", "high_price", "low_price", "total_volume", F.col("event_count").alias("n"))
    loaded = F.struct(
        "open_price", "close_price", F.col("max_price").alias("high_price"), F.col("min_price").alias("low_price"),
        "total_volume", F.col("trade_count").alias("n"), "avg_price",
    )
    sides = [
        expected.select("symbol", time_id("time_bucket").alias("time_id"), bar.alias("expected")),
        stage.select("symbol", time_id("time_bucket").alias("time_id"), staged.alias("staged")),
        fact.select("symbol", "time_id", loaded.alias("loaded")),
    ]
    rows = sides[0].unionByName(sides[1], allowMissingColumns=True).unionByName(sides[2], allowMissingColumns=True)
    both = rows.groupBy("symbol", "time_id").agg(*[F.max(c).alias(c) for c in ("expected", "staged", "loaded")])

    def status(stored: str, wanted: Column) -> Column:
        return (
            F.when(F.col("expected").isNull() & F.col(stored).isNotNull(), F.lit("unexpected"))
            .when(F.col("expected").isNull(), F.lit(None).cast("string"))
            .when(F.col(stored).isNull(), F.lit("missing"))
            .when(F.col(stored).eqNullSafe(wanted), F.lit("ok"))
            .otherwise(F.lit("stale"))
        )

    return both.select(
        "symbol",
        "time_id",
        status("staged", F.col("expected").dropFields("avg_price")).alias("stage_status"),
        status("loaded", F.col("expected")).alias("fact_status"),
        "expected",
    )


def first_write_facts(trades: DataFrame, batch_col: str = "batch") -> DataFrame:
    """Facts frozen at their first write when trades arrive in numbered batches.

    A bucket's fact is written once, by the first batch holding one of its
    trades, from the trades seen up to that batch; no earlier batch has a
    trade in the bucket, so that is the bucket's bar over its first batch
    alone.  Trades are combined into one bar per batch before any of them is
    compared.
    """
    bars = ohlcv_bars(trades, by=(batch_col,))
    measures = [c for c in bars.columns if c not in ("symbol", "time_bucket", batch_col)]
    first = bars.groupBy("symbol", "time_bucket").agg(
        F.min_by(F.struct(*measures), batch_col).alias("_bar"), F.min(batch_col).cast("int").alias("first_batch")
    )
    return first.select("symbol", "time_bucket", "_bar.*", "first_batch")
