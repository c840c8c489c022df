"""Open/high/low/close/volume bars and the bucket operations around them.

A bar is one aggregate over the trades of a (symbol, bucket) group.  The
aggregate is declared once; Spark runs it as a partial aggregate before the
shuffle and a final one after it, so a busy symbol is combined map-side
instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.numbers import exact_mean_price, rounded_quotient
from candela.functions.timecols import bucket_start, minute_start, time_id
from candela.functions.trades import canonical_symbol
from candela.schemas import JOB_TYPE_STAGING


def trades_of_raw(raw: DataFrame) -> DataFrame:
    """Stored raw rows as trades: symbol upper-cased, nothing else changed."""
    return raw.withColumn("symbol", canonical_symbol("symbol"))


def ohlcv_bars(trades: DataFrame, width: str = "minute", with_avg: bool = True, by: tuple[str, ...] = ()) -> DataFrame:
    """Bars per (symbol, bucket) of a given width, and per value of the columns in ``by``.

    Open and close are the prices of the first and last trade ordered by
    (event_time, event_id); ties in time are broken by event id compared as a
    string.  ``avg_price`` is the exact unweighted mean rounded once, half up.
    ``total_volume`` is null where the volumes add up to more than a bigint
    holds, so that one such bar does not stop all others.
    """
    return bars_of_buckets(trades.withColumn("time_bucket", bucket_start("event_time", width)), with_avg, by)


def bars_of_buckets(trades: DataFrame, with_avg: bool = True, by: tuple[str, ...] = ()) -> DataFrame:
    """Bars as :func:`ohlcv_bars` makes them, of trades that carry the ``time_bucket`` they belong to.

    Trades that a join has already brought together by symbol and bucket are not shuffled again.
    """
    order = F.struct("event_time", "event_id")
    aggs = [
        F.min_by("price", order).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", order).alias("close_price"),
        F.try_sum("volume").alias("total_volume"),
        F.count(F.lit(1)).alias("trade_count"),
    ]
    if with_avg:
        aggs.append(F.sum("price").alias("_psum"))
    bars = trades.groupBy("symbol", "time_bucket", *by).agg(*aggs)
    if with_avg:
        bars = bars.withColumn("avg_price", exact_mean_price(F.col("_psum"), F.col("trade_count"))).drop("_psum")
    return bars


def bar_avg_price(trades: DataFrame) -> DataFrame:
    """Exact unweighted mean price and trade count of each one-minute bar."""
    g = trades.withColumn("time_bucket", minute_start("event_time"))
    bars = g.groupBy("symbol", "time_bucket").agg(F.sum("price").alias("_psum"), F.count(F.lit(1)).alias("trade_count"))
    return bars.select("symbol", "time_bucket", exact_mean_price(F.col("_psum"), F.col("trade_count")).alias("avg_price"), "trade_count")


def vwap_bars(trades: DataFrame) -> DataFrame:
    """Volume-weighted and unweighted average price of each (symbol, minute).

    ``vwap`` is sum(price * volume) / sum(volume), computed in whole
    ten-thousandths and rounded once, half up; null when the volumes sum to 0.
    """
    ticks = (F.col("price") * 10000).cast("decimal(18,0)") * F.col("volume").cast("decimal(19,0)")
    g = trades.groupBy("symbol", minute_start("event_time").alias("time_bucket")).agg(
        F.sum(ticks).alias("_ticks"),
        F.sum("price").alias("_psum"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        F.count(F.lit(1)).alias("trade_count"),
    )
    vwap = rounded_quotient(F.col("_ticks"), F.col("total_volume").cast("decimal(19,0)")).cast("decimal(18,0)") / 10000
    return g.select(
        "symbol",
        "time_bucket",
        vwap.cast("decimal(18,4)").alias("vwap"),
        exact_mean_price(F.col("_psum"), F.col("trade_count")).alias("avg_price"),
        "total_volume",
        "trade_count",
    )


def symbol_activity(trades: DataFrame, late_after: str = "1 hour") -> DataFrame:
    """Trades, volume, active minutes, time range and share of late trades per (symbol, day).

    A trade is late when it was stored more than ``late_after`` after its
    event time.  Trades are combined per minute first, so active minutes are
    counted without a distinct and a busy symbol is spread over its minutes.
    """
    late = F.col("created_at") > F.col("event_time") + F.expr(f"INTERVAL {late_after}")
    minutes = trades.groupBy("symbol", minute_start("event_time").alias("_minute")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("volume").alias("_volume"),
        F.min("event_time").alias("_first"),
        F.max("event_time").alias("_last"),
        F.count_if(late).alias("_late"),
    )
    return minutes.groupBy("symbol", F.to_date("_minute").alias("day")).agg(
        F.sum("_n").cast("bigint").alias("trades"),
        F.sum("_volume").cast("bigint").alias("volume"),
        F.count(F.lit(1)).alias("buckets"),
        F.min("_first").alias("first_time"),
        F.max("_last").alias("last_time"),
        (F.sum("_late").cast("double") / F.sum("_n")).alias("late_share"),
    )


def bars_as_facts(bars: DataFrame, *keep: str) -> DataFrame:
    """Minute bars in the fact table's shape, keyed by (symbol, time_id), with the columns in ``keep``."""
    return bars.select(
        *keep,
        "symbol",
        time_id("time_bucket").alias("time_id"),
        "avg_price",
        F.col("high_price").alias("max_price"),
        F.col("low_price").alias("min_price"),
        "open_price",
        "close_price",
        "total_volume",
        "trade_count",
    )


def bars_as_staging(bars: DataFrame, now: Column | None = None) -> DataFrame:
    """Minute bars in the staging table's shape."""
    ts = now if now is not None else F.localtimestamp()
    return bars.select(
        "symbol",
        "time_bucket",
        "open_price",
        "close_price",
        "high_price",
        "low_price",
        "total_volume",
        F.col("trade_count").alias("event_count"),
        ts.cast("timestamp_ntz").alias("created_at"),
    )


def busiest_symbol(trades: DataFrame, symbol_col: str = "symbol") -> DataFrame:
    """One row: the symbol with the most rows (ties: the smallest symbol)."""
    counts = trades.groupBy(symbol_col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.desc("_n"), F.asc(symbol_col)).limit(1).select(symbol_col)


def bucket_trades(trades: DataFrame, symbol: DataFrame | str, start: Column, end: Column) -> DataFrame:
    """One symbol's trades with ``start <= event_time < end``, oldest first.

    ``symbol`` is a literal or a one-row DataFrame holding it.  ``rn`` is the
    1-based position by (event_time, event_id): the trades of all earlier
    minutes plus the position within the minute, so no task orders more than
    one minute of a symbol.
    """
    t = trades.where((F.col("event_time") >= start) & (F.col("event_time") < end))
    if isinstance(symbol, str):
        t = t.where(F.col("symbol") == symbol)
    else:
        t = t.join(F.broadcast(symbol), "symbol", "left_semi")
    t = t.withColumn("_minute", minute_start("event_time"))
    earlier = Window.partitionBy("symbol").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = t.groupBy("symbol", "_minute").agg(F.count(F.lit(1)).alias("_n"))
    before = minutes.select("symbol", "_minute", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    w = Window.partitionBy("symbol", "_minute").orderBy("event_time", "event_id")
    return t.join(before, ["symbol", "_minute"]).select(
        (F.col("_before") + F.row_number().over(w)).cast("bigint").alias("rn"), "event_id", "symbol", "price", "volume", "event_time"
    )


def minute_buckets(trades: DataFrame) -> DataFrame:
    """The distinct (symbol, time_bucket) minutes that hold a trade."""
    return trades.select("symbol", minute_start("event_time").alias("time_bucket")).distinct()


def rebuild_job_id(batch_id: Column, symbol: Column, bucket: Column) -> Column:
    """A deterministic job id for a (batch, symbol, bucket): a replay gets the same id."""
    return F.md5(F.concat_ws("|", batch_id.cast("string"), symbol, F.date_format(bucket, "yyyy-MM-dd'T'HH:mm")))


def rebuild_requests(buckets: DataFrame, batch_id: Column) -> DataFrame:
    """Rebuild requests for distinct (symbol, time_bucket) pairs of one batch."""
    return buckets.select(
        "symbol",
        "time_bucket",
        F.lit(JOB_TYPE_STAGING).alias("job_type"),
        rebuild_job_id(batch_id, F.col("symbol"), F.col("time_bucket")).alias("job_id"),
    )


def trades_for_buckets(trades: DataFrame, buckets: DataFrame) -> DataFrame:
    """All trades of the named (symbol, time_bucket) buckets, once each.

    A semi-join: a trade appears once however many requests name its bucket.
    The first and last requested minute bound the scan, and trades of days
    without a request are dropped before the join, so they are never shuffled.
    """
    first = buckets.agg(F.min("time_bucket")).scalar()
    last = buckets.agg(F.max("time_bucket")).scalar()
    asked = (F.col("event_time") >= first) & (F.col("event_time") < last + F.expr("INTERVAL 1 MINUTE"))
    days = buckets.select(F.to_date("time_bucket").alias("_day")).distinct()  # bounded by the calendar
    t = trades.where(asked).join(F.broadcast(days), F.to_date("event_time") == F.col("_day"), "left_semi")
    t = t.withColumn("time_bucket", minute_start("event_time"))
    b = buckets.select("symbol", "time_bucket").distinct()
    return t.join(b, ["symbol", "time_bucket"], "left_semi").select(
        "event_id", "symbol", "price", "volume", "event_time", "time_bucket"
    )


def recent_trades(trades: DataFrame, symbol: DataFrame | str, as_of: Column, lookback: str = "1 hour") -> DataFrame:
    """Count and volume of one symbol's trades strictly after ``as_of - lookback``."""
    t = trades.where(F.col("event_time") > as_of - F.expr(f"INTERVAL {lookback}"))
    if isinstance(symbol, str):
        t = t.where(F.col("symbol") == symbol)
    else:
        t = t.join(F.broadcast(symbol), "symbol", "left_semi")
    return t.agg(
        F.count(F.lit(1)).alias("trades"), F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume")
    )


def latest_trades(trades: DataFrame, k: int = 5) -> DataFrame:
    """The k newest trades by (event_time, event_id) descending, ranked 1..k."""
    top = trades.orderBy(F.desc("event_time"), F.desc("event_id")).limit(k)
    w = Window.orderBy(F.desc("event_time"), F.desc("event_id"))
    return top.select(
        F.row_number().over(w).cast("bigint").alias("rn"), "event_id", "symbol", "price", "volume", "event_time"
    )


def recent_buckets(trades: DataFrame, k: int = 30) -> DataFrame:
    """The k newest distinct (symbol, minute) buckets, ranked 1..k."""
    b = trades.select("symbol", minute_start("event_time").alias("time_bucket")).distinct()
    top = b.orderBy(F.desc("time_bucket"), F.asc("symbol")).limit(k)
    w = Window.orderBy(F.desc("time_bucket"), F.asc("symbol"))
    return top.select(F.row_number().over(w).cast("bigint").alias("rn"), "symbol", "time_bucket")


def newest_bars(bars: DataFrame, symbol: str, min_avg: str, max_avg: str, n: int = 20) -> DataFrame:
    """The newest ``n`` bars of one symbol whose average lies in an inclusive range.

    Bars carry symbol, time_bucket, avg_price and trade_count.  ``total`` is
    the number of matching bars, a scalar subquery over the same filter.
    """
    m = bars.where(
        (F.col("symbol") == canonical_symbol(F.lit(symbol)))
        & (F.col("avg_price") >= F.lit(min_avg).cast("decimal(18,4)"))
        & (F.col("avg_price") <= F.lit(max_avg).cast("decimal(18,4)"))
    )
    total = m.agg(F.count(F.lit(1))).scalar()
    top = m.orderBy(F.desc("time_bucket")).limit(n)
    w = Window.orderBy(F.desc("time_bucket"))
    return top.select(
        F.row_number().over(w).cast("bigint").alias("rn"), "symbol", "time_bucket", "avg_price", "trade_count", total.alias("total")
    )


# Trading sessions of a market day, as (name, start, end) wall-clock times;
# a session holds trades from its start up to, not including, its end.
SESSIONS = (("morning", "09:00:00", "11:30:00"), ("afternoon", "13:00:00", "14:45:00"))
OFF_SESSION = "off_session"


def session_of(ts: Column | str) -> Column:
    """Name of the trading session holding a wall-clock time, or off_session."""
    t = F.col(ts) if isinstance(ts, str) else ts
    clock = F.date_format(t, "HH:mm:ss.SSSSSS")
    out = None
    for name, start, end in SESSIONS:
        cond = (clock >= F.lit(start)) & (clock < F.lit(end))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(OFF_SESSION))


def session_bars(trades: DataFrame) -> DataFrame:
    """OHLCV bars per (symbol, day, session); trades outside sessions form their own bar.

    Same measures as the minute bars, including the exact unweighted average.
    """
    order = F.struct("event_time", "event_id")
    g = trades.withColumn("day", F.to_date("event_time")).withColumn("session", session_of("event_time"))
    bars = g.groupBy("symbol", "day", "session").agg(
        F.min_by("price", order).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", order).alias("close_price"),
        F.sum("volume").cast("bigint").alias("total_volume"),
        F.count(F.lit(1)).alias("trade_count"),
        F.sum("price").alias("_psum"),
    )
    return bars.withColumn("avg_price", exact_mean_price(F.col("_psum"), F.col("trade_count"))).drop("_psum")
