"""Report queries over the fact table and the time dimension.

Facts are keyed by (symbol, time_id) where time_id is minutes since
1970-01-01 00:00, so time bounds also become time_id bounds on the fact
scan, which Parquet statistics can use to skip row groups.  The time
dimension has one row per traded minute and is joined by the planner's
size-checked broadcast.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.numbers import rounded_quotient
from candela.functions.timecols import MINUTES_PER_DAY, minute_start, time_id
from candela.functions.trades import canonical_symbol

REPORT_COLUMNS = (
    "id",
    "symbol",
    "timestamp",
    "avg_price",
    "max_price",
    "min_price",
    "open_price",
    "close_price",
    "total_volume",
    "trade_count",
)

MEASURES = ("avg_price", "max_price", "min_price", "open_price", "close_price", "total_volume", "trade_count")


def _ts(value: str | _dt.datetime) -> Column:
    text = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def report_id(symbol: Column, tid: Column) -> Column:
    """The report row id: symbol, ':' and the time key in decimal."""
    return F.concat(symbol, F.lit(":"), tid.cast("string"))


def join_fact_time(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Inner join of facts to their minute; facts without a minute are dropped."""
    d = dim.select("time_id", "ts", "hour_of_day", "day_of_month", "month_of_year", "year")
    return fact.join(d, "time_id", "inner").select(
        "symbol", "time_id", *MEASURES, "ts", "hour_of_day", "day_of_month", "month_of_year", "year"
    )


def attach_timestamps(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Left join: each fact with its minute's ts, null when the minute is missing."""
    return fact.join(dim.select("time_id", "ts"), "time_id", "left")


def report_rows(fact: DataFrame, dim: DataFrame, inner: bool = False) -> DataFrame:
    """Facts projected to the report's ten columns, with a timestamp for the time key."""
    j = fact.join(dim.select("time_id", F.col("ts").alias("timestamp")), "time_id", "inner" if inner else "left")
    return j.select(report_id(F.col("symbol"), F.col("time_id")).alias("id"), "symbol", "timestamp", *MEASURES, "time_id")


def filter_bars(
    fact: DataFrame,
    dim: DataFrame,
    symbol: str | DataFrame | None = None,
    start: str | _dt.datetime | None = None,
    end: str | _dt.datetime | None = None,
    min_price: str | float | None = None,
    max_price: str | float | None = None,
) -> DataFrame:
    """Report rows of facts matching every given argument; absent ones apply no filter.

    Time bounds are inclusive on the minute's timestamp; both price bounds
    are inclusive and test ``avg_price``.  A symbol is upper-cased and then
    compared exactly.
    """
    f = fact
    if isinstance(symbol, str):
        f = f.where(F.col("symbol") == canonical_symbol(F.lit(symbol)))
    elif symbol is not None:
        f = f.join(F.broadcast(symbol.select("symbol")), "symbol", "left_semi")
    # The same bounds on the time key let the fact scan skip data.
    if start is not None:
        lo = _ts(start)
        f = f.where(F.col("time_id") >= time_id(lo) + F.when(lo > minute_start(lo), 1).otherwise(0))
    if end is not None:
        f = f.where(F.col("time_id") <= time_id(_ts(end)))
    if min_price is not None:
        f = f.where(F.col("avg_price") >= F.lit(str(min_price)).cast("decimal(18,4)"))
    if max_price is not None:
        f = f.where(F.col("avg_price") <= F.lit(str(max_price)).cast("decimal(18,4)"))
    rows = report_rows(f, dim, inner=True)
    if start is not None:
        rows = rows.where(F.col("timestamp") >= _ts(start))
    if end is not None:
        rows = rows.where(F.col("timestamp") <= _ts(end))
    return rows


# Up to this many rows before a page are kept by every task that looks for it; beyond, days are counted first.
SHALLOW = 10_000


def page_of(rows: DataFrame, order: Sequence[Column], day: Column, page: int, size: int) -> DataFrame:
    """Zero-based page of ``size`` rows under a total order, with 1-based position ``rn``.

    ``order`` starts with the newest ``day``.  For a deep page the rows of each
    day are counted, and only the days that the page lies on are sorted.
    """
    if page < 0 or size <= 0:
        raise ValueError("page must be >= 0 and size > 0")
    before, upto = page * size, (page + 1) * size
    if upto <= SHALLOW:
        top = rows.orderBy(*order).offset(before).limit(size)
        return top.withColumn("rn", (F.row_number().over(Window.orderBy(*order)) + before).cast("bigint"))
    newer = Window.orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)  # one row per calendar day
    days = rows.groupBy(day.alias("_day")).agg(F.count(F.lit(1)).alias("_n"))
    days = days.select("_day", "_n", F.coalesce(F.sum("_n").over(newer), F.lit(0)).alias("_before"))
    days = days.where((F.col("_before") < upto) & (F.col("_before") + F.col("_n") > before))
    place = F.col("_before") + F.row_number().over(Window.partitionBy("_day").orderBy(*order))
    placed = rows.join(F.broadcast(days), day.eqNullSafe(F.col("_day"))).withColumn("rn", place.cast("bigint"))
    return placed.where(F.col("rn").between(before + 1, upto)).select(*rows.columns, "rn")


def query_bars(
    fact: DataFrame,
    dim: DataFrame,
    symbol: str | None = None,
    start: str | _dt.datetime | None = None,
    end: str | _dt.datetime | None = None,
    min_price: str | float | None = None,
    max_price: str | float | None = None,
    page: int = 0,
    size: int = 20,
) -> DataFrame:
    """Filtered, newest-first page of report rows, with the total match count on every row.

    Order is time_id descending then symbol, a total order on the fact key.
    The total is a scalar subquery over the same filtered rows.
    """
    rows = filter_bars(fact, dim, symbol, start, end, min_price, max_price)
    total = rows.agg(F.count(F.lit(1))).scalar()
    day = F.floor(F.col("time_id") / MINUTES_PER_DAY)
    p = page_of(rows, [F.desc("time_id"), F.asc("symbol")], day, page, size)
    return p.select("rn", *REPORT_COLUMNS, total.alias("total"))


def resolve_time_bounds(dim: DataFrame, ranges: Sequence[tuple[int, str, str]]) -> DataFrame:
    """As-of lookups of report time arguments against the known minutes.

    For each (range_id, from, to): ``lo_ts`` is the first minute at or after
    from, ``hi_ts`` the last at or before to.  ``empty`` is true when either
    is missing or lo_ts > hi_ts.  All ranges are resolved in one pass over the
    dimension with conditional aggregates, without pairing rows.
    """
    aggs = []
    for rid, lo, hi in ranges:
        aggs.append(F.min(F.when(F.col("ts") >= _ts(lo), F.col("ts"))).alias(f"lo_{rid}"))
        aggs.append(F.max(F.when(F.col("ts") <= _ts(hi), F.col("ts"))).alias(f"hi_{rid}"))
    one = dim.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(rid).alias("range_id"), F.col(f"lo_{rid}").alias("lo_ts"), F.col(f"hi_{rid}").alias("hi_ts")) for rid, _, _ in ranges]
    )
    out = one.select(F.inline(rows))
    empty = F.col("lo_ts").isNull() | F.col("hi_ts").isNull() | (F.col("lo_ts") > F.col("hi_ts"))
    return out.withColumn("empty", empty)


def list_symbols(fact: DataFrame) -> DataFrame:
    """Sorted distinct symbols that have a fact, ranked from 1."""
    s = fact.select("symbol").distinct()
    return s.select(F.row_number().over(Window.orderBy("symbol")).cast("bigint").alias("rn"), "symbol")


def latest_bars_per_symbol(fact: DataFrame, dim: DataFrame | None, n: int = 20) -> DataFrame:
    """The newest ``n`` facts of every symbol, ranked 1..n by time_id descending.

    The rank filter is planned as a window group limit, which keeps at most
    ``n`` rows per symbol in each partition before the shuffle, so a busy
    symbol does not move all its facts.
    """
    w = Window.partitionBy("symbol").orderBy(F.desc("time_id"))
    top = fact.withColumn("rn", F.row_number().over(w).cast("bigint")).where(F.col("rn") <= n)
    if dim is None:
        return top.select("symbol", "rn", "time_id", *MEASURES)
    j = top.join(dim.select("time_id", F.col("ts").alias("timestamp")), "time_id", "left")
    return j.select(
        "symbol", "rn", "time_id", report_id(F.col("symbol"), F.col("time_id")).alias("id"), "timestamp", *MEASURES
    )


def _symbol_days(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """First open, last close, trades and volume of each (day, symbol) that has a fact with a known minute."""
    return fact.join(dim.select("time_id", "ts"), "time_id").groupBy(F.to_date("ts").alias("day"), "symbol").agg(
        F.min_by("open_price", "time_id").alias("open_price"),
        F.max_by("close_price", "time_id").alias("close_price"),
        F.sum("trade_count").alias("trades"),
        F.sum("total_volume").alias("volume"),
    )


def daily_price_change(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Each symbol's closing price per day, its change from the previous close in percent, and its rank that day.

    The previous close is that of the latest earlier day with a fact.  The
    change is rounded once to four places, halves away from zero; rows without
    one have no rank.
    """
    days = _symbol_days(fact, dim).select(
        "day", "symbol", "close_price", F.lag("close_price").over(Window.partitionBy("symbol").orderBy("day")).alias("prev_close")
    )
    close, prev = ((F.col(c) * 10000).cast("decimal(18,0)") for c in ("close_price", "prev_close"))
    change = (rounded_quotient((close - prev) * 1000000, prev).cast("decimal(28,0)") / 10000).cast("decimal(28,4)")
    changed = F.col("change_pct").isNotNull()
    # One row per listed symbol in a day's window, however many trades there are.
    w = Window.partitionBy("day", changed).orderBy(F.desc("change_pct"), F.asc("symbol"))
    return days.withColumn("change_pct", change).withColumn("rank", F.when(changed, F.row_number().over(w).cast("bigint")))


def sector_daily_report(fact: DataFrame, dim: DataFrame, symbols: DataFrame) -> DataFrame:
    """Activity and rising, falling and unchanged symbols per day, exchange and sector.

    A symbol rises when its last close of the day is above its first open.
    """
    days = _symbol_days(fact, dim).join(symbols.select("symbol", "exchange", "sector"), "symbol")
    return days.groupBy("day", "exchange", "sector").agg(
        F.count(F.lit(1)).alias("symbol_count"),
        F.sum("trades").cast("bigint").alias("trades"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.count_if(F.col("close_price") > F.col("open_price")).alias("rising"),
        F.count_if(F.col("close_price") < F.col("open_price")).alias("falling"),
        F.count_if(F.col("close_price") == F.col("open_price")).alias("unchanged"),
    )


def continuous_bars(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact bars without holes: minutes without a trade repeat the close before them, with no volume.

    A symbol's day runs from its first fact to the day's last known minute, so
    no task orders more than one day of one symbol.
    """
    minutes = dim.select("time_id", F.col("ts").alias("timestamp"), F.to_date("ts").alias("_day"))
    facts = fact.join(minutes.select("time_id", "_day"), "time_id")
    starts = facts.groupBy("symbol", "_day").agg(F.min("time_id").alias("_first"))
    grid = starts.join(minutes, "_day").where(F.col("time_id") >= F.col("_first"))
    rows = grid.join(facts.drop("_day"), ["symbol", "time_id"], "left")
    before = Window.partitionBy("symbol", "_day").orderBy("time_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_close", F.last("close_price", ignorenulls=True).over(before))
    return rows.select(
        "symbol", "time_id", "timestamp",
        *[F.coalesce(c, "_close").alias(c) for c in ("open_price", "max_price", "min_price", "close_price")],
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("total_volume", "trade_count")],
        F.col("trade_count").isNull().alias("filled"),
    )
