"""Bar and bucket jobs over the stored raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela import session as S
from candela.operators import bars as B
from candela.operators import ingest as I
from candela.sources.tables import TableSet, ntz, write_table

OHLCV_COLUMNS = ("symbol", "time_bucket", "open_price", "high_price", "low_price", "close_price", "total_volume", "trade_count")


def _trades(spark: SparkSession, root: str) -> DataFrame:
    return B.trades_of_raw(TableSet(spark, root).read("raw_trades"))


def ohlcv_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-minute bars of all stored trades."""
    return B.ohlcv_bars(_trades(spark, root), "minute", with_avg=False).select(*OHLCV_COLUMNS)


def bar_avg_price(spark: SparkSession, root: str) -> DataFrame:
    """Exact average price of each one-minute bar."""
    return B.bar_avg_price(_trades(spark, root))


def hourly_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-hour bars with exact average price."""
    return B.ohlcv_bars(_trades(spark, root), "hour").select(*OHLCV_COLUMNS, "avg_price")


def daily_bars(spark: SparkSession, root: str) -> DataFrame:
    """One-day bars with exact average price."""
    return B.ohlcv_bars(_trades(spark, root), "day").select(*OHLCV_COLUMNS, "avg_price")


def bucket_trades(
    spark: SparkSession, root: str, start: str = "2026-03-02 09:00:00", end: str = "2026-03-02 10:00:00"
) -> DataFrame:
    """The busiest symbol's trades in ``[start, end)``, oldest first."""
    t = _trades(spark, root)
    return B.bucket_trades(t, B.busiest_symbol(t), ntz(start), ntz(end))


def recent_trades(spark: SparkSession, root: str, as_of: str = "2026-03-02 10:00:00") -> DataFrame:
    """Count and volume of the busiest symbol's trades in the hour before ``as_of``."""
    t = _trades(spark, root)
    return B.recent_trades(t, B.busiest_symbol(t), ntz(as_of))


def latest_trades(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The newest stored trades."""
    return B.latest_trades(_trades(spark, root), k)


def recent_buckets(spark: SparkSession, root: str, k: int = 30) -> DataFrame:
    """The newest (symbol, minute) buckets with trades."""
    return B.recent_buckets(_trades(spark, root), k)


def trades_for_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Stored trades of the buckets named by the recorded rebuild jobs."""
    t = TableSet(spark, root)
    return B.trades_for_buckets(B.trades_of_raw(t.read("raw_trades")), t.read("job_runs"))


def session_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars per symbol, day and trading session over all stored trades."""
    return B.session_bars(_trades(spark, root)).select(
        "symbol", "day", "session", "open_price", "high_price", "low_price", "close_price", "total_volume", "trade_count", "avg_price"
    )


def vwap_bars(spark: SparkSession, root: str) -> DataFrame:
    """Volume-weighted and unweighted average price of each one-minute bar."""
    return B.vwap_bars(_trades(spark, root))


def symbol_activity(spark: SparkSession, root: str) -> DataFrame:
    """Activity and late trades per symbol and day, to size rebuild work."""
    return B.symbol_activity(_trades(spark, root))


def dirty_buckets(spark: SparkSession, root: str, batch_id: int = 0) -> DataFrame:
    """Rebuild requests for the buckets an incoming batch touches, saved before raw changes."""
    t = TableSet(spark, root)
    acc = I.accepted_trades(t.read("trade_msgs"), keep=("msg_id",))
    req = B.rebuild_requests(I.touched_buckets(acc, t.read("raw_trades")), F.lit(batch_id))
    out = S.new_run_dir(spark, "dirty_buckets")
    write_table(req, f"{out}/rebuild_requests")
    return spark.read.parquet(f"{out}/rebuild_requests").select("symbol", "time_bucket", "job_type", "job_id")


# Reference SQL (DuckDB, tables registered as views under their names).
# The exact average is round-half-up of sum/count in integer arithmetic.
_TRADES_SQL = "(select event_id, upper(symbol) as symbol, price, volume, event_time from raw_trades)"
_AVG_SQL = (
    "cast(cast((2 * cast(sum(price) * 10000 as hugeint) + count(*)) // (2 * count(*)) as decimal(18,0)) * 0.0001"
    " as decimal(18,4))"
)


def _bars_sql(bucket: str, with_avg: bool) -> str:
    avg = f", {_AVG_SQL} as avg_price" if with_avg else ""
    return f"""
select symbol, {bucket} as time_bucket,
       first(price order by event_time, event_id) as open_price, max(price) as high_price,
       min(price) as low_price, last(price order by event_time, event_id) as close_price,
       cast(sum(volume) as bigint) as total_volume, count(*) as trade_count{avg}
from {_TRADES_SQL} t group by 1, 2"""


VWAP_BARS_SQL = f"""
select symbol, date_trunc('minute', event_time) as time_bucket,
       cast(cast((2 * sum(cast(price * 10000 as hugeint) * volume) + sum(volume)) // nullif(2 * sum(volume), 0) as decimal(18,0))
            * 0.0001 as decimal(18,4)) as vwap,
       {_AVG_SQL} as avg_price, cast(sum(volume) as bigint) as total_volume, count(*) as trade_count
from {_TRADES_SQL} t group by 1, 2"""

SYMBOL_ACTIVITY_SQL = """
select upper(symbol) as symbol, cast(event_time as date) as day, count(*) as trades, cast(sum(volume) as bigint) as volume,
       count(distinct date_trunc('minute', event_time)) as buckets, min(event_time) as first_time, max(event_time) as last_time,
       count(*) filter (where created_at - event_time > interval 1 hour) / count(*) as late_share
from raw_trades group by 1, 2"""

OHLCV_BARS_SQL = _bars_sql("date_trunc('minute', event_time)", False)
HOURLY_BARS_SQL = _bars_sql("date_trunc('hour', event_time)", True)
DAILY_BARS_SQL = _bars_sql("date_trunc('day', event_time)", True)

BAR_AVG_PRICE_SQL = f"""
select symbol, date_trunc('minute', event_time) as time_bucket, {_AVG_SQL} as avg_price, count(*) as trade_count
from {_TRADES_SQL} t group by 1, 2"""

_BUSIEST_SQL = f"(select symbol from {_TRADES_SQL} t group by symbol order by count(*) desc, symbol limit 1)"

BUCKET_TRADES_SQL = f"""
select row_number() over (order by event_time, event_id) as rn, event_id, symbol, price, volume, event_time
from {_TRADES_SQL} t
where symbol = {_BUSIEST_SQL}
  and event_time >= timestamp '2026-03-02 09:00:00' and event_time < timestamp '2026-03-02 10:00:00'"""

RECENT_TRADES_SQL = f"""
select count(*) as trades, cast(coalesce(sum(volume), 0) as bigint) as volume
from {_TRADES_SQL} t
where symbol = {_BUSIEST_SQL} and event_time > timestamp '2026-03-02 10:00:00' - interval 1 hour"""

LATEST_TRADES_SQL = f"""
select row_number() over (order by event_time desc, event_id desc) as rn, event_id, symbol, price, volume, event_time
from {_TRADES_SQL} t order by event_time desc, event_id desc limit 5"""

RECENT_BUCKETS_SQL = f"""
select row_number() over (order by time_bucket desc, symbol) as rn, symbol, time_bucket
from (select distinct symbol, date_trunc('minute', event_time) as time_bucket from {_TRADES_SQL} t)
order by time_bucket desc, symbol limit 30"""

TRADES_FOR_BUCKETS_SQL = f"""
select event_id, symbol, price, volume, event_time, date_trunc('minute', event_time) as time_bucket
from {_TRADES_SQL} t
where (symbol, date_trunc('minute', event_time)) in (select (symbol, time_bucket) from job_runs)"""

SESSION_BARS_SQL = f"""
select symbol, cast(event_time as date) as day,
       case when strftime(event_time, '%H:%M:%S.%f') >= '09:00:00' and strftime(event_time, '%H:%M:%S.%f') < '11:30:00' then 'morning'
            when strftime(event_time, '%H:%M:%S.%f') >= '13:00:00' and strftime(event_time, '%H:%M:%S.%f') < '14:45:00' then 'afternoon'
            else 'off_session' end as session,
       first(price order by event_time, event_id) as open_price, max(price) as high_price,
       min(price) as low_price, last(price order by event_time, event_id) as close_price,
       cast(sum(volume) as bigint) as total_volume, count(*) as trade_count, {_AVG_SQL} as avg_price
from {_TRADES_SQL} t group by 1, 2, 3"""
