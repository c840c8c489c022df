"""Report jobs over the fact table and time dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions.numbers import rounded_quotient
from candela.functions.trades import canonical_symbol
from candela.operators import bars as B
from candela.operators import reports as R
from candela.operators.asof import nearest_in_time, resolve_ranges, summary_bars
from candela.operators.ingest import validate_trades
from candela.plans.intake import VALIDATE_TRADES_SQL
from candela.sources.tables import TableSet

# Report time arguments resolved by resolve_time_bounds: (range_id, from, to).
DEFAULT_RANGES = (
    (1, "2026-02-16 00:00:00", "2026-02-17 23:59:00"),
    (2, "2026-03-02 11:31:00", "2026-03-02 12:59:00"),
    (3, "2025-12-01 00:00:00", "2026-01-05 09:00:00"),
    (4, "2026-06-26 14:00:00", "2026-12-31 00:00:00"),
    (5, "2027-01-01 00:00:00", "2027-02-01 00:00:00"),
)


def query_bars(
    spark: SparkSession,
    root: str,
    symbol: str | None = None,
    start: str | None = "2026-03-02 09:00:00",
    end: str | None = "2026-03-06 14:45:00",
    min_price: str | None = "20",
    max_price: str | None = "200",
    page: int = 1,
    size: int = 20,
) -> DataFrame:
    """A filtered, newest-first page of fact bars with the total match count."""
    t = TableSet(spark, root)
    return R.query_bars(t.read("bar_fact"), t.read("minute_dim"), symbol, start, end, min_price, max_price, page, size)


def filter_bars(
    spark: SparkSession,
    root: str,
    start: str = "2026-02-02 09:00:00",
    end: str = "2026-02-27 14:45:00",
) -> DataFrame:
    """All facts of the symbol with the most facts in an inclusive time range."""
    t = TableSet(spark, root)
    fact = t.read("bar_fact")
    rows = R.filter_bars(fact, t.read("minute_dim"), B.busiest_symbol(fact), start, end)
    return rows.select(*R.REPORT_COLUMNS)


def report_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every fact in the report's ten columns."""
    t = TableSet(spark, root)
    return R.report_rows(t.read("bar_fact"), t.read("minute_dim")).select(*R.REPORT_COLUMNS)


def join_fact_time(spark: SparkSession, root: str) -> DataFrame:
    """Facts joined to their minutes."""
    t = TableSet(spark, root)
    return R.join_fact_time(t.read("bar_fact"), t.read("minute_dim"))


def attach_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Each fact's minute timestamp, null when the minute is unknown."""
    t = TableSet(spark, root)
    return R.attach_timestamps(t.read("bar_fact"), t.read("minute_dim")).select("symbol", "time_id", "ts")


def daily_price_change(spark: SparkSession, root: str) -> DataFrame:
    """Daily movers: closing prices, their change from the previous close, and its rank."""
    t = TableSet(spark, root)
    return R.daily_price_change(t.read("bar_fact"), t.read("minute_dim"))


def sector_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Market activity per day, exchange and sector."""
    t = TableSet(spark, root)
    return R.sector_daily_report(t.read("bar_fact"), t.read("minute_dim"), t.read("symbols"))


def resolve_time_bounds(spark: SparkSession, root: str, ranges=DEFAULT_RANGES) -> DataFrame:
    """Report time arguments resolved against the known minutes."""
    return R.resolve_time_bounds(TableSet(spark, root).read("minute_dim"), ranges)


def list_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols with at least one fact."""
    return R.list_symbols(TableSet(spark, root).read("bar_fact"))


def latest_bars_per_symbol(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The newest twenty facts of every symbol."""
    t = TableSet(spark, root)
    return R.latest_bars_per_symbol(t.read("bar_fact"), t.read("minute_dim"), n)


def answer_report_requests(spark: SparkSession, root: str) -> DataFrame:
    """A report request for every ledger job, from its bucket on for as many days as the day of the month; bounds and one bar each."""
    t = TableSet(spark, root)
    start = F.col("time_bucket")
    requests = t.read("job_runs").select(
        F.col("id").alias("request_id"), canonical_symbol("symbol").alias("symbol"), start.alias("start"),
        (start + F.make_dt_interval(days=F.dayofmonth(start))).alias("end"),
    )
    facts = t.read("bar_fact").join(t.read("minute_dim").select("time_id", "ts"), "time_id")
    bars = summary_bars(requests, facts)
    answered = resolve_ranges(requests, t.read("minute_dim")).join(bars, "request_id", "left")
    return answered.select(
        "request_id", "symbol", "lo_ts", "hi_ts", F.coalesce("bars", F.lit(0)).cast("bigint").alias("bars"),
        "open_price", "max_price", "min_price", "close_price", "total_volume", "trade_count",
    )


def check_trade_prices(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted trade beside the last bar that its symbol had closed by then, and how far the price is from it."""
    t = TableSet(spark, root)
    facts = t.read("bar_fact").join(t.read("minute_dim").select("time_id", "ts"), "time_id")
    closed = F.col("ts") + F.expr("INTERVAL 1 MINUTE")
    bar = F.struct("ts", "time_id", "close_price")
    trades = validate_trades(t.read("trade_msgs"))
    found = nearest_in_time(trades, F.col("event_time"), facts, closed, bar, "bar", by=("symbol",))
    price, close = ((F.col(c) * 10000).cast("decimal(18,0)") for c in ("price", "bar.close_price"))
    off = rounded_quotient((price - close) * 1000000, close)
    return found.select(
        "msg_id", "event_id", "symbol", "event_time", "price", F.col("bar.ts").alias("bar_ts"), F.col("bar.close_price").alias("bar_close"),
        (off.cast("decimal(28,0)") / 10000).cast("decimal(28,4)").alias("deviation_pct"),
    )


def continuous_bars(spark: SparkSession, root: str) -> DataFrame:
    """Minute bars for charts and models, in which quiet minutes carry the last close forward."""
    t = TableSet(spark, root)
    return R.continuous_bars(t.read("bar_fact"), t.read("minute_dim"))


# Reference SQL (DuckDB, tables registered as views under their names).
_SYMBOL_DAYS_SQL = """
select cast(ts as date) as day, symbol, arg_min(open_price, time_id) as open_price, arg_max(close_price, time_id) as close_price,
       sum(trade_count) as trades, sum(total_volume) as volume
from bar_fact join minute_dim using (time_id) group by 1, 2"""

DAILY_PRICE_CHANGE_SQL = f"""
with d as (select day, symbol, close_price, lag(close_price) over (partition by symbol order by day) as prev_close
           from ({_SYMBOL_DAYS_SQL})),
n as (select *, cast((close_price - prev_close) * 10000 as hugeint) * 1000000 as num, cast(prev_close * 10000 as hugeint) as den from d),
c as (select *, cast(cast(sign(num) * ((2 * abs(num) + den) // nullif(2 * den, 0)) as decimal(28,0)) * 0.0001 as decimal(28,4)) as change_pct
      from n)
select day, symbol, close_price, prev_close, change_pct,
       case when change_pct is not null
            then row_number() over (partition by day, change_pct is null order by change_pct desc, symbol) end as rank
from c"""

SECTOR_DAILY_REPORT_SQL = f"""
select day, exchange, sector, count(*) as symbol_count, cast(sum(trades) as bigint) as trades, cast(sum(volume) as bigint) as volume,
       count(*) filter (where close_price > open_price) as rising, count(*) filter (where close_price < open_price) as falling,
       count(*) filter (where close_price = open_price) as unchanged
from ({_SYMBOL_DAYS_SQL}) join symbols using (symbol) group by 1, 2, 3"""

_REPORT_SQL = """
select symbol || ':' || cast(f.time_id as varchar) as id, symbol, m.ts as timestamp, avg_price, max_price,
       min_price, open_price, close_price, total_volume, trade_count"""

QUERY_BARS_SQL = f"""
with m as (
  {_REPORT_SQL}, f.time_id
  from bar_fact f join minute_dim m on f.time_id = m.time_id
  where m.ts between timestamp '2026-03-02 09:00:00' and timestamp '2026-03-06 14:45:00'
    and avg_price between 20 and 200),
r as (select *, row_number() over (order by time_id desc, symbol) as rn, count(*) over () as total from m)
select rn, id, symbol, timestamp, avg_price, max_price, min_price, open_price, close_price, total_volume,
       trade_count, total
from r where rn between 21 and 40"""

FILTER_BARS_SQL = f"""
{_REPORT_SQL}
from bar_fact f join minute_dim m on f.time_id = m.time_id
where symbol = (select symbol from bar_fact group by symbol order by count(*) desc, symbol limit 1)
  and m.ts between timestamp '2026-02-02 09:00:00' and timestamp '2026-02-27 14:45:00'"""

REPORT_ROWS_SQL = f"""
{_REPORT_SQL}
from bar_fact f left join minute_dim m on f.time_id = m.time_id"""

JOIN_FACT_TIME_SQL = """
select symbol, f.time_id, avg_price, max_price, min_price, open_price, close_price, total_volume, trade_count,
       ts, hour_of_day, day_of_month, month_of_year, year
from bar_fact f join minute_dim m on f.time_id = m.time_id"""

ATTACH_TIMESTAMPS_SQL = """
select symbol, f.time_id, m.ts from bar_fact f left join minute_dim m on f.time_id = m.time_id"""

RESOLVE_TIME_BOUNDS_SQL = """
with r(range_id, lo, hi) as (values
  (1, timestamp '2026-02-16 00:00:00', timestamp '2026-02-17 23:59:00'),
  (2, timestamp '2026-03-02 11:31:00', timestamp '2026-03-02 12:59:00'),
  (3, timestamp '2025-12-01 00:00:00', timestamp '2026-01-05 09:00:00'),
  (4, timestamp '2026-06-26 14:00:00', timestamp '2026-12-31 00:00:00'),
  (5, timestamp '2027-01-01 00:00:00', timestamp '2027-02-01 00:00:00')),
b as (select range_id,
        (select min(ts) from minute_dim where ts >= lo) as lo_ts,
        (select max(ts) from minute_dim where ts <= hi) as hi_ts
      from r)
select range_id, lo_ts, hi_ts, (lo_ts is null or hi_ts is null or lo_ts > hi_ts) as empty from b"""

LIST_SYMBOLS_SQL = """
select row_number() over (order by symbol) as rn, symbol from (select distinct symbol from bar_fact)"""

LATEST_BARS_PER_SYMBOL_SQL = """
select symbol, rn, time_id, symbol || ':' || cast(time_id as varchar) as id, ts as timestamp, avg_price,
       max_price, min_price, open_price, close_price, total_volume, trade_count
from (select f.*, m.ts, row_number() over (partition by symbol order by f.time_id desc) as rn
      from bar_fact f left join minute_dim m on f.time_id = m.time_id)
where rn <= 20"""

ANSWER_REPORT_REQUESTS_SQL = """
with r as (select id as request_id, upper(symbol) as symbol, time_bucket as lo, time_bucket + to_days(cast(day(time_bucket) as integer)) as hi from job_runs),
f as (select f.*, ts from bar_fact f join minute_dim using (time_id)),
b as (select request_id, count(*) as bars, arg_min(open_price, time_id) as open_price, max(max_price) as max_price, min(min_price) as min_price,
             arg_max(close_price, time_id) as close_price, cast(sum(total_volume) as bigint) as total_volume,
             cast(sum(trade_count) as bigint) as trade_count
      from r join f on f.symbol = r.symbol and f.ts between r.lo and r.hi group by 1)
select r.request_id, r.symbol, (select min(ts) from minute_dim where ts >= r.lo) as lo_ts, (select max(ts) from minute_dim where ts <= r.hi) as hi_ts,
       coalesce(bars, 0) as bars, open_price, max_price, min_price, close_price, total_volume, trade_count
from r left join b using (request_id)"""

CHECK_TRADE_PRICES_SQL = f"""
with t as ({VALIDATE_TRADES_SQL}),
f as (select symbol, ts, time_id, close_price, ts + interval 1 minute as closed from bar_fact join minute_dim using (time_id)),
j as (select t.*, f.ts as bar_ts, f.close_price as bar_close from t asof left join f on t.symbol = f.symbol and t.event_time >= f.closed),
n as (select *, cast((price - bar_close) * 10000 as hugeint) * 1000000 as num, cast(bar_close * 10000 as hugeint) as den from j)
select msg_id, event_id, symbol, event_time, price, bar_ts, bar_close,
       cast(cast(sign(num) * ((2 * abs(num) + den) // nullif(2 * den, 0)) as decimal(28,0)) * 0.0001 as decimal(28,4)) as deviation_pct
from n"""

CONTINUOUS_BARS_SQL = """
with f as (select f.*, cast(m.ts as date) as day from bar_fact f join minute_dim m using (time_id)),
g as (select d.symbol, d.day, m.time_id, m.ts
      from (select symbol, day, min(time_id) as first_id from f group by 1, 2) d
      join minute_dim m on cast(m.ts as date) = d.day and m.time_id >= d.first_id),
c as (select g.symbol, g.time_id, g.ts, f.trade_count as n, f.total_volume as v, f.open_price as o, f.max_price as h, f.min_price as l,
             last_value(f.close_price ignore nulls) over (partition by g.symbol, g.day order by g.time_id) as c
      from g left join f on f.symbol = g.symbol and f.time_id = g.time_id)
select symbol, time_id, ts as timestamp, coalesce(o, c) as open_price, coalesce(h, c) as max_price, coalesce(l, c) as min_price,
       c as close_price, coalesce(v, 0) as total_volume, coalesce(n, 0) as trade_count, n is null as filled from c"""
