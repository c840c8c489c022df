"""Jobs that look back: bars as known on their own day, and what became of every trade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela import session as S
from candela.operators import history as H
from candela.operators import ingest as I
from candela.plans.intake import DECODED_MESSAGES_SQL
from candela.plans.pipeline import checkpointed
from candela.plans.streams import WAREHOUSE_TABLES, run_stream_job
from candela.sources.tables import TableSet


def bar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Each minute's bar at the end of its day, beside the bar after all corrections."""
    S.shared_dir(spark)
    t = TableSet(spark, root)
    raw = t.read("raw_trades")
    accepted = I.accepted_trades(t.read("trade_msgs"), keep=("msg_id", "broker_ts"))
    accepted = checkpointed(accepted.withColumn("day", H.broker_day("broker_ts")).drop("broker_ts"))
    return H.bar_revisions(accepted, raw, I.merge_raw(raw, I.latest_versions(accepted, "msg_id")))


def trace_trades(spark: SparkSession, root: str) -> DataFrame:
    """The fate of every event id after the stream has read all messages."""
    store = run_stream_job(spark, root, "trace_trades", ("raw", "bars"), WAREHOUSE_TABLES).store
    checked = I.checked_messages(TableSet(spark, root).read("trade_msgs").select("msg_id", "payload"))
    return H.trace_trades(checked.select("msg_id", "event_id", "reason"), store.read("raw_trades"), store.read("bar_fact"), store.read("symbols"))


# Reference SQL (DuckDB, tables registered as views under their names).
_VERSIONS_SQL = DECODED_MESSAGES_SQL + """,
v as (select event_id, upper(symbol) as symbol, cast(round(price, 4) as decimal(18,4)) as price, volume, event_time,
             msg_id as seq, false as stored, cast(broker_ts as date) as day
      from r where reason is null
      union all
      select event_id, upper(symbol), price, volume, event_time, seq, true, cast(created_at as date) from raw_trades),
final as (select * from v qualify row_number() over (partition by event_id order by seq desc, stored desc) = 1)"""

_BAR_SQL = """select symbol, date_trunc('minute', event_time) as time_bucket,
       first(price order by event_time, event_id) as o, max(price) as h, min(price) as l,
       last(price order by event_time, event_id) as c, cast(sum(volume) as bigint) as v, count(*) as n"""

BAR_REVISIONS_SQL = _VERSIONS_SQL + f""",
known as (select * from v x where x.day <= cast(x.event_time as date) and not exists (
            select 1 from v y where y.event_id = x.event_id and y.day <= cast(x.event_time as date)
            and (x.stored and not y.stored or not x.stored and not y.stored and y.seq > x.seq))),
a as ({_BAR_SQL} from known group by 1, 2),
b as ({_BAR_SQL} from final group by 1, 2)
select coalesce(a.symbol, b.symbol) as symbol, coalesce(a.time_bucket, b.time_bucket) as time_bucket,
       case when a.n is null then 'added' when b.n is null then 'removed'
            when (a.o, a.h, a.l, a.c, a.v, a.n) <> (b.o, b.h, b.l, b.c, b.v, b.n) then 'revised' else 'unchanged' end as status,
       a.c as first_close, b.c as last_close, a.v as first_volume, b.v as last_volume, a.n as first_count, b.n as last_count
from a full join b on a.symbol = b.symbol and a.time_bucket = b.time_bucket"""

TRACE_TRADES_SQL = _VERSIONS_SQL + """,
touched as (select distinct symbol, date_trunc('minute', event_time) as time_bucket from v
            where event_id in (select event_id from v where not stored)),
sent as (select event_id, count(*) as messages, count(*) filter (where reason is null) as accepted,
                last(reason order by msg_id) as reason
         from r where event_id is not null group by 1),
kept as (select event_id, symbol, date_trunc('minute', event_time) as time_bucket from final)
select event_id, coalesce(messages, 0) as messages, coalesce(accepted, 0) as accepted, symbol, time_bucket,
       case when time_bucket is null then 'rejected'
            when symbol not in (select symbol from symbols) then 'held'
            when (symbol, time_bucket) in (select (symbol, time_bucket) from touched)
              or (symbol, epoch_ms(time_bucket) // 60000) in (select (symbol, time_id) from bar_fact) then 'loaded'
            else 'stored' end as outcome,
       case when time_bucket is null then reason end as reason
from sent full join kept using (event_id)"""
