"""Intake jobs over a folder of tables: decode, validate, quarantine, land raw trades.

Each function takes a session and the folder holding the tables and returns
a DataFrame.  Jobs that must leave tables behind write them under a fresh run
folder in the shared work area (see :mod:`candela.session`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela import session as S
from candela.operators import ingest as I
from candela.operators.bars import rebuild_requests
from candela.plans.pipeline import checkpointed
from candela.sources.store import write_partitioned
from candela.sources.tables import TableSet, read_written, write_table


def decode_trades(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct message parsed into typed fields, with a malformed flag."""
    msgs = I.distinct_messages(TableSet(spark, root).read("trade_msgs").select("msg_id", "payload"))
    return I.decode_trades(msgs).select(
        "msg_id", "malformed", "event_id", "symbol", "price", "volume", "event_time_text"
    )


def validate_trades(spark: SparkSession, root: str) -> DataFrame:
    """Accepted messages as typed trades."""
    return I.validate_trades(TableSet(spark, root).read("trade_msgs")).select(
        "msg_id", "event_id", "symbol", "price", "volume", "event_time"
    )


def payload_fields(spark: SparkSession, root: str) -> DataFrame:
    """Fields that payloads carry, by JSON kind, to notice producers that changed their format."""
    return I.payload_fields(TableSet(spark, root).read("trade_msgs"))


def validation_errors(spark: SparkSession, root: str) -> DataFrame:
    """Every failing field of every rejected message."""
    return I.validation_errors(TableSet(spark, root).read("trade_msgs"))


def reject_trades(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages with their first reason, written to a quarantine table."""
    out = S.new_run_dir(spark, "reject_trades")
    write_table(I.reject_trades(TableSet(spark, root).read("trade_msgs")), f"{out}/rejected_messages")
    return read_written(spark, f"{out}/rejected_messages", "rejected_messages")


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct, accepted and rejected message counts."""
    return I.ingest_counts(TableSet(spark, root).read("trade_msgs"))


def to_raw_trades(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows of the accepted messages, one per event id, latest arrival winning."""
    return I.to_raw_trades(TableSet(spark, root).read("trade_msgs"))


def upsert_raw_trades(spark: SparkSession, root: str) -> DataFrame:
    """The raw table merged with the accepted messages, written partitioned by event date."""
    t = TableSet(spark, root)
    merged = I.upsert_raw_trades(t.read("raw_trades"), t.read("trade_msgs"))
    return write_partitioned(merged, S.new_run_dir(spark, "upsert_raw_trades"), "raw_trades")


def duplicate_event_versions(spark: SparkSession, root: str) -> DataFrame:
    """Event ids seen in more than one version."""
    t = TableSet(spark, root)
    return I.duplicate_event_versions(t.read("raw_trades"), t.read("trade_msgs"))


def encode_trade_records(spark: SparkSession, root: str) -> DataFrame:
    """Accepted trades as records keyed by symbol, partitioned so a key stays in one partition."""
    recs = I.encode_trade_records(TableSet(spark, root).read("trade_msgs"))
    out = S.new_run_dir(spark, "encode_trade_records")
    write_table(I.partition_by_key(recs), f"{out}/trade_records")
    return spark.read.parquet(f"{out}/trade_records").select("msg_id", "key", "value")


def intake_trades(spark: SparkSession, root: str) -> DataFrame:
    """Intake: field errors and counts are written; accepted requests are published by key."""
    out = S.new_run_dir(spark, "intake_trades")
    view = checkpointed(I.intake_view(TableSet(spark, root).read("trade_msgs")))
    write_table(I.errors_from_view(view), f"{out}/field_errors")
    write_table(I.counts_from_view(view), f"{out}/intake_counts")
    write_table(I.partition_by_key(I.records_from_view(view)), f"{out}/trade_records")
    return spark.read.parquet(f"{out}/trade_records").select("msg_id", "key", "value")


def ingest_trades(spark: SparkSession, root: str) -> DataFrame:
    """The whole batch intake: quarantine, field errors, counts and the merged raw table.

    The rebuild requests of the batch are saved before raw is rewritten, so a
    retry after a failed raw write still knows which buckets a correction left.
    """
    t = TableSet(spark, root)
    raw = t.read("raw_trades")
    out = S.new_run_dir(spark, "ingest_trades")
    view = checkpointed(I.intake_view(t.read("trade_msgs")))
    write_table(I.rejects_from_view(view), f"{out}/rejected_messages")
    write_table(I.errors_from_view(view), f"{out}/field_errors")
    write_table(I.counts_from_view(view).withColumn("batch_id", F.lit(0).cast("bigint")), f"{out}/intake_counts")
    acc = I.accepted_from_view(view)
    write_table(rebuild_requests(I.touched_buckets(acc, raw), F.lit(0)), f"{out}/rebuild_requests")
    merged = I.merge_raw(raw, I.latest_versions(acc, "msg_id"))
    return write_partitioned(merged, out, "raw_trades")


# Reference SQL (DuckDB, tables registered as views under their names).
# One decoded row per distinct message; JSON token kinds come from json_type.
DECODED_MESSAGES_SQL = r"""
with m0 as (select * from trade_msgs qualify row_number() over (partition by msg_id) = 1),
m as (select msg_id, msg_key, payload, broker_ts, case when json_valid(payload) then payload end as j from m0),
d as (
  select msg_id, msg_key, payload, broker_ts, coalesce(json_type(j) = 'OBJECT', false) as obj,
         json_type(j, '$.eventId') as k_id, json_type(j, '$.symbol') as k_sym, json_type(j, '$.price') as k_price,
         json_type(j, '$.volume') as k_vol, json_type(j, '$.eventTime') as k_time,
         json_extract_string(j, '$.eventId') as id_text, json_extract_string(j, '$.symbol') as sym_text,
         json_extract_string(j, '$.price') as price_text, json_extract_string(j, '$.volume') as vol_text,
         json_extract_string(j, '$.eventTime') as time_text
  from m),
t as (
  select msg_id, msg_key, payload, broker_ts, not obj as malformed,
         case when k_id = 'VARCHAR' then id_text end as event_id,
         case when k_sym = 'VARCHAR' then sym_text end as symbol,
         case when k_price in ('VARCHAR', 'DOUBLE', 'UBIGINT', 'BIGINT') then try_cast(price_text as decimal(38,18)) end as price,
         case when k_vol in ('UBIGINT', 'BIGINT') then try_cast(vol_text as bigint)
              when k_vol = 'VARCHAR' and regexp_matches(vol_text, '^-?[0-9]+$') then try_cast(vol_text as bigint) end as volume,
         case when k_time = 'VARCHAR' then time_text end as event_time_text
  from d),
c as (
  select *,
         case when regexp_matches(event_time_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?$')
              then try_cast(regexp_replace(event_time_text, '(\.[0-9]{6})[0-9]+$', '\1') as timestamp) end as event_time
  from t),
r as (
  select *,
         case when malformed then 'payload'
              when not coalesce(regexp_matches(event_id, '[^ \t\n\r]') and length(event_id) <= 36, false) then 'eventId'
              when not coalesce(regexp_matches(symbol, '[^ \t\n\r]') and length(symbol) <= 10, false) then 'symbol'
              when not coalesce(price > 0 and price <= 9999999.9999, false) then 'price'
              when not coalesce(volume > 0, false) then 'volume'
              when event_time is null then 'eventTime' end as reason
  from c)"""

PAYLOAD_FIELDS_SQL = """
with m as (select msg_id, any_value(payload) as payload, any_value(broker_ts) as broker_ts from trade_msgs group by msg_id),
f as (select broker_ts, payload::json as j, unnest(json_keys(payload::json)) as field
      from m where json_valid(payload) and json_type(case when json_valid(payload) then payload end) = 'OBJECT')
select field, case json_type(j -> ('$."' || field || '"')) when 'VARCHAR' then 'string' when 'BOOLEAN' then 'boolean'
              when 'NULL' then 'null' when 'OBJECT' then 'object' when 'ARRAY' then 'array' else 'number' end as kind,
       count(*) as messages, min(broker_ts) as first_seen, max(broker_ts) as last_seen
from f group by 1, 2"""

DECODE_TRADES_SQL = DECODED_MESSAGES_SQL + """
select msg_id, malformed, event_id, symbol, price, volume, event_time_text from r"""

VALIDATE_TRADES_SQL = DECODED_MESSAGES_SQL + """
select msg_id, event_id, upper(symbol) as symbol, cast(round(price, 4) as decimal(18,4)) as price, volume, event_time
from r where reason is null"""

REJECT_TRADES_SQL = DECODED_MESSAGES_SQL + """
select msg_id, msg_key, payload, reason from r where reason is not null"""

INGEST_COUNTS_SQL = DECODED_MESSAGES_SQL + """
select count(*) as messages, count(*) filter (where reason is null) as accepted,
       count(*) filter (where reason is not null) as rejected from r"""

_ACCEPTED_SQL = """,
v as (select msg_id, event_id, upper(symbol) as symbol, cast(round(price, 4) as decimal(18,4)) as price, volume, event_time
      from r where reason is null)"""

DUPLICATE_EVENT_VERSIONS_SQL = DECODED_MESSAGES_SQL + _ACCEPTED_SQL + """,
a as (select event_id, symbol, price, volume, event_time, 1 as msg, false as stored from v
      union all
      select event_id, upper(symbol), price, volume, event_time, 0, true from raw_trades
      where event_id in (select event_id from v))
select event_id, count(distinct (symbol, price, volume, event_time)) as versions, sum(msg) as messages,
       bool_or(stored) as stored, count(distinct symbol) > 1 as symbol_changed,
       count(distinct date_trunc('minute', event_time)) > 1 as bucket_changed
from a group by event_id having count(distinct (symbol, price, volume, event_time)) >= 2"""
