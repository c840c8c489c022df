"""Declared schemas of every table the library reads or writes.

Tables are always read with these schemas, never inferred, so that a dirty
file fails loudly instead of silently changing a column type.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 4)
WIRE_PRICE = T.DecimalType(38, 18)
NTZ = T.TimestampNTZType()

JOB_TYPE_STAGING = "BUILD_STAGING_1M"


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TRADE_MSGS = _s(
    ("msg_id", T.LongType()),
    ("topic_partition", T.IntegerType()),
    ("msg_offset", T.LongType()),
    ("msg_key", T.StringType()),
    ("payload", T.StringType()),
    ("broker_ts", T.TimestampType()),
)

RAW_TRADES = _s(
    ("event_id", T.StringType()),
    ("symbol", T.StringType()),
    ("price", PRICE),
    ("volume", T.LongType()),
    ("event_time", NTZ),
    ("created_at", NTZ),
    ("seq", T.LongType()),
)

# The raw layer fed by a topic: rows know the record they came from, null for those stored before.
TOPIC_TRADES = T.StructType([
    *RAW_TRADES.fields,
    *_s(("broker_ts", T.TimestampType()), ("topic_partition", T.IntegerType()), ("msg_offset", T.LongType())).fields,
])

SYMBOLS = _s(
    ("symbol", T.StringType()),
    ("company_name", T.StringType()),
    ("sector", T.StringType()),
    ("exchange", T.StringType()),
    ("created_at", NTZ),
)

MINUTE_DIM = _s(
    ("time_id", T.LongType()),
    ("ts", NTZ),
    ("minute_of_hour", T.IntegerType()),
    ("hour_of_day", T.IntegerType()),
    ("day_of_month", T.IntegerType()),
    ("month_of_year", T.IntegerType()),
    ("year", T.IntegerType()),
)

BAR_STAGE = _s(
    ("symbol", T.StringType()),
    ("time_bucket", NTZ),
    ("open_price", PRICE),
    ("close_price", PRICE),
    ("high_price", PRICE),
    ("low_price", PRICE),
    ("total_volume", T.LongType()),
    ("event_count", T.LongType()),
    ("created_at", NTZ),
)

BAR_FACT = _s(
    ("symbol", T.StringType()),
    ("time_id", T.LongType()),
    ("avg_price", PRICE),
    ("max_price", PRICE),
    ("min_price", PRICE),
    ("open_price", PRICE),
    ("close_price", PRICE),
    ("total_volume", T.LongType()),
    ("trade_count", T.LongType()),
    ("created_at", NTZ),
)

# Changes of the fact table: its measures before or after, per day, fact and kind of change.
FACT_CHANGES = T.StructType([
    T.StructField("day", T.DateType()),
    *BAR_FACT.fields[:2],
    T.StructField("change_type", T.StringType()),
    *BAR_FACT.fields[2:-1],
])

JOB_RUNS = _s(
    ("id", T.LongType()),
    ("job_id", T.StringType()),
    ("job_type", T.StringType()),
    ("symbol", T.StringType()),
    ("time_bucket", NTZ),
    ("status", T.StringType()),
    ("retry_count", T.IntegerType()),
    ("duration_ms", T.LongType()),
    ("error_msg", T.StringType()),
    ("created_at", NTZ),
    ("updated_at", NTZ),
)

JOB_ATTEMPTS = _s(
    ("job_id", T.StringType()),
    ("job_type", T.StringType()),
    ("symbol", T.StringType()),
    ("time_bucket", NTZ),
    ("attempt_seq", T.LongType()),
    ("retry_count", T.IntegerType()),
    ("ok", T.BooleanType()),
    ("duration_ms", T.LongType()),
    ("error_msg", T.StringType()),
    ("at", NTZ),
)

REQUEST_LOG = _s(
    ("req_id", T.LongType()),
    ("run_id", T.StringType()),
    ("phase", T.StringType()),
    ("level", T.IntegerType()),
    ("worker", T.IntegerType()),
    ("status_code", T.IntegerType()),
    ("latency_ms", T.LongType()),
    ("sent_at", T.TimestampType()),
)

DELAY_SAMPLES = _s(
    ("sample_id", T.LongType()),
    ("stage", T.StringType()),
    ("symbol", T.StringType()),
    ("e2e_ms", T.LongType()),
    ("found", T.BooleanType()),
    ("sampled_at", T.TimestampType()),
)

COUNTER_SNAPSHOTS = _s(
    ("series", T.StringType()),
    ("ts", NTZ),
    ("partition", T.IntegerType()),
    ("value", T.LongType()),
)

EVENTS = _s(
    ("event_id", T.LongType()),
    ("ts", NTZ),
    ("user_id", T.LongType()),
    ("event_type", T.StringType()),
    ("value", T.DoubleType()),
    ("props", T.StringType()),
)

# Tables written by the library itself.
REBUILD_REQUESTS = _s(
    ("symbol", T.StringType()),
    ("time_bucket", NTZ),
    ("job_type", T.StringType()),
    ("job_id", T.StringType()),
)

QUARANTINE = _s(
    ("job_id", T.StringType()),
    ("job_type", T.StringType()),
    ("symbol", T.StringType()),
    ("time_bucket", NTZ),
    ("retry_count", T.IntegerType()),
    ("reason", T.StringType()),
)

REJECTED_MESSAGES = _s(
    ("msg_id", T.LongType()),
    ("msg_key", T.StringType()),
    ("payload", T.StringType()),
    ("reason", T.StringType()),
)

FIELD_ERRORS = _s(
    ("msg_id", T.LongType()),
    ("field", T.StringType()),
    ("message", T.StringType()),
)

INTAKE_COUNTS = _s(
    ("batch_id", T.LongType()),
    ("messages", T.LongType()),
    ("accepted", T.LongType()),
    ("rejected", T.LongType()),
)

HOT_BARS = _s(
    ("symbol", T.StringType()),
    ("rn", T.LongType()),
    ("time_id", T.LongType()),
    ("avg_price", PRICE),
    ("max_price", PRICE),
    ("min_price", PRICE),
    ("open_price", PRICE),
    ("close_price", PRICE),
    ("total_volume", T.LongType()),
    ("trade_count", T.LongType()),
)

TABLES: dict[str, T.StructType] = {
    "trade_msgs": TRADE_MSGS,
    "raw_trades": RAW_TRADES,
    "topic_trades": TOPIC_TRADES,
    "symbols": SYMBOLS,
    "minute_dim": MINUTE_DIM,
    "bar_stage": BAR_STAGE,
    "bar_fact": BAR_FACT,
    "job_runs": JOB_RUNS,
    "job_attempts": JOB_ATTEMPTS,
    "request_log": REQUEST_LOG,
    "delay_samples": DELAY_SAMPLES,
    "counter_snapshots": COUNTER_SNAPSHOTS,
    "events": EVENTS,
    "rebuild_requests": REBUILD_REQUESTS,
    "quarantine": QUARANTINE,
    "rejected_messages": REJECTED_MESSAGES,
    "field_errors": FIELD_ERRORS,
    "intake_counts": INTAKE_COUNTS,
    "hot_bars": HOT_BARS,
}
