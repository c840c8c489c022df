"""Trade intake: decode, validate, quarantine, and land trades in the raw layer.

Every operator takes the landed messages (``msg_id``, ``msg_key``,
``payload``, ...) and is a pure DataFrame function.  A message is identified
by ``msg_id``; rows repeating a ``msg_id`` are copies of one message.  The
JSON payload is parsed once per message; the wide ``payload`` column is
dropped before any shuffle that does not need it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions import trades as TR
from candela.functions.timecols import minute_start


def distinct_messages(msgs: DataFrame) -> DataFrame:
    """One row per ``msg_id`` (copies of a message are equal, so any one is kept)."""
    return msgs.dropDuplicates(["msg_id"])


def decode_trades(msgs: DataFrame) -> DataFrame:
    """Parse each message's JSON payload into typed fields.

    Adds ``malformed`` (payload is not a JSON object) and the wire fields
    ``event_id``, ``symbol``, ``price`` (exact ``decimal(38,18)``),
    ``volume`` and ``event_time_text``; other columns are kept.
    """
    decoded = msgs.withColumn("_parsed", TR.parse_with_end("payload")).withColumn("_v", TR.payload_value("payload", F.col("_parsed")))
    # The object is taken apart once, and the kinds that several tests need are named once.
    decoded = decoded.withColumn("_wire", TR.wire_fields(F.col("_v")))
    decoded = decoded.withColumns({f"_{f}_kind": TR.variant_kind(F.col(f"_wire.{f}")) for f in ("price", "volume")})
    # A payload that is not an object has no fields, so each field is
    # already null for it; no field needs a guard on the object test.
    fields = F.struct(
        F.col("_wire").isNull().alias("malformed"),
        TR.text_field(F.col("_wire.eventId")).alias("event_id"),
        TR.text_field(F.col("_wire.symbol")).alias("symbol"),
        TR.price_field(F.col("_wire.price"), F.col("_price_kind")).alias("price"),
        TR.volume_field(F.col("_wire.volume"), F.col("_volume_kind")).alias("volume"),
        TR.text_field(F.col("_wire.eventTime")).alias("event_time_text"),
    )
    # The fields come out of a one-row generator.  A filter on them (accepted
    # or rejected) then stays above the decode; pushed below it, the filter
    # would inline and re-run the JSON parse once per rule.
    return decoded.select(*msgs.columns, F.inline(F.array(fields)))


def _rules(event_time: Column | None = None) -> TR.RuleColumns:
    return TR.rule_failures(
        F.col("malformed"),
        F.col("event_id"),
        F.col("symbol"),
        F.col("price"),
        F.col("volume"),
        TR.parsed_time(F.col("event_time_text")) if event_time is None else event_time,
    )


def checked_messages(msgs: DataFrame) -> DataFrame:
    """Decoded messages with ``reason`` (first failing check, null when accepted)."""
    d = decode_trades(msgs)
    return d.withColumn("reason", TR.first_failure(_rules()))


def intake_view(msgs: DataFrame, keep: tuple[str, ...] = ("msg_id", "msg_key")) -> DataFrame:
    """Every message decoded once, with all that intake outputs need.

    Columns: ``keep``, ``reason``, ``errors`` (failing fields with messages),
    the typed trade (``event_id``, ``symbol``, ``price``, ``volume``,
    ``event_time``), the wire price and time text for topic records, and the
    payload for rejected messages only (accepted rows carry no payload, which
    keeps a materialized view narrow).  The ``*_from_view`` functions derive
    each output from it, so jobs that write several outputs materialize this
    once instead of parsing every payload per output.
    """
    d = decode_trades(msgs).withColumn("event_time", TR.parsed_time(F.col("event_time_text")))
    rules = _rules(F.col("event_time"))
    d = d.withColumn("reason", TR.first_failure(rules))
    return d.select(
        *[F.col(k) for k in keep],
        "reason",
        TR.failing_fields(rules).alias("errors"),
        *_typed(F.col("event_time")),
        F.col("price").alias("wire_price"),
        "event_time_text",
        F.when(F.col("reason").isNotNull(), F.col("payload")).alias("payload"),
    )


def accepted_from_view(view: DataFrame, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Accepted typed trades from an intake view."""
    return view.where(F.col("reason").isNull()).select(*keep, "event_id", "symbol", "price", "volume", "event_time")


def rejects_from_view(view: DataFrame) -> DataFrame:
    """Quarantine rows from an intake view, one per message."""
    rej = view.where(F.col("reason").isNotNull()).select("msg_id", "msg_key", "payload", "reason")
    return rej.dropDuplicates(["msg_id"])


def errors_from_view(view: DataFrame) -> DataFrame:
    """Field errors from an intake view, one per message and failing field."""
    errs = view.select("msg_id", F.explode("errors").alias("e"))
    return errs.select("msg_id", "e.field", "e.message").dropDuplicates(["msg_id", "field"])


def counts_from_view(view: DataFrame) -> DataFrame:
    """Distinct, accepted and rejected message counts from an intake view."""
    per_msg = view.select("msg_id", F.col("reason").isNull().alias("ok")).groupBy("msg_id").agg(F.max("ok").alias("ok"))
    return per_msg.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("ok")).alias("accepted"),
    ).select("messages", "accepted", (F.col("messages") - F.col("accepted")).alias("rejected"))


def _typed(event_time: Column) -> list[Column]:
    return [
        F.col("event_id"),
        TR.canonical_symbol("symbol").alias("symbol"),
        TR.stored_price(F.col("price")).alias("price"),
        F.col("volume"),
        event_time.alias("event_time"),
    ]


def accepted_trades(msgs: DataFrame, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Accepted messages as typed trades (copies of a message are not removed).

    Symbol is upper-cased, price rounded half up to four places, time parsed
    with fraction digits beyond the sixth dropped.
    """
    c = checked_messages(msgs).where(F.col("reason").isNull())
    return c.select(*[F.col(k) for k in keep], *_typed(TR.parsed_time(F.col("event_time_text"))))


def validate_trades(msgs: DataFrame) -> DataFrame:
    """One typed row per accepted message; repeated event ids stay, one row each."""
    acc = accepted_trades(msgs)
    return acc.dropDuplicates(["msg_id"])


def validation_errors(msgs: DataFrame) -> DataFrame:
    """One row per rejected message and failing field, with a message text."""
    d = decode_trades(msgs.select("msg_id", "payload"))
    errs = d.select("msg_id", F.explode(TR.failing_fields(_rules())).alias("e"))
    return errs.select("msg_id", "e.field", "e.message").dropDuplicates(["msg_id", "field"])


def reject_trades(msgs: DataFrame) -> DataFrame:
    """Quarantine rows: every rejected message with its key, payload and first reason."""
    c = checked_messages(msgs.select("msg_id", "msg_key", "payload"))
    rej = c.where(F.col("reason").isNotNull()).select("msg_id", "msg_key", "payload", "reason")
    return rej.dropDuplicates(["msg_id"])


def ingest_counts(msgs: DataFrame) -> DataFrame:
    """One row: distinct messages, accepted and rejected.

    Only ``msg_id`` and a flag are shuffled for the distinct count.
    """
    c = checked_messages(msgs.select("msg_id", "payload"))
    per_msg = c.select("msg_id", F.col("reason").isNull().alias("ok")).groupBy("msg_id").agg(F.max("ok").alias("ok"))
    return per_msg.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("ok")).alias("accepted"),
    ).select("messages", "accepted", (F.col("messages") - F.col("accepted")).alias("rejected"))


def to_raw_trades(msgs: DataFrame, now: Column | None = None) -> DataFrame:
    """Raw-layer rows: one per event id among accepted messages, latest arrival winning.

    ``seq`` is the winning message's ``msg_id``; ``created_at`` is the run time.
    Copies of a message need no separate removal: they carry the same
    ``msg_id`` and agree on every value.
    """
    acc = accepted_trades(msgs)
    return latest_versions(acc, "msg_id", now)


# What orders the records of a topic: a correction may lie in another partition than what it corrects.
ARRIVAL = ("broker_ts", "topic_partition", "msg_offset")


def latest_versions(trades: DataFrame, seq_col: str, now: Column | None = None, order: tuple[str, ...] = ()) -> DataFrame:
    """The newest version of each event id, as raw rows: that of the largest ``seq_col``, or the last by the columns ``order``, which are kept."""
    ts = now if now is not None else F.localtimestamp()
    version = F.struct("symbol", "price", "volume", "event_time", F.col(seq_col).alias("seq"), *order)
    # Dealt first, so that trades are sorted once and not again after the shuffle; few ids have several versions to combine before it.
    win = trades.repartition("event_id").groupBy("event_id").agg(F.max_by(version, F.struct(*order) if order else F.col(seq_col)).alias("v"))
    return win.select(
        "event_id",
        "v.symbol",
        "v.price",
        "v.volume",
        "v.event_time",
        ts.cast("timestamp_ntz").alias("created_at"),
        "v.seq",
        *[f"v.{c}" for c in order],
    )


def merge_raw(raw: DataFrame, updates: DataFrame, order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Merge new raw rows into the raw layer by event id; the one that is last by ``order`` wins.

    Stored rows whose id is not updated are kept unchanged; those without a
    place in the order lose to any update.  Because the order decides, merging
    the same updates twice, or in any order, gives the same table.
    """
    values = F.struct(*[c for c in raw.columns if c != "event_id"])
    old, new = raw.select("event_id", values.alias("_old")), updates.select("event_id", values.alias("_new"))

    def place(row: str) -> Column:
        return F.struct(*[F.col(f"{row}.{c}") for c in order])

    replaced = F.col("_old").isNull() | (F.col("_new").isNotNull() & (place("_new") > place("_old")))
    merged = old.join(new, "event_id", "full").select("event_id", F.when(replaced, F.col("_new")).otherwise(F.col("_old")).alias("_row"))
    return merged.select(*[c if c == "event_id" else f"_row.{c}" for c in raw.columns])


def upsert_raw_trades(raw: DataFrame, msgs: DataFrame, now: Column | None = None) -> DataFrame:
    """The raw table after merging the accepted messages."""
    return merge_raw(raw, to_raw_trades(msgs, now))


def encode_trade_records(msgs: DataFrame) -> DataFrame:
    """Topic records for accepted messages: key = upper-cased symbol, value = trade JSON.

    The value carries the price as sent (a JSON number, not rounded), the
    volume as an integer and the event time text as sent.
    """
    return records_from_view(intake_view(msgs.select("msg_id", "payload"), keep=("msg_id",)))


def records_from_view(view: DataFrame) -> DataFrame:
    """Topic records of the accepted messages of an intake view."""
    value = F.to_json(
        F.struct(
            F.col("event_id").alias("eventId"),
            F.col("symbol").alias("symbol"),
            F.col("wire_price").alias("price"),
            F.col("volume").alias("volume"),
            F.col("event_time_text").alias("eventTime"),
        )
    )
    out = view.where(F.col("reason").isNull()).select("msg_id", F.col("symbol").alias("key"), value.alias("value"))
    return out.dropDuplicates(["msg_id"])


def partition_by_key(records: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition records by key so that all records of a key share a partition."""
    if partitions:
        return records.repartition(partitions, "key")
    return records.repartition("key")


def touched_buckets(accepted: DataFrame, raw: DataFrame) -> DataFrame:
    """Distinct (symbol, minute) buckets an accepted batch touches.

    A bucket is touched by an accepted trade's own minute and by the minute of
    the stored version it replaces, since a correction must also rebuild the
    bucket it leaves.
    """
    return touched_buckets_of(accepted, stored_versions(accepted, raw)).distinct()


def stored_versions(accepted: DataFrame, raw: DataFrame) -> DataFrame:
    """The stored raw rows (event_id, symbol, event_time) of the accepted event ids.

    Only raw's key columns are scanned; the batch's ids are the small side of
    the semi-join, so the planner broadcasts them when their size allows.
    """
    return raw.join(accepted.select("event_id"), "event_id", "left_semi").select("event_id", "symbol", "event_time")


def touched_buckets_of(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Touched buckets, with repeats, from accepted trades and their already-found stored versions."""
    new_b = accepted.select("symbol", minute_start("event_time").alias("time_bucket"))
    old_b = stored.select(TR.canonical_symbol("symbol").alias("symbol"), minute_start("event_time").alias("time_bucket"))
    return new_b.unionByName(old_b)


def payload_fields(msgs: DataFrame) -> DataFrame:
    """Which top-level fields payloads carry, of which JSON kind, in how many messages and since when.

    Messages count once per ``msg_id``; payloads that are not a JSON object are
    left out, rejected trades are not.  A quoted number is a string; of a
    repeated field the last value counts.
    """
    parsed = distinct_messages(msgs.select("msg_id", "payload", "broker_ts")).select(
        "broker_ts", TR.payload_value("payload", TR.parse_with_end("payload")).alias("_v")
    )
    objects = parsed.where(TR.is_json_object(F.col("_v")))
    fields = objects.lateralJoin(objects.sparkSession.tvf.variant_explode(F.col("_v").outer()))
    return fields.groupBy(F.col("key").alias("field"), TR.json_kind(F.col("value")).alias("kind")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("broker_ts").alias("first_seen"), F.max("broker_ts").alias("last_seen")
    )


def messages_of_records(records: DataFrame) -> DataFrame:
    """Topic records (key, value, partition, offset, timestamp) as trade messages.

    These are the columns Spark's topic source delivers, in a batch or a
    stream.  ``msg_id`` is made from partition and offset, so a record
    delivered twice has one id and ids rise with the offset; it holds offsets
    below 2^44 and partitions below 2^19.  It does not tell which of two
    partitions' records came last; the columns ``ARRIVAL`` do.
    """
    partition, offset = F.col("partition").cast("int"), F.col("offset").cast("bigint")
    return records.select(
        F.shiftleft(partition.cast("bigint"), 44).bitwiseOR(offset).alias("msg_id"),
        partition.alias("topic_partition"),
        offset.alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("broker_ts"),
    )


def duplicate_event_versions(raw: DataFrame, msgs: DataFrame) -> DataFrame:
    """Event ids seen in more than one version, and whether a correction moved them.

    A version is (upper-cased symbol, price, volume, event_time) of the stored
    row or of an accepted message.
    """
    acc = accepted_trades(msgs).dropDuplicates(["msg_id"])
    from_msgs = acc.select(
        "event_id", "symbol", "price", "volume", "event_time", F.lit(1).alias("_msg"), F.lit(False).alias("_stored")
    )
    from_raw = raw.join(acc.select("event_id").distinct(), "event_id", "left_semi").select(
        "event_id",
        TR.canonical_symbol("symbol").alias("symbol"),
        "price",
        "volume",
        "event_time",
        F.lit(0).alias("_msg"),
        F.lit(True).alias("_stored"),
    )
    allv = from_msgs.unionByName(from_raw)
    per_id = allv.groupBy("event_id").agg(
        F.count_distinct(F.struct("symbol", "price", "volume", "event_time")).alias("versions"),
        F.sum("_msg").cast("bigint").alias("messages"),
        F.max("_stored").alias("stored"),
        (F.count_distinct("symbol") > 1).alias("symbol_changed"),
        (F.count_distinct(minute_start("event_time")) > 1).alias("bucket_changed"),
    )
    return per_id.where(F.col("versions") >= 2)
