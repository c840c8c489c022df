"""The warehouse as it stood at the end of earlier days, and what changed from day to day.

A trade's versions and the days each of them held follow from the messages'
broker days alone.  So a bar "as of" any day is one aggregate over the versions
that held then, and all days are worked out at once instead of one after another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.timecols import MICROS_PER_DAY, instant_micros, minute_start, time_id
from candela.operators import bars as B
from candela.operators.warehouse import bar_failed

TRADE = ("symbol", "price", "volume", "event_time")
MEASURES = ("avg_price", "max_price", "min_price", "open_price", "close_price", "total_volume", "trade_count")
# Place in the order of versions of a trade that was stored without one: any message beats it.
UNORDERED = -(2**63)


def broker_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(instant_micros(ts) / MICROS_PER_DAY).cast("int"))


def trade_versions(rows: DataFrame) -> DataFrame:
    """Every version that was its event id's newest at the end of some day.

    ``rows`` holds versions with ``seq``, their order, and ``day``, from when on
    they are known (null: always).  A version holds from the day ``since`` to
    the day before ``until``; null means from the start, or to this day.  Rows
    are cut to one per event id and day before any of them are ordered.
    """
    newest = rows.groupBy("event_id", "day").agg(F.max_by(F.struct(*TRADE), "seq").alias("_trade"), F.max("seq").alias("seq"))
    by_day = Window.partitionBy("event_id").orderBy(F.asc_nulls_first("day"))
    best = F.max("seq").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    held = newest.withColumn("_best", best).where(F.col("_best").isNull() | (F.col("seq") > F.col("_best")))
    return held.select("event_id", "_trade.*", F.col("day").alias("since"), F.lead("day").over(by_day).alias("until"))


def held_on(day: Column) -> Column:
    """Whether a version from :func:`trade_versions` held at the end of ``day``."""
    since, until = F.col("since"), F.col("until")
    return (since.isNull() | (since <= day)) & (until.isNull() | (until > day))


def fact_changes(
    accepted: DataFrame, raw: DataFrame, fact: DataFrame, symbols: DataFrame, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """How the facts change from day to day as accepted trades are merged into the raw layer.

    ``accepted`` has the trades with ``msg_id`` and ``day``; the other tables are
    as they were before.  A fact changes on a day if it differs between the
    ends of that day and of the one before: ``insert``, ``delete``, or the pair
    ``update_before`` and ``update_after``.  Facts are rebuilt from all trades
    of their minute once a message touches it, and not before.  ``keep`` holds
    intermediate results that are read several times.
    """
    ids = accepted.select("event_id").distinct()
    stored = B.trades_of_raw(raw.join(ids, "event_id", "left_semi"))
    old = stored.select("event_id", *TRADE, F.coalesce("seq", F.lit(UNORDERED)).alias("seq"), F.lit(None).cast("date").alias("day"))
    new = accepted.select("event_id", *TRADE, F.col("msg_id").alias("seq"), "day")
    versions = keep(trade_versions(old.unionByName(new)).withColumn("time_bucket", minute_start("event_time")))

    first = accepted.groupBy("event_id").agg(F.min("day").alias("day"))
    minute = minute_start("event_time").alias("time_bucket")
    touched = keep(
        accepted.select("symbol", minute, "day")
        .unionByName(stored.join(first, "event_id").select("symbol", minute, "day"))
        .unionByName(versions.where(F.col("until").isNotNull()).select("symbol", "time_bucket", F.col("until").alias("day")))
        .join(symbols.select("symbol"), "symbol", "left_semi")
        .distinct()
    )
    minutes = touched.select("symbol", "time_bucket").distinct()
    others = B.trades_for_buckets(B.trades_of_raw(raw.join(ids, "event_id", "left_anti")), minutes)
    trades = versions.unionByName(others, allowMissingColumns=True)
    known = trades.join(touched, ["symbol", "time_bucket"]).where(held_on(F.col("day")))
    bars = B.ohlcv_bars(known, by=("day",)).where(~bar_failed())

    key = ["symbol", "time_id"]
    measures = F.struct(*MEASURES).alias("_now")
    days = B.bars_as_facts(bars, "day").select(*key, "day", measures)
    days = touched.select("symbol", time_id("time_bucket").alias("time_id"), "day").join(days, [*key, "day"], "left")
    before = fact.join(minutes.select("symbol", time_id("time_bucket").alias("time_id")), key, "left_semi")
    states = days.unionByName(before.select(*key, F.lit(None).cast("date").alias("day"), measures))
    states = states.withColumn("_was", F.lag("_now").over(Window.partitionBy(*key).orderBy(F.asc_nulls_first("day"))))
    changed = states.where(F.col("day").isNotNull() & ~F.col("_now").eqNullSafe(F.col("_was")))

    def image(kind: str, values: str) -> Column:
        return F.struct(F.lit(kind).alias("change_type"), F.col(values).alias("_values"))

    images = (
        F.when(F.col("_was").isNull(), F.array(image("insert", "_now")))
        .when(F.col("_now").isNull(), F.array(image("delete", "_was")))
        .otherwise(F.array(image("update_before", "_was"), image("update_after", "_now")))
    )
    return changed.select("day", *key, F.explode(images).alias("_c")).select("day", *key, "_c.change_type", "_c._values.*")


def apply_changes(fact: DataFrame, changes: DataFrame) -> DataFrame:
    """A copy of the fact table after the changes of one or more whole days, as rows of :func:`fact_changes`."""
    key = ["symbol", "time_id"]
    after = F.struct("change_type", *MEASURES)
    last = changes.where(F.col("change_type") != "update_before").groupBy(*key).agg(F.max_by(after, "day").alias("_c"))
    kept = fact.join(last, key, "left_anti").select(*key, *MEASURES)
    return kept.unionByName(last.where(F.col("_c.change_type") != "delete").select(*key, *[f"_c.{m}" for m in MEASURES]))


def bar_revisions(accepted: DataFrame, raw: DataFrame, final: DataFrame) -> DataFrame:
    """Each minute's bar as known at the end of its own day, beside the bar after all later corrections.

    A stored trade was known from the day it was written, and any message with
    its event id replaces it.  ``final`` is the raw layer after all messages.
    """
    old = B.trades_of_raw(raw).select("event_id", *TRADE, F.lit(UNORDERED).alias("seq"), F.to_date("created_at").alias("day"))
    new = accepted.select("event_id", *TRADE, F.col("msg_id").alias("seq"), "day")
    then = trade_versions(old.unionByName(new)).where(held_on(F.to_date("event_time")))

    def bars(trades: DataFrame, name: str) -> DataFrame:
        values = F.struct("open_price", "high_price", "low_price", "close_price", "total_volume", "trade_count")
        return B.ohlcv_bars(trades, with_avg=False).select("symbol", "time_bucket", values.alias(name))

    both = bars(then, "_first").join(bars(B.trades_of_raw(final), "_last"), ["symbol", "time_bucket"], "full")
    status = (
        F.when(F.col("_first").isNull(), F.lit("added"))
        .when(F.col("_last").isNull(), F.lit("removed"))
        .when(F.col("_first") != F.col("_last"), F.lit("revised"))
        .otherwise(F.lit("unchanged"))
    )
    columns = {"close": "close_price", "volume": "total_volume", "count": "trade_count"}
    return both.select(
        "symbol", "time_bucket", status.alias("status"),
        *[F.col(f"_{side}.{source}").alias(f"{side}_{name}") for name, source in columns.items() for side in ("first", "last")],
    )


def trace_trades(checked: DataFrame, raw: DataFrame, fact: DataFrame, symbols: DataFrame) -> DataFrame:
    """What became of every event id that a message or the raw layer holds.

    ``checked`` has ``msg_id``, ``event_id`` and the reject ``reason`` of each
    message; the other tables are as the messages left them.  A trade that was
    never stored is ``rejected``, one of an unlisted symbol ``held``, one whose
    minute has a fact ``loaded``, any other ``stored``.
    """
    # Copies of a message agree on the event id, so one shuffle serves both steps.
    sent = checked.where(F.col("event_id").isNotNull()).repartition("event_id").dropDuplicates(["event_id", "msg_id"]).groupBy("event_id").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("reason").isNull()).alias("accepted"), F.max_by("reason", "msg_id").alias("_reason")
    )
    kept = B.trades_of_raw(raw).select("event_id", "symbol", minute_start("event_time").alias("time_bucket"), time_id("event_time").alias("time_id"))
    kept = kept.join(symbols.select("symbol", F.lit(True).alias("_listed")), "symbol", "left")
    kept = kept.join(fact.select("symbol", "time_id", F.lit(True).alias("_loaded")), ["symbol", "time_id"], "left")
    outcome = (
        F.when(F.col("time_bucket").isNull(), F.lit("rejected"))
        .when(F.col("_listed").isNull(), F.lit("held"))
        .when(F.col("_loaded").isNotNull(), F.lit("loaded"))
        .otherwise(F.lit("stored"))
    )
    return sent.join(kept, "event_id", "full").select(
        "event_id",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
        "symbol",
        "time_bucket",
        outcome.alias("outcome"),
        F.when(F.col("time_bucket").isNull(), F.col("_reason")).alias("reason"),
    )
