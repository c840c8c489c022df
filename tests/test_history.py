"""The feed of fact changes, and bars as known on earlier days, against the jobs run day by day."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from candela import schemas
from candela.operators import history as H
from candela.plans import streams
from candela.sources.store import TableStore
from candela.sources.tables import TableSet, conform, empty
from candela.streaming.change_feed import FactFeed
from candela.streaming.trade_stream import TradeStreamJob, load_starting_state
from tests.conftest import data_dir

FACT = ["symbol", "time_id", *H.MEASURES]
CHANGE = [f.name for f in schemas.FACT_CHANGES]


def rows(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def message(n, day, event, symbol="AAA", price=1.0, minute=0, volume=100):
    """A made-up trade message that reached the broker on a day of April."""
    payload = {"eventId": event, "symbol": symbol, "price": price, "volume": volume, "eventTime": f"2026-04-01T10:{minute:02d}:00"}
    return (n, 0, n, symbol, json.dumps(payload), dt.datetime(2026, 4, day, 12, tzinfo=dt.timezone.utc))


MESSAGES = [
    message(1, 1, "e1"), message(2, 1, "e2", minute=1), message(3, 1, "e3", symbol="ZZZ"),
    message(4, 2, "e1", price=2.0), message(5, 2, "e1", price=1.0),  # equal again at the end of the day
    message(6, 2, "e4", minute=1, price=3.0), message(7, 3, "e2", minute=2), message(8, 3, "old", minute=5),
    message(9, 4, "e4", minute=2), message(10, 4, "e5", minute=7, volume=2**62), message(11, 5, "e6", minute=7, volume=2**62),
]


def warehouse(spark, folder):
    store = TableStore(spark, f"{folder}/tables")
    at = dt.datetime(2026, 4, 1, 10, 4)
    load_starting_state(store, {
        "symbols": spark.createDataFrame([("AAA", "", "", "HOSE", None)], schemas.SYMBOLS),
        "raw_trades": spark.createDataFrame([("old", "aaa", None, 5, at, at, 0)], schemas.RAW_TRADES).withColumn("price", F.lit(9).cast("decimal(18,4)")),
        "bar_fact": empty(spark, "bar_fact"),
    })
    return store


def feed_of(spark, batches, days):
    """A feed over messages landed in ``batches``, published after each one up to the day given with it."""
    folder = tempfile.mkdtemp(prefix="candela-feed-")
    feed = FactFeed(TradeStreamJob(spark, warehouse(spark, folder), ("raw", "bars")))
    for n, (batch, day) in enumerate(zip(batches, days)):
        spark.createDataFrame(batch, schemas.TRADE_MSGS).coalesce(1).write.parquet(f"{folder}/landing/part={n}")
        feed.land(f"{folder}/landing/part=*", f"{folder}/checkpoint")
        for _ in range(3):
            try:
                feed.publish(day and dt.date(2026, 4, day))
                break
            except RuntimeError:  # the test stops the job; it is started again
                continue
    return feed, folder


def test_feed_is_the_same_for_any_batching_and_restart(spark, monkeypatch):
    whole, _ = feed_of(spark, [MESSAGES], [None])
    changes = rows(whole.read(), CHANGE)
    kinds = [(c[0].day, c[2] % 60, c[3]) for c in changes]
    assert sorted(kinds) == [
        (1, 0, "insert"), (1, 1, "insert"),
        (2, 1, "update_after"), (2, 1, "update_before"),
        (3, 1, "update_after"), (3, 1, "update_before"), (3, 2, "insert"), (3, 5, "insert"),
        (4, 1, "delete"), (4, 2, "update_after"), (4, 2, "update_before"), (4, 7, "insert"),
        (5, 7, "delete"),
    ]

    # Three batches; the job stops once before the tables change, and once after that but before it publishes.
    apply, stops = TradeStreamJob.apply, ["before", "after"]

    def stopping(self, msgs, batch_id):
        stop = stops.pop(0) if stops and self.steps != ("messages",) else None
        if stop != "before":
            apply(self, msgs, batch_id)
        if stop:
            raise RuntimeError("stopped")

    monkeypatch.setattr(TradeStreamJob, "apply", stopping)
    split, folder = feed_of(spark, [MESSAGES[:5], MESSAGES[5:8], MESSAGES[8:]], [1, 2, None])
    assert not stops and rows(split.read(), CHANGE) == changes

    # A reader that follows the feed as a stream, in two runs, ends with the same facts.
    def follow():
        q = split.read_stream().writeStream.format("parquet").option("checkpointLocation", f"{folder}/follower")
        q.trigger(availableNow=True).start(f"{folder}/copy").awaitTermination()

    follow()
    follow()
    copied = spark.read.schema(schemas.FACT_CHANGES).parquet(f"{folder}/copy")
    assert rows(copied, CHANGE) == changes
    assert rows(H.apply_changes(empty(spark, "bar_fact"), copied), FACT) == rows(split.job.store.read("bar_fact"), FACT)


def test_publishing_leaves_no_intermediate_results(spark):
    checkpoints = f"{tempfile.mkdtemp(prefix='candela-feed-')}/checkpoints"
    spark.sparkContext.setCheckpointDir(checkpoints)
    feed, _ = feed_of(spark, [MESSAGES[:5]], [None])
    store = feed.job.store
    assert feed.read().count() == 2 and store.names(store.path("_work")) == []
    assert [n for run in store.names(checkpoints) for n in store.names(f"{checkpoints}/{run}")] == []


def test_feed_leads_to_the_streamed_facts(spark):
    folder = data_dir("odd")
    changes = streams.fact_change_feed(spark, folder)
    before = TableSet(spark, folder).read("bar_fact")
    assert rows(H.apply_changes(before, changes), FACT) == rows(streams.stream_bars(spark, folder), FACT)
