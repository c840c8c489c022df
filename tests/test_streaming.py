"""The streaming pipeline over several landed files equals the one-batch result."""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from candela import schemas
from candela.operators import ingest as I
from candela.operators.reports import latest_bars_per_symbol
from candela.plans import pipeline
from candela.plans.pipeline import Warehouse, rebuild_buckets
from candela.sources.store import TableStore
from candela.sources.tables import conform, empty
from candela.streaming.trade_stream import TradeStreamJob, intake_totals, load_starting_state

FACT_KEY = ["symbol", "time_id"]
FACT_VALUES = ["avg_price", "max_price", "min_price", "open_price", "close_price", "total_volume", "trade_count"]


def apply_trades(wh, msgs):
    """All messages applied to whole tables in one step."""
    accepted = I.accepted_trades(msgs)
    raw = I.merge_raw(wh.raw, I.latest_versions(accepted, "msg_id"))
    return rebuild_buckets(dataclasses.replace(wh, raw=raw), I.touched_buckets(accepted, wh.raw))


def _payload(eid, sym, price, minute, second):
    return json.dumps(
        {"eventId": eid, "symbol": sym, "price": price, "volume": 100, "eventTime": f"2026-04-02T10:{minute:02d}:{second:02d}"}
    )


def _files(spark, folder):
    # Trade messages below are made up for the test; the last file corrects
    # trade e1 into another minute and repeats one message exactly.
    t = dt.datetime(2026, 4, 2, 10, 0, tzinfo=dt.timezone.utc)
    batches = [
        [(1, _payload("e1", "AAA", 1.0, 0, 1)), (2, _payload("e2", "AAA", 2.0, 0, 2)), (3, "not json")],
        [(4, _payload("e3", "BBB", 3.0, 1, 0)), (5, _payload("e4", "ZZZ", 4.0, 1, 0))],
        [(6, _payload("e1", "AAA", 5.0, 2, 0)), (6, _payload("e1", "AAA", 5.0, 2, 0))],
    ]
    frames = []
    for n, rows in enumerate(batches):
        df = spark.createDataFrame([(m, 0, m, "K", p, t) for m, p in rows], schemas.TRADE_MSGS)
        df.coalesce(1).write.parquet(f"{folder}/landing/part={n}")
        frames.append(df)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _facts(df):
    return sorted(tuple(r) for r in df.select(*FACT_KEY, *FACT_VALUES).collect())


def test_stream_equals_one_batch_across_restarts(spark):
    folder = tempfile.mkdtemp(prefix="candela-stream-")
    all_msgs = _files(spark, folder)
    symbols = spark.createDataFrame([("AAA", "", "", "HOSE", None), ("BBB", "", "", "HOSE", None)], schemas.SYMBOLS)
    store = TableStore(spark, f"{folder}/tables")
    load_starting_state(store, {"symbols": symbols, "raw_trades": empty(spark, "raw_trades")})
    job = TradeStreamJob(spark, store, ("rejects", "counts", "raw", "bars"))
    for _ in range(2):
        job.run(f"{folder}/landing/part=*", f"{folder}/checkpoint", max_files_per_trigger=1)

    wh = Warehouse(empty(spark, "raw_trades"), empty(spark, "bar_stage"), empty(spark, "bar_fact"), empty(spark, "minute_dim"), symbols)
    once = apply_trades(wh, all_msgs.dropDuplicates(["msg_id"]))
    assert _facts(store.read("bar_fact")) == _facts(once.warehouse.fact)

    facts = {(r.symbol, r.trade_count) for r in store.read("bar_fact").collect()}
    assert facts == {("AAA", 1), ("BBB", 1)}
    totals = intake_totals(store).collect()[0]
    assert (totals.messages, totals.accepted, totals.rejected) == (6, 5, 1)
    assert store.read_batches("quarantine").where(F.col("symbol") == "ZZZ").count() == 1
    raw = {r.event_id: r.price for r in store.read("raw_trades").collect()}
    assert set(raw) == {"e1", "e2", "e3", "e4"} and float(raw["e1"]) == 5.0
    assert conform(store.read("raw_trades"), "raw_trades").count() == 4


def test_registered_stream_equals_batch_rebuild_on_tables(spark):
    from candela.plans import streams
    from candela.sources.tables import TableSet
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    t = TableSet(spark, folder)
    wh = Warehouse(t.read("raw_trades"), t.read("bar_stage"), t.read("bar_fact"), t.read("minute_dim"), t.read("symbols"))
    batch = apply_trades(wh, t.read("trade_msgs").dropDuplicates(["msg_id"]))
    assert _facts(streams.stream_bars(spark, folder)) == _facts(batch.warehouse.fact)


def _land(spark, folder, n, rows):
    """One landed file of made-up messages: (msg_id, payload, broker hour)."""
    def at(h):
        return dt.datetime(2026, 4, 2, h, 0, tzinfo=dt.timezone.utc)

    df = spark.createDataFrame([(m, 0, m, "K", p, at(h)) for m, p, h in rows], schemas.TRADE_MSGS)
    df.coalesce(1).write.parquet(f"{folder}/landing/part={n}")


def _store(spark, folder):
    store = TableStore(spark, f"{folder}/tables")
    symbols = spark.createDataFrame([("AAA", "", "", "HOSE", None)], schemas.SYMBOLS)
    load_starting_state(store, {"symbols": symbols, "raw_trades": empty(spark, "raw_trades")})
    return store


def test_late_messages_and_late_copies_count_once(spark):
    folder = tempfile.mkdtemp(prefix="candela-late-")
    store = _store(spark, folder)
    for n, hour in enumerate((12, 15, 10, 16)):
        _land(spark, folder, n, [(n, _payload(f"e{n}", "AAA", 1.0 + n, n, 0), hour)])
        time.sleep(0.05)
    _land(spark, folder, 4, [(0, _payload("e0", "AAA", 1.0, 0, 0), 12), (9, "not json", 9)])
    job = TradeStreamJob(spark, store, ("messages", "rejects", "counts", "raw", "bars"))
    job.run(f"{folder}/landing/part=*", f"{folder}/checkpoint", max_files_per_trigger=1)
    assert sorted(r.msg_id for r in store.read_batches("trade_msgs").collect()) == [0, 1, 2, 3, 9]
    totals = intake_totals(store).first()
    assert (totals.messages, totals.accepted, totals.rejected) == (5, 4, 1)
    assert store.read("raw_trades").count() == 4 and store.read("bar_fact").count() == 4


def test_correction_that_empties_a_day(spark):
    folder = tempfile.mkdtemp(prefix="candela-move-")
    store = _store(spark, folder)
    spark.sql("CREATE TABLE candela_raw_trades (x INT) USING parquet")
    moved = _payload("e1", "AAA", 2.0, 0, 0).replace("2026-04-02", "2026-04-01")
    _land(spark, folder, 0, [(1, moved, 10)])
    job = TradeStreamJob(spark, store, ("raw", "bars"))
    job.run(f"{folder}/landing/part=*", f"{folder}/checkpoint")
    _land(spark, folder, 1, [(2, _payload("e1", "AAA", 3.0, 0, 0), 11)])
    job.run(f"{folder}/landing/part=*", f"{folder}/checkpoint")
    assert [(r.event_id, r.event_time.day) for r in store.read("raw_trades").collect()] == [("e1", 2)]
    assert [r.time_bucket.day for r in store.read("bar_stage").collect()] == [2]
    assert store.read("bar_fact").count() == 1
    assert spark.table("candela_raw_trades").count() == 0
    spark.sql("DROP TABLE candela_raw_trades")


def test_failed_write_leaves_a_small_table_readable(spark):
    store = _store(spark, tempfile.mkdtemp(prefix="candela-fail-"))
    before = store.read("symbols").collect()
    more = store.read("symbols").withColumn("sector", F.raise_error(F.lit("stopped halfway")).cast("string"))
    with pytest.raises(Exception, match="stopped halfway"):
        store.initialize("symbols", more)
    assert store.read("symbols").collect() == before
    store.initialize("symbols", store.read("symbols").withColumn("sector", F.lit("new")))
    assert [r.sector for r in store.read("symbols").collect()] == ["new"]


def test_hot_rows_follow_corrections(spark):
    folder = tempfile.mkdtemp(prefix="candela-hot-")
    store = _store(spark, folder)
    job = TradeStreamJob(spark, store, ("raw", "bars", "hot"), hot_rows=2)

    def land(n, *trades):
        _land(spark, folder, n, [(10 * n + i, _payload(e, "AAA", p, minute, 0), 10) for i, (e, p, minute) in enumerate(trades)])
        job.run(f"{folder}/landing/part=*", f"{folder}/checkpoint")
        hot = store.read("hot_bars").orderBy("rn").collect()
        assert sorted(hot) == sorted(latest_bars_per_symbol(store.read("bar_fact"), None, 2).collect())
        return [(r.rn, r.time_id % 60, float(r.close_price)) for r in hot]

    assert land(0, ("e1", 1.0, 1), ("e2", 2.0, 2), ("e3", 3.0, 3)) == [(1, 3, 3.0), (2, 2, 2.0)]
    assert land(1, ("e4", 4.0, 0), ("e2", 5.0, 2)) == [(1, 3, 3.0), (2, 2, 5.0)]
    # The newest trade moves behind all others, so the third newest bar comes back.
    assert land(2, ("e3", 6.0, 0)) == [(1, 2, 5.0), (2, 1, 1.0)]


def test_hot_rows_do_not_read_rebuilt_facts_back(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="candela-hot-")
    store = _store(spark, folder)
    job = TradeStreamJob(spark, store, ("raw", "bars", "hot"))
    read, first = [], TableStore.read_partitions
    monkeypatch.setattr(TableStore, "read_partitions", lambda st, name, dates: read.append(name) or first(st, name, dates))
    for n in range(2):
        read.clear()
        _land(spark, folder, n, [(n, _payload(f"e{n}", "AAA", 1.0 + n, n, 0), 10)])
        job.run(f"{folder}/landing/part=*", f"{folder}/checkpoint")
        assert read.count("bar_fact") == 1
    assert [(r.rn, float(r.close_price)) for r in store.read("hot_bars").orderBy("rn").collect()] == [(1, 2.0), (2, 1.0)]


def test_a_minute_that_does_not_fit_is_kept_to_itself(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="candela-large-")
    store = _store(spark, folder)
    job = TradeStreamJob(spark, store, ("raw", "bars", "hot"))
    tries = []
    first = pipeline.bucket_bars
    monkeypatch.setattr(pipeline, "bucket_bars", lambda trades, buckets: tries.append(1) or first(trades, buckets))

    def land(n, *trades):
        rows = [(10 * n + i, _payload(e, s, 1.0, minute, i).replace('"volume": 100', f'"volume": {v}'), 10) for i, (e, s, minute, v) in enumerate(trades)]
        _land(spark, folder, n, rows)
        tries.clear()
        job.run(f"{folder}/landing/part=*", f"{folder}/checkpoint")
        return {(r.symbol, r.time_bucket.minute): (r.outcome, r.reason, r.retry_count, r.trade_count, r.total_volume) for r in job.outcomes().collect()}

    large = 9 * 10**18
    got = land(0, ("e1", "AAA", 1, large), ("e2", "AAA", 1, large), ("e3", "AAA", 2, 5), ("e4", "ZZZ", 2, 7))
    assert got == {
        ("AAA", 1): ("quarantined", "retries_exhausted", 3, 2, None),
        ("AAA", 2): ("loaded", None, 0, 1, 5),
        ("ZZZ", 2): ("quarantined", "unknown_symbol", 0, 1, None),
    }
    assert len(tries) == 4 and store.read("raw_trades").count() == 4
    assert [r.time_id % 60 for r in store.read("bar_fact").collect()] == [2]
    # A restart finds nothing to do; a replay fails again; a correction lets the minute load.
    job.run(f"{folder}/landing/part=*", f"{folder}/checkpoint")
    assert job.replay_quarantine().collect() == [] and store.read("quarantine").count() == 2
    got = land(1, ("e2", "AAA", 1, 1))
    assert got["AAA", 1] == ("loaded", None, 0, 2, large + 1)
    assert [r.symbol for r in store.read("quarantine").collect()] == ["ZZZ"]
    assert store.read("bar_fact").count() == 2 and job.purge_quarantine() == 1 and store.read("quarantine").count() == 0


def test_a_job_stopped_before_its_commit_loses_nothing(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="candela-stop-")
    store = _store(spark, folder)
    job = TradeStreamJob(spark, store, ("raw", "bars"))
    _land(spark, folder, 0, [(i, _payload(f"e{i}", "AAA", 1.0 + i, i, 0), 10) for i in range(5)])
    job.run(f"{folder}/landing/part=*", f"{folder}/checkpoint")
    before = sorted(store.read("raw_trades").collect())
    old = store.read("raw_trades")

    for stopped in ("raw_trades", "bar_stage", "bar_fact"):
        n = len(store.versions("raw_trades"))
        _land(spark, folder, n, [(10 * n, _payload("e1", "AAA", 10.0 * n, 1, 0), 10), (10 * n + 1, _payload(f"new{n}", "AAA", 1.0, 9, n), 10)])
        commit = TableStore.commit

        def stop(self, name, folders, stopped=stopped, commit=commit):
            if name == stopped:
                raise RuntimeError("stopped before the commit")
            commit(self, name, folders)

        with monkeypatch.context() as m:
            m.setattr(TableStore, "commit", stop)
            with pytest.raises(Exception, match="stopped before the commit"):
                job.run(f"{folder}/landing/part=*", f"{folder}/checkpoint")
        stored = {r.event_id for r in store.read("raw_trades").collect()}
        assert {r.event_id for r in before} <= stored
        job.run(f"{folder}/landing/part=*", f"{folder}/checkpoint")
        prices = {r.event_id: float(r.price) for r in store.read("raw_trades").collect()}
        assert prices["e1"] == 10.0 * n and len(prices) == len(stored | {f"new{n}"})
        minutes = {r.time_bucket.minute: r.event_count for r in store.read("bar_stage").collect()}
        assert sum(minutes.values()) == len(prices) and store.read("bar_fact").count() == len(minutes)

    # Earlier versions stay readable, also through a DataFrame made back then.
    assert sorted(old.collect()) == before and sorted(store.read("raw_trades", 1).collect()) == before
    assert store.unused_folders("raw_trades", keep=len(store.versions("raw_trades"))) != []
    assert len(store.unused_folders("raw_trades", keep=1)) > len(store.unused_folders("raw_trades", keep=3))


def test_a_batch_writes_few_files_and_leaves_no_scratch(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "tables"))
    store.initialize("raw_trades", empty(spark, "raw_trades"))
    start = dt.datetime(2026, 4, 2, 10, 0, tzinfo=dt.timezone.utc)
    # Trade messages made up for the test, of four days.
    rows = [(n, 0, n, "K", _payload(f"e{n}", "AAA", 1.0, n % 60, 0), start + dt.timedelta(days=n % 4)) for n in range(400)]
    msgs = spark.createDataFrame(rows, schemas.TRADE_MSGS).repartition(8)
    TradeStreamJob(spark, store, ("rejects", "raw")).process_batch(msgs.unionByName(msgs), 0)
    assert store.read("raw_trades").count() == 400
    assert len(list((tmp_path / "tables/seen_messages").rglob("*.parquet"))) == 4
    assert store.names(store.path("_work")) == []


def test_trades_of_failed_minutes_are_looked_up_once(spark, tmp_path):
    start = dt.datetime(2026, 4, 2, 10)
    trades = [("e1", "AAA", 1, 9 * 10**18, start), ("e2", "AAA", 1, 9 * 10**18, start), ("e3", "BBB", 1, 5, start)]
    spark.createDataFrame(trades, "event_id string, symbol string, price int, volume long, event_time timestamp_ntz").selectExpr(
        "event_id", "symbol", "cast(price as decimal(18,4)) as price", "volume", "event_time"
    ).write.parquet(f"{tmp_path}/stored")
    reads = []

    def keep(df):
        reads.append(any("/stored/" in f for f in df.inputFiles()))
        df.write.parquet(f"{tmp_path}/{len(reads)}")
        return spark.read.parquet(f"{tmp_path}/{len(reads)}")

    stored = spark.read.parquet(f"{tmp_path}/stored")
    buckets = spark.createDataFrame([("AAA", start), ("BBB", start)], "symbol string, time_bucket timestamp_ntz")
    bars, failed = pipeline.bars_with_retries(stored, buckets, keep)
    assert [r.symbol for r in bars.collect()] == ["BBB"] and [(r.symbol, r.retry_count) for r in failed.collect()] == [("AAA", 3)]
    assert reads == [True, True, False, False, False]
