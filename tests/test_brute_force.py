"""Queries without reference SQL, checked against brute-force versions on real tables."""

from __future__ import annotations

import json
import math
from decimal import Decimal

from pyspark.sql import functions as F

from candela.operators import ingest as I
from candela.plans import bars, intake, monitoring, streams, warehouse
from candela.sources.tables import TableSet
from tests.conftest import data_dir


def test_approx_distinct_buckets_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {r.day: (r.trades, r.buckets_est) for r in monitoring.approx_distinct_buckets(spark, folder).collect()}
    acc = intake.validate_trades(spark, folder).toPandas()
    acc["day"] = acc["event_time"].dt.date
    acc["bucket"] = acc["event_time"].dt.floor("min")
    for day, g in acc.groupby("day"):
        n_exact = len(set(zip(g["symbol"], g["bucket"])))
        trades, est = got[day]
        assert trades == len(g)
        assert abs(est - n_exact) <= 0.05 * n_exact
    assert set(got) == set(acc["day"])


def test_approx_percentiles_rank_within_one_percent(spark):
    folder = data_dir("sf0.01")
    log = TableSet(spark, folder).read("request_log").toPandas()
    log = log[log["latency_ms"].notna()]
    got = {(r.phase, r.level): r for r in monitoring.approx_latency_percentiles(spark, folder).collect()}
    for (phase, level), g in log.groupby(["phase", "level"]):
        vals = sorted(int(v) for v in g["latency_ms"])
        n = len(vals)
        row = got[(phase, level)]
        assert row.n == n
        for p, v in ((50, row.p50_ms), (95, row.p95_ms), (99, row.p99_ms)):
            target = math.ceil(n * p / 100)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_raw_rows_are_the_latest_accepted_message_per_id(spark):
    folder = data_dir("odd")
    acc = intake.validate_trades(spark, folder).toPandas()
    latest = acc.sort_values("msg_id").groupby("event_id").tail(1).set_index("event_id")
    raw = intake.to_raw_trades(spark, folder).toPandas().set_index("event_id")
    assert set(raw.index) == set(latest.index)
    joined = raw.join(latest, rsuffix="_m")
    assert (joined["seq"] == joined["msg_id"]).all()
    assert (joined["price"] == joined["price_m"]).all() and (joined["symbol"] == joined["symbol_m"]).all()


def test_merge_is_idempotent_on_tables(spark):
    t = TableSet(spark, data_dir("sf0.001"))
    now = F.lit("2026-07-01 00:00:00").cast("timestamp_ntz")
    once = I.upsert_raw_trades(t.read("raw_trades"), t.read("trade_msgs"), now)
    twice = I.upsert_raw_trades(once, t.read("trade_msgs"), now)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.select("event_id").distinct().count() == once.count()


def test_stream_reads_every_message_once(spark):
    folder = data_dir("odd")
    got = streams.read_trade_stream(spark, folder)
    want = TableSet(spark, folder).read("trade_msgs").dropDuplicates(["msg_id"])
    assert got.count() == want.count() == got.select("msg_id").distinct().count()
    assert got.exceptAll(want).count() == 0


def test_records_round_trip_to_the_accepted_trades(spark):
    folder = data_dir("sf0.01")
    recs = {r.msg_id: r for r in intake.encode_trade_records(spark, folder).collect()}
    acc = {r.msg_id: r for r in intake.validate_trades(spark, folder).collect()}
    assert set(recs) == set(acc)
    for mid, r in recs.items():
        v = json.loads(r.value, parse_float=Decimal)
        a = acc[mid]
        assert r.key == a.symbol == v["symbol"] and v["eventId"] == a.event_id and v["volume"] == a.volume
        assert round(Decimal(v["price"]), 4) == a.price


def test_dirty_buckets_cover_new_and_left_buckets(spark):
    folder = data_dir("sf0.01")
    t = TableSet(spark, folder)
    got = {(r.symbol, r.time_bucket) for r in bars.dirty_buckets(spark, folder).collect()}
    acc = intake.validate_trades(spark, folder).toPandas()
    raw = t.read("raw_trades").toPandas()
    old = raw[raw["event_id"].isin(set(acc["event_id"]))]
    want = {(s, b.to_pydatetime()) for s, b in zip(acc["symbol"], acc["event_time"].dt.floor("min"))}
    want |= {(s.upper(), b.to_pydatetime()) for s, b in zip(old["symbol"], old["event_time"].dt.floor("min"))}
    assert got == want


def test_refresh_and_insert_only_loads(spark):
    folder = data_dir("sf0.01")
    t = TableSet(spark, folder)
    key = ["symbol", "time_id"]
    cols = key + ["avg_price", "max_price", "min_price", "open_price", "close_price", "total_volume", "trade_count"]
    new = warehouse.new_facts(spark, folder).select(*cols)
    old = t.read("bar_fact").select(*cols)
    frozen = warehouse.load_fact_bars_insert_only(spark, folder).select(*cols)
    assert frozen.exceptAll(old.unionByName(new)).count() == 0 and frozen.count() == old.count() + new.count()
    refreshed = warehouse.load_fact_bars(spark, folder).select(*cols)
    recomputed = warehouse.rebuild_all_bars(spark, folder).select(*cols)
    untouched = old.join(recomputed.select(*key), key, "left_anti")
    assert refreshed.exceptAll(untouched.unionByName(recomputed)).count() == 0
    assert refreshed.count() == untouched.count() + recomputed.count()


def test_replaying_jobs_twice_gives_the_same_rows(spark):
    folder = data_dir("sf0.01")
    first = warehouse.replay_jobs(spark, folder)
    second = warehouse.replay_jobs(spark, folder)
    assert first.count() == second.count() > 0
    assert first.exceptAll(second).count() == 0


def test_worker_rebuild_equals_recompute_of_requested_buckets(spark):
    from candela.functions.timecols import minute_start
    from candela.operators import bars as B

    folder = data_dir("sf0.01")
    t = TableSet(spark, folder)
    key = ["symbol", "time_id"]
    cols = key + ["avg_price", "max_price", "min_price", "open_price", "close_price", "total_volume", "trade_count"]
    got = warehouse.process_rebuild_requests(spark, folder).select(*cols)
    requests = t.read("job_runs").select("symbol", "time_bucket").distinct()
    trades = B.trades_of_raw(t.read("raw_trades")).join(t.read("symbols").select("symbol"), "symbol", "left_semi")
    requested = trades.withColumn("time_bucket", minute_start("event_time")).join(requests, ["symbol", "time_bucket"], "left_semi")
    rebuilt = B.bars_as_facts(B.ohlcv_bars(requested.drop("time_bucket"))).select(*cols)
    kept = t.read("bar_fact").select(*cols).join(rebuilt.select(*key), key, "left_anti")
    want = kept.unionByName(rebuilt)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    assert requests.count() > 0


def test_late_batch_staging_equals_recompute_of_touched_buckets(spark):
    from candela.functions.timecols import minute_start
    from candela.operators import bars as B

    folder = data_dir("sf0.01")
    t = TableSet(spark, folder)
    key = ["symbol", "time_bucket"]
    cols = key + ["open_price", "close_price", "high_price", "low_price", "total_volume", "event_count"]
    got = warehouse.apply_late_trades(spark, folder).select(*cols)
    msgs = t.read("trade_msgs")
    acc = I.accepted_trades(msgs)
    touched = I.touched_buckets(acc, t.read("raw_trades"))
    merged = B.trades_of_raw(I.upsert_raw_trades(t.read("raw_trades"), msgs))
    known = merged.join(t.read("symbols").select("symbol"), "symbol", "left_semi")
    in_touched = known.withColumn("time_bucket", minute_start("event_time")).join(touched, key, "left_semi")
    fresh = B.bars_as_staging(B.ohlcv_bars(in_touched.drop("time_bucket"))).select(*cols)
    kept = t.read("bar_stage").select(*cols).join(fresh.select(*key), key, "left_anti")
    want = kept.unionByName(fresh)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
