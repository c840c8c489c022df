"""Bars, the rebuild step and report paging on small hand-made trades."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from candela import schemas
from candela.operators import bars as B
from candela.operators import reports as R
from candela.operators import warehouse as W
from candela.plans.pipeline import Warehouse, rebuild_buckets
from candela.sources.tables import empty

D = Decimal


def trades(spark, rows):
    # Trades below are made up for the test: (event_id, symbol, price, volume, event_time).
    full = [(e, s, D(p), v, t, t, i) for i, (e, s, p, v, t) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.RAW_TRADES)


def at(h, m, s=0, us=0):
    return dt.datetime(2026, 4, 2, h, m, s, us)


def test_test_pipeline_bars(spark):
    rows = [("evt-test-001", "VCB", "85.50", 1000, at(10, 0, 0))]
    rows += [(f"evt-extra-{i}", "VCB", f"85.{i}0", 100 * i, at(10, 0, i)) for i in range(5, 10)]
    rows += [(f"tcb-{i:02d}", "TCB", str(D(32) + D(i) / 100), 200 * i, at(10, 30, 2 * i)) for i in range(1, 21)]
    bars = {r.symbol: r for r in B.ohlcv_bars(trades(spark, rows)).collect()}
    v = bars["VCB"]
    assert (v.open_price, v.high_price, v.low_price, v.close_price) == (D("85.5"), D("85.9"), D("85.5"), D("85.9"))
    assert (v.avg_price, v.total_volume, v.trade_count) == (D("85.6667"), 4500, 6)
    t = bars["TCB"]
    assert (t.open_price, t.close_price, t.avg_price, t.total_volume) == (D("32.01"), D("32.20"), D("32.1050"), 42000)


def test_bucket_edges_and_ties(spark):
    rows = [
        ("x", "AAA", "1.0", 1, at(10, 0, 59, 999600)),
        ("y", "AAA", "2.0", 1, at(10, 1, 0)),
        ("b", "BBB", "5.0", 1, at(10, 0, 1)),
        ("a", "BBB", "4.0", 1, at(10, 0, 1)),
    ]
    bars = B.ohlcv_bars(trades(spark, rows)).orderBy("symbol", "time_bucket").collect()
    assert [(r.symbol, r.time_bucket.minute) for r in bars] == [("AAA", 0), ("AAA", 1), ("BBB", 0)]
    assert (bars[2].open_price, bars[2].close_price) == (D("4.0"), D("5.0"))


def test_exact_average_rounds_once_half_up(spark):
    rows = [("p", "AAA", "1.0000", 1, at(10, 0)), ("q", "AAA", "1.0001", 1, at(10, 0, 1))]
    assert B.bar_avg_price(trades(spark, rows)).collect()[0].avg_price == D("1.0001")
    many = spark.range(20001).select(
        F.col("id").cast("string").alias("event_id"),
        F.lit("AAA").alias("symbol"),
        F.when(F.col("id") < 10000, F.lit(D("1.0001"))).otherwise(F.lit(D("1.0000"))).cast("decimal(18,4)").alias("price"),
        F.lit(1).cast("bigint").alias("volume"),
        F.lit(at(10, 0)).cast("timestamp_ntz").alias("event_time"),
    )
    assert B.bar_avg_price(many).collect()[0].avg_price == D("1.0000")


def _symbols(spark, names):
    return spark.createDataFrame([(n, "", "", "HOSE", None) for n in names], schemas.SYMBOLS)


def test_refresh_deletes_emptied_bucket_and_insert_only_freezes(spark):
    raw = trades(spark, [("m", "AAA", "1.0", 1, at(10, 0)), ("n", "AAA", "3.0", 1, at(10, 5))])
    wh = Warehouse(raw, empty(spark, "bar_stage"), empty(spark, "bar_fact"), empty(spark, "minute_dim"), _symbols(spark, ["AAA"]))
    buckets = raw.select("symbol", F.make_timestamp_ntz(F.lit(2026), F.lit(4), F.lit(2), F.lit(10), F.lit(0), F.lit(0)).alias("time_bucket"))
    first = rebuild_buckets(wh, buckets.union(buckets.select("symbol", (F.col("time_bucket") + F.expr("INTERVAL 5 MINUTES")).alias("time_bucket"))))
    w1 = first.warehouse
    assert w1.fact.count() == 2
    # The 10:00 trade is corrected to 10:05: 10:00 empties.
    moved = trades(spark, [("m", "AAA", "2.0", 1, at(10, 5)), ("n", "AAA", "3.0", 1, at(10, 5))])
    changed = moved.select("symbol", F.lit(at(10, 0)).cast("timestamp_ntz").alias("time_bucket")).union(
        moved.select("symbol", F.lit(at(10, 5)).cast("timestamp_ntz").alias("time_bucket"))
    )
    refreshed = rebuild_buckets(Warehouse(moved, w1.stage, w1.fact, w1.dim, w1.symbols), changed, "refresh", True).warehouse
    facts = refreshed.fact.collect()
    assert len(facts) == 1 and facts[0].trade_count == 2 and refreshed.stage.count() == 1
    frozen = rebuild_buckets(Warehouse(moved, w1.stage, w1.fact, w1.dim, w1.symbols), changed, "insert_only", False).warehouse
    assert sorted(r.trade_count for r in frozen.fact.collect()) == [1, 1]
    assert sorted(r.event_count for r in frozen.stage.collect()) == [1, 2]


def test_unknown_symbol_is_quarantined_then_loads_after_seeding(spark):
    raw = trades(spark, [("u", "NEW", "1.0", 1, at(10, 0))])
    buckets = raw.select("symbol", F.lit(at(10, 0)).cast("timestamp_ntz").alias("time_bucket"))
    wh = Warehouse(raw, empty(spark, "bar_stage"), empty(spark, "bar_fact"), empty(spark, "minute_dim"), _symbols(spark, ["AAA"]))
    res = rebuild_buckets(wh, buckets)
    assert res.warehouse.fact.count() == 0 and [r.reason for r in res.quarantine.collect()] == ["unknown_symbol"]
    seeded = W.seed_dim_symbol(wh.symbols, raw.select("symbol"))
    again = rebuild_buckets(Warehouse(raw, wh.stage, wh.fact, wh.dim, seeded), buckets)
    assert again.warehouse.fact.count() == 1 and again.quarantine.count() == 0


def _fact(spark, rows):
    # Fact rows below are made up for the test: (symbol, time_id, avg).
    full = [(s, t, D(a), D(a), D(a), D(a), D(a), 1, 1, None) for s, t, a in rows]
    return spark.createDataFrame(full, schemas.BAR_FACT)


def _dim(spark, tids):
    rows = [(t, dt.datetime(1970, 1, 1) + dt.timedelta(minutes=t), 0, 0, 0, 0, 0) for t in tids]
    return spark.createDataFrame(rows, schemas.MINUTE_DIM)


def test_pages_tile_the_result_and_ties_sort_by_symbol(spark):
    fact = _fact(spark, [("GAS", 10, "78.08"), ("TCB", 9, "32.1"), ("FPT", 8, "120.3"), ("HPG", 8, "27.8"), ("VCB", 8, "85.6"), ("VNM", 8, "68.2")])
    dim = _dim(spark, [8, 9, 10])
    p0 = R.query_bars(fact, dim, page=0, size=5).orderBy("rn").collect()
    p1 = R.query_bars(fact, dim, page=1, size=5).orderBy("rn").collect()
    assert [r.symbol for r in p0] == ["GAS", "TCB", "FPT", "HPG", "VCB"]
    assert [(r.symbol, r.rn, r.total) for r in p1] == [("VNM", 6, 6)]
    assert R.query_bars(fact, dim, page=2, size=5).count() == 0
    cheap = R.query_bars(fact, dim, max_price="50", size=10).collect()
    assert sorted(r.symbol for r in cheap) == ["HPG", "TCB"]
    assert R.query_bars(fact, dim, symbol="nonexist").count() == 0


def test_time_bounds_resolve_as_of(spark):
    dim = _dim(spark, [100, 200])
    ranges = [(1, "1970-01-01 01:00:00", "1970-01-01 03:30:00"), (2, "1970-01-01 05:00:00", "1970-01-01 06:00:00")]
    rows = {r.range_id: r for r in R.resolve_time_bounds(dim, ranges).collect()}
    assert rows[1].lo_ts == dt.datetime(1970, 1, 1, 1, 40) and rows[1].hi_ts == dt.datetime(1970, 1, 1, 3, 20)
    assert rows[1].empty is False and rows[2].empty is True and rows[2].lo_ts is None


def test_session_edges(spark):
    rows = [
        ("a", "AAA", "1.0", 1, at(9, 0)),
        ("b", "AAA", "2.0", 1, at(11, 29, 59, 999999)),
        ("c", "AAA", "3.0", 1, at(11, 30)),
        ("d", "AAA", "4.0", 1, at(13, 0)),
        ("e", "AAA", "5.0", 1, at(14, 45)),
    ]
    got = {(r.session, r.trade_count) for r in B.session_bars(trades(spark, rows)).collect()}
    assert got == {("morning", 2), ("off_session", 2), ("afternoon", 1)}
