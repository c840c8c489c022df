"""As-of lookups and deep pages against plain Python, on small rows made up for the test."""

import datetime as dt
import random

from pyspark.sql import functions as F

from candela.operators import reports
from candela.operators.asof import nearest_in_time, resolve_ranges, summary_bars
from candela.operators.jobs import list_jobs

START = dt.datetime(2026, 3, 1)


def test_nearest_rows_match_all_pairs(spark):
    rng = random.Random(6)

    def some(n, minutes):
        return [(i, rng.choice("ab"), START + dt.timedelta(minutes=rng.randrange(minutes))) for i in range(n)]

    known, asked = some(60, 9 * 1440), [*some(300, 12 * 1440), (900, "a", None), (901, "c", START), (902, None, START)]
    k = spark.createDataFrame(known, "v int, s string, t timestamp_ntz").repartition(3)
    m = spark.createDataFrame(asked, "id int, s string, t timestamp_ntz").repartition(3)
    for later in (False, True):
        got = {r.id: r.v for r in nearest_in_time(m, F.col("t"), k, F.col("t"), F.col("v"), "v", by=("s",), later=later).collect()}
        want = {}
        for i, s, t in asked:
            near = [(u, v) for v, b, u in known if t and b == s and (u >= t if later else u <= t)]
            want[i] = (min if later else max)(near)[1] if near else None
        assert got == want


def test_ranges_outside_the_known_minutes_stay_open(spark):
    def day(n):
        return START + dt.timedelta(days=n)

    dim = spark.createDataFrame([(day(1),), (day(5),)], "ts timestamp_ntz")
    rows = [(1, day(0), day(9)), (2, day(2), day(4)), (3, day(6), day(9)), (4, day(1), day(1)), (5, day(-3), day(0))]
    got = {r.id: (r.lo_ts, r.hi_ts) for r in resolve_ranges(spark.createDataFrame(rows, "id int, start timestamp_ntz, end timestamp_ntz"), dim).collect()}
    assert got == {1: (day(1), day(5)), 2: (day(5), day(1)), 3: (None, day(5)), 4: (day(1), day(1)), 5: (day(1), None)}


def test_ranges_by_day_are_never_broadcast(spark):
    facts = [("a", START + dt.timedelta(hours=7 * n), n) for n in range(100)]
    asked = [(n, "a", START + dt.timedelta(hours=n), START + dt.timedelta(hours=n * 5)) for n in range(90)]
    f = spark.createDataFrame(facts, "symbol string, ts timestamp_ntz, time_id long").select(
        "*", *[F.col("time_id").cast("decimal(18,4)").alias(c) for c in ("open_price", "max_price", "min_price", "close_price")],
        F.lit(2).alias("total_volume"), F.lit(1).alias("trade_count"),
    )
    start = F.lit(START).cast("timestamp_ntz")
    # The planner knows the size of a range of numbers, as it does that of a file.
    requests = spark.range(90).select(
        F.col("id").cast("int").alias("request_id"), F.lit("a").alias("symbol"),
        (start + F.make_dt_interval(hours=F.col("id"))).alias("start"), (start + F.make_dt_interval(hours=F.col("id") * 5)).alias("end"),
    )
    bars = summary_bars(requests, f)
    want = {}
    for i, _, start, end in asked:
        if inside := [n for _, t, n in facts if start <= t <= end]:
            want[i] = (len(inside), inside[0], inside[-1], 2 * len(inside))
    assert {r.request_id: (r.bars, int(r.open_price), int(r.close_price), r.total_volume) for r in bars.collect()} == want
    # A range of weeks is many rows, which the planner takes for one.
    assert "Broadcast" not in bars._jdf.queryExecution().sparkPlan().toString()


def test_deep_pages_continue_shallow_ones(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(i, START + dt.timedelta(minutes=rng.randrange(6 * 1440)) if i % 50 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "job_id int, created_at timestamp_ntz").withColumn("status", F.lit("SUCCESS")).repartition(3)
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or START).timestamp(), r[0]))
    for limit in (10_000, 0):
        monkeypatch.setattr(reports, "SHALLOW", limit)
        for page in (0, 3, 6, 7, 8):
            got = sorted(list_jobs(df, "SUCCESS", page, 70).collect(), key=lambda r: r.rn)
            assert [(r.rn, r.job_id) for r in got] == [(n + 1, r[0]) for n, r in enumerate(want)][page * 70 : page * 70 + 70]
    plan = list_jobs(df, None, 5, 70)._jdf.queryExecution().optimizedPlan().toString()
    assert "GlobalLimit" not in plan
