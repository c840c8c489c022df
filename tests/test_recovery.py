"""Repair, resumed and replayed jobs, and late symbols, on small tables made up for the test."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from candela import schemas
from candela.operators.ingest import messages_of_records
from candela.plans import recovery, streams, warehouse
from candela.sources.store import TableStore
from candela.sources.tables import conform, empty
from candela.streaming.trade_stream import TradeStreamJob

DAY = dt.datetime(2026, 4, 2, 10, 0)
UTC = dt.timezone.utc


def minute(n: int) -> dt.datetime:
    return DAY + dt.timedelta(minutes=n)


def key(n: int) -> int:
    return int((minute(n) - dt.datetime(1970, 1, 1)).total_seconds()) // 60


def staged(symbol, n, price, count):
    p = Decimal(price)
    return (symbol, minute(n), p, p, p, p, 10 * count, count, DAY)


def loaded(symbol, n, price, count, avg=None):
    p = Decimal(price)
    return (symbol, key(n), Decimal(avg or price), p, p, p, p, 10 * count, count, DAY)


def run_of(n, job, symbol, at, status):
    return (n, job, "BUILD_STAGING_1M", symbol, minute(at), status, 1, 7, "old" if status == "FAILED" else None, DAY, DAY)


TABLES = {
    "raw_trades": [
        (e, s, Decimal(p), 10, minute(n) + dt.timedelta(seconds=sec), DAY, i)
        for i, (e, s, p, n, sec) in enumerate(
            [("e1", "aaa", 2, 0, 1), ("e2", "AAA", 2, 0, 30), ("e3", "BBB", 3, 1, 0), ("e4", "ZZZ", 4, 2, 0)]
        )
    ],
    "symbols": [(s, "", "", "HOSE", DAY) for s in ("AAA", "BBB")],
    "minute_dim": [],
    "bar_stage": [staged("AAA", 0, 2, 2), staged("BBB", 1, 9, 1), staged("AAA", 5, 1, 1)],
    "bar_fact": [loaded("AAA", 0, 2, 2, avg="2.5")],
    "job_runs": [
        run_of(1, "open", "AAA", 0, "RUNNING"), run_of(2, "idle", "BBB", 7, "RUNNING"), run_of(3, "lost", "ZZZ", 2, "RUNNING"),
        run_of(4, "done", "AAA", 0, "SUCCESS"), run_of(5, "bad", "BBB", 1, "FAILED"),
    ],
    "job_attempts": [("gone", "BUILD_STAGING_1M", "AAA", DAY, 1, 0, True, 5, None, DAY)],
    "trade_msgs": [
        (i, 0, i, "K", json.dumps({"eventId": e, "symbol": s, "price": p, "volume": 10, "eventTime": t}), DAY.replace(tzinfo=UTC))
        for i, (e, s, p, t) in enumerate([("e5", "ZZZ", 6, "2026-04-02T10:02:30"), ("e6", "new", 5, "2026-04-02T10:03:00")])
    ],
}


@pytest.fixture
def folder(spark, tmp_path):
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{tmp_path}/in/{name}.parquet")
    return f"{tmp_path}/in"


@pytest.fixture
def out(monkeypatch, tmp_path):
    """Jobs write their tables here."""
    monkeypatch.setattr(recovery.S, "new_run_dir", lambda spark, name: f"{tmp_path}/{name}")
    return tmp_path


def rows_of(df):
    return {tuple(r) for r in df.collect()}


def test_repair_rebuilds_only_what_disagrees(spark, folder, out, monkeypatch):
    found = rows_of(recovery.repair_warehouse(spark, folder))
    assert found == {
        ("AAA", key(0), "ok", "stale", 2), ("BBB", key(1), "stale", "missing", 1), ("AAA", key(5), "unexpected", None, None),
    }
    fixed = f"{out}/fixed"
    for name in ("raw_trades", "symbols"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{fixed}/{name}.parquet")
    for name in ("bar_stage", "bar_fact", "minute_dim"):
        conform(spark.read.parquet(f"{out}/repair_warehouse/{name}"), name).write.parquet(f"{fixed}/{name}.parquet")
    kept = spark.read.parquet(f"{fixed}/bar_stage.parquet").where("symbol = 'AAA'").select("created_at").distinct()
    assert rows_of(kept) == {(DAY,)}
    assert {r.time_id for r in spark.read.parquet(f"{fixed}/minute_dim.parquet").collect()} == {key(0), key(1)}
    monkeypatch.setattr(recovery.S, "new_run_dir", lambda spark, name: f"{out}/again")
    assert rows_of(recovery.repair_warehouse(spark, fixed)) == {("AAA", key(5), "unexpected", None, None)}


def test_replay_by_id_reports_unknown_ids(spark, folder, out):
    got = rows_of(recovery.replay_jobs_by_id(spark, folder))
    assert got == {
        ("open", True, "AAA", minute(0), 2, "SUCCESS", 0), ("done", True, "AAA", minute(0), 2, "SUCCESS", 0),
        ("idle", True, "BBB", minute(7), 0, "SUCCESS", 0), ("bad", True, "BBB", minute(1), 1, "SUCCESS", 0),
        ("lost", True, "ZZZ", minute(2), 1, "FAILED", 0), ("gone", False, None, None, None, None, None),
    }
    facts = spark.read.parquet(f"{out}/replay_jobs_by_id/bar_fact")
    assert {(r.symbol, r.time_id, float(r.avg_price)) for r in facts.collect()} == {("AAA", key(0), 2.0), ("BBB", key(1), 3.0)}


def test_resumed_jobs_end_and_others_stay(spark, folder, out):
    ledger = {r.job_id: r for r in recovery.resume_open_jobs(spark, folder).collect()}
    assert {j: (r.status, r.trade_count) for j, r in ledger.items()} == {
        "open": ("SUCCESS", 2), "idle": ("SUCCESS", 0), "lost": ("FAILED", 1), "done": ("SUCCESS", None), "bad": ("FAILED", None),
    }
    assert (ledger["bad"].error_msg, ledger["bad"].duration_ms, ledger["bad"].updated_at) == ("old", 7, DAY)
    assert ledger["open"].error_msg is None and ledger["lost"].error_msg and ledger["open"].updated_at > DAY
    assert spark.read.parquet(f"{out}/resume_open_jobs/quarantine").count() == 1


def test_late_symbols_reach_the_facts_and_leave_the_quarantine(spark, folder, out):
    facts = recovery.onboard_symbols(spark, folder)
    assert {(r.symbol, r.time_id, float(r.open_price), float(r.close_price), r.trade_count) for r in facts.collect()} == {
        ("ZZZ", key(2), 4.0, 6.0, 2), ("NEW", key(3), 5.0, 5.0, 1),
    }
    store = TableStore(spark, f"{out}/onboard_symbols/tables")
    assert store.read_batches("quarantine").count() == 0
    assert {r.symbol for r in store.read("symbols").collect()} == {"AAA", "BBB", "ZZZ", "NEW"}
    assert {key(2), key(3)} <= {r.time_id for r in store.read("minute_dim").collect()}


def test_quarantine_of_the_stream_can_be_replayed_and_purged(spark, folder, out):
    job = streams.run_stream_job(spark, folder, "live", ("raw", "bars"), streams.WAREHOUSE_TABLES)
    held = {("ZZZ", minute(2)), ("NEW", minute(3))}
    assert rows_of(job.store.read_batches("quarantine").select("symbol", "time_bucket")) == held
    assert job.replay_quarantine().count() == 0
    assert job.purge_quarantine() == 2
    assert job.store.read_batches("quarantine").count() == 0 and job.purge_quarantine() == 0


def test_topic_records_become_messages_once(spark, tmp_path):
    at = DAY.replace(tzinfo=UTC)
    records = [(b"k", b"{bad", 1, 5, at), (None, "é\n".encode(), 0, 7, at), (b"k", b"{bad", 1, 5, at), (b"k", b"", 1, 6, at)]
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    for n, r in enumerate(records):
        spark.createDataFrame([r], schema).write.parquet(f"{tmp_path}/records/n={n}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/records")
    job = TradeStreamJob(spark, TableStore(spark, f"{tmp_path}/tables"), ("messages",))
    for _ in range(2):
        job.run_stream(messages_of_records(stream), f"{tmp_path}/checkpoint")
    got = sorted(job.store.read_batches("trade_msgs").collect())
    assert [(r.topic_partition, r.msg_offset, r.msg_key, r.payload) for r in got] == [
        (0, 7, None, "é\n"), (1, 5, "k", "{bad"), (1, 6, "k", ""),
    ]


def test_staging_and_reset_jobs(spark, folder):
    stage = {(r.symbol, r.time_bucket): (float(r.open_price), r.event_count) for r in warehouse.upsert_staging_bars(spark, folder).collect()}
    assert stage == {("AAA", minute(0)): (2.0, 2), ("BBB", minute(1)): (3.0, 1), ("AAA", minute(5)): (1.0, 1)}
    assert rows_of(warehouse.reset_layers(spark, folder)) == {
        ("raw_trades", 0), ("bar_stage", 0), ("bar_fact", 0), ("minute_dim", 0), ("symbols", 2), ("job_runs", 5),
    }


def test_late_trades_write_only_their_days(spark, folder, out):
    before = spark.createDataFrame([("AAA", minute(-9999), *[Decimal(7)] * 4, 70, 7, DAY)], schemas.BAR_STAGE)
    before.write.mode("append").parquet(f"{folder}/bar_stage.parquet")
    stage = {(r.symbol, r.time_bucket): (float(r.close_price), r.event_count) for r in warehouse.apply_late_trades(spark, folder).collect()}
    assert stage == {
        ("AAA", minute(0)): (2.0, 2), ("BBB", minute(1)): (9.0, 1), ("AAA", minute(5)): (1.0, 1), ("AAA", minute(-9999)): (7.0, 7),
    }
    written = spark.read.parquet(f"{out}/apply_late_trades/bar_stage")
    assert {r.bucket_date for r in written.select("bucket_date").collect()} == {DAY.date()}
    assert spark.read.parquet(f"{out}/apply_late_trades/raw_trades").count() == 6


def test_empty_tables(spark, tmp_path, out):
    for name in TABLES:
        empty(spark, name).write.parquet(f"{tmp_path}/none/{name}.parquet")
    for job in (recovery.repair_warehouse, recovery.replay_jobs_by_id, recovery.resume_open_jobs):
        assert job(spark, f"{tmp_path}/none").count() == 0
