"""Field rules, decoding and raw landing on small hand-made trade messages."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from candela import schemas
from candela.functions import trades as TR
from candela.operators import ingest as I
from candela.plans import intake

BROKER = dt.datetime(2026, 4, 2, 10, 0, 5, tzinfo=dt.timezone.utc)


def trade(event_id="evt-1", symbol="VCB", price=85.50, volume=1000, event_time="2026-04-02T10:00:00", **extra):
    body = {"eventId": event_id, "symbol": symbol, "price": price, "volume": volume, "eventTime": event_time}
    body.update(extra)
    return json.dumps({k: v for k, v in body.items() if v is not _MISSING})


_MISSING = object()


def msgs(spark, payloads):
    # Trade messages below are made up for the test.
    rows = [(i + 1, 0, i, "K", p, BROKER) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.TRADE_MSGS)


def reasons(spark, payloads):
    df = I.checked_messages(msgs(spark, payloads))
    return [r.reason for r in df.orderBy("msg_id").collect()]


def test_fields_are_accepted_up_to_their_limits(spark):
    ids, symbols, most = TR.MAX_EVENT_ID_LENGTH, TR.MAX_SYMBOL_LENGTH, Decimal(TR.MAX_PRICE)
    step = Decimal("0.0001")
    # Field, values just inside its rule, values just outside.
    limits = [
        ("event_id", ["i", "i" * ids], [" ", "\n\t", "i" * (ids + 1)]),
        ("symbol", ["s", "s" * symbols], ["  ", "\r", "s" * (symbols + 1)]),
        ("price", [str(step), str(most)], ["0", str(-step), str(most + step), None, "ten"]),
        ("volume", [1, 2**63 - 1], [0, -1, 2**63, None, "1.0"]),
    ]
    names = {"event_id": "eventId"}
    cases = [(trade(**{f: v}), None) for f, good, _ in limits for v in good]
    cases += [(trade(**{f: v}), names.get(f, f)) for f, _, bad in limits for v in bad]
    cases += [(trade(**{f: _MISSING}), names.get(f, f)) for f, _, _ in limits]
    assert reasons(spark, [payload for payload, _ in cases]) == [reason for _, reason in cases]


def test_strict_iso_times(spark):
    good = ["2026-04-02T10:00", "2026-04-02T10:00:05", "2026-04-02T10:00:05.1", "2026-04-02T10:00:05.123456789"]
    bad = [
        "2026-04-02T10:00:05Z", "2026-04-02T10:00:05+07:00", "2026-04-02 10:00:05", "2026-04-02",
        "2026-02-30T10:00:00", "2026-04-02t10:00:00", "2026-04-02T25:00:00", "2026-04-02T10:00:010", "1767600000000",
    ]
    got = reasons(spark, [trade(event_time=t) for t in good + bad])
    assert got == [None] * len(good) + ["eventTime"] * len(bad)


def test_decoding_kinds(spark):
    payloads = [
        trade(price="11.92", volume="1200"),
        trade(price=7.082e1),
        json.dumps({"eventId": 12, "symbol": "VCB", "price": 1, "volume": 1.5, "eventTime": "2026-04-02T10:00"}),
        "[1, 2]",
        "null",
        "{}",
        trade(side="B", venue="X1"),
    ]
    rows = I.decode_trades(msgs(spark, payloads)).orderBy("msg_id").collect()
    assert rows[0].price == Decimal("11.92") and rows[0].volume == 1200
    assert rows[1].price == Decimal("70.82")
    assert rows[2].event_id is None and rows[2].volume is None and rows[2].price == Decimal(1)
    assert [r.malformed for r in rows] == [False, False, False, True, True, False, False]
    assert rows[5].event_id is None


def test_validation_errors_list_every_failing_field(spark):
    payloads = [trade(event_id=" ", symbol="", price=0, volume=-1, event_time="x"), "oops", trade()]
    rows = I.validation_errors(msgs(spark, payloads)).collect()
    by_msg = {}
    for r in rows:
        by_msg.setdefault(r.msg_id, set()).add(r.field)
    assert by_msg == {1: {"eventId", "symbol", "price", "volume", "eventTime"}, 2: {"payload"}}


def test_typed_values_and_latest_arrival_wins(spark):
    payloads = [
        trade(event_id="a", symbol=" vcb", price=0.00004, event_time="2026-04-02T10:00:59.9999999"),
        trade(event_id="b", price=85.12345),
        trade(event_id="b", price=99.99, volume=9999),
    ]
    raw = {r.event_id: r for r in I.to_raw_trades(msgs(spark, payloads)).collect()}
    assert raw["a"].symbol == " VCB" and raw["a"].price == Decimal("0.0000")
    assert raw["a"].event_time == dt.datetime(2026, 4, 2, 10, 0, 59, 999999)
    assert raw["b"].price == Decimal("99.9900") and raw["b"].volume == 9999 and raw["b"].seq == 3


def test_counts_count_distinct_messages(spark):
    m = msgs(spark, [trade(), trade(price=-1)])
    doubled = m.unionByName(m)
    row = I.ingest_counts(doubled).collect()[0]
    assert (row.messages, row.accepted, row.rejected) == (2, 1, 1)


def test_merge_is_idempotent_and_keeps_untouched_rows(spark):
    raw = spark.createDataFrame(
        [("old", "abc ", Decimal("1.0000"), 1, dt.datetime(2026, 4, 1, 9, 0), dt.datetime(2026, 4, 1, 9, 0), 0),
         ("b", "VCB", Decimal("2.0000"), 1, dt.datetime(2026, 4, 1, 9, 0), dt.datetime(2026, 4, 1, 9, 0), 0)],
        schemas.RAW_TRADES,
    )
    m = msgs(spark, [trade(event_id="b", price=3.0)])
    once = I.upsert_raw_trades(raw, m)
    twice = I.upsert_raw_trades(once, m)
    a = {r.event_id: (r.symbol, r.price, r.seq) for r in once.collect()}
    b = {r.event_id: (r.symbol, r.price, r.seq) for r in twice.collect()}
    assert a == b
    assert a["old"] == ("abc ", Decimal("1.0000"), 0)
    assert a["b"] == ("VCB", Decimal("3.0000"), 1)


def test_records_parse_back_to_the_five_fields(spark):
    rows = I.encode_trade_records(msgs(spark, [trade(symbol="fpt", price=120.3)])).collect()
    assert rows[0].key == "FPT"
    value = json.loads(rows[0].value)
    assert set(value) == {"eventId", "symbol", "price", "volume", "eventTime"}
    assert Decimal(str(value["price"])) == Decimal("120.3") and value["symbol"] == "FPT"


def test_intake_jobs_leave_every_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(intake.S, "new_run_dir", lambda spark, name: f"{tmp_path}/{name}")
    day = dt.datetime(2026, 4, 1, 9, 0)
    stored = [("old", "abc ", Decimal(1), 1, day, day, 0), ("b", "VCB", Decimal(2), 1, day, day, 0)]
    spark.createDataFrame(stored, schemas.RAW_TRADES).write.parquet(f"{tmp_path}/raw_trades.parquet")
    m = msgs(spark, [trade(event_id="b", price=3.0), trade(event_id="c", symbol="fpt"), trade(price=-1, volume=0), "oops"])
    m.unionByName(m.limit(1)).write.parquet(f"{tmp_path}/trade_msgs.parquet")

    def rows(job, name, *columns):
        return sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/{job}/{name}").select(*columns).collect())

    raw = {(r.event_id, r.symbol, float(r.price), r.seq) for r in intake.ingest_trades(spark, str(tmp_path)).collect()}
    assert raw == {("old", "abc ", 1.0, 0), ("b", "VCB", 3.0, 1), ("c", "FPT", 85.5, 2)}
    assert rows("ingest_trades", "rejected_messages", "msg_id", "reason") == [(3, "price"), (4, "payload")]
    new = dt.datetime(2026, 4, 2, 10, 0)
    assert rows("ingest_trades", "rebuild_requests", "symbol", "time_bucket") == [("FPT", new), ("VCB", day), ("VCB", new)]

    published = {(r.msg_id, r.key) for r in intake.intake_trades(spark, str(tmp_path)).collect()}
    assert published == {(1, "VCB"), (2, "FPT")}
    for job in ("ingest_trades", "intake_trades"):
        assert rows(job, "field_errors", "msg_id", "field") == [(3, "price"), (3, "volume"), (4, "payload")]
        assert rows(job, "intake_counts", "messages", "accepted", "rejected") == [(4, 2, 2)]
