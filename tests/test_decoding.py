"""What counts as one JSON object, and strict times and volumes; payloads are made up for the test."""

import datetime as dt
import json

from candela import schemas
from candela.operators import ingest

GOOD = {"eventId": "e1", "symbol": "AAA", "price": 1.5, "volume": "100", "eventTime": "2026-04-02T10:00:00"}


def test_only_one_whole_object_is_accepted(spark):
    good = json.dumps(GOOD)
    payloads = {
        1: good, 2: f"  {good}  ", 3: good + " trailing", 4: good + good, 5: good + ",", 6: "", 7: good[:-1], 8: "[]", 9: "null",
        10: "{}", 11: json.dumps(GOOD | {"volume": "100\n"}), 12: json.dumps(GOOD | {"eventTime": GOOD["eventTime"] + "\n"}),
    }
    t = dt.datetime(2026, 4, 2, 10, 0, tzinfo=dt.timezone.utc)
    msgs = spark.createDataFrame([(i, 0, i, "K", p, t) for i, p in payloads.items()], schemas.TRADE_MSGS)
    decoded = {r.msg_id: r for r in ingest.decode_trades(msgs).collect()}
    assert {i for i, r in decoded.items() if r.malformed} == {3, 4, 5, 6, 7, 8, 9}
    assert all(decoded[i].event_id is None for i in (3, 4))
    assert {r.msg_id for r in ingest.accepted_trades(msgs).collect()} == {1, 2}


def test_the_last_value_of_a_repeated_field_counts(spark):
    good = json.dumps(GOOD)
    payloads = {
        1: good[:-1] + ', "price": 2.5, "symbol": "BBB"}',
        2: '{"price": "x", "extra": [1], "extra": null, ' + good[1:],
        3: good[:-1] + ', "price": 2.5}, "x": {}',
        4: good[:-1] + ', "price": 2.5}{}',
        5: good[:-1] + ', "price": 2.5',
        6: good[:-1] + ', "price": null}',
    }
    t = dt.datetime(2026, 4, 2, 10, 0, tzinfo=dt.timezone.utc)
    msgs = spark.createDataFrame([(i, 0, i, "K", p, t) for i, p in payloads.items()], schemas.TRADE_MSGS)
    decoded = {r.msg_id: r for r in ingest.decode_trades(msgs).collect()}
    assert {i for i, r in decoded.items() if r.malformed} == {3, 4, 5}
    assert {r.msg_id: (r.symbol, float(r.price)) for r in ingest.accepted_trades(msgs).collect()} == {1: ("BBB", 2.5), 2: ("AAA", 1.5)}
    fields = {(r.field, r.kind): r.messages for r in ingest.payload_fields(msgs).collect()}
    assert fields["price", "number"] == 2 and fields["price", "null"] == 1 and fields["extra", "null"] == 1
    assert ("extra", "array") not in fields and ("x", "object") not in fields
