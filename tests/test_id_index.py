"""The index from event ids to days names every day on which an id is stored."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import tempfile

from candela import schemas
from candela.sources import id_index
from candela.sources.id_index import IdIndex
from candela.sources.store import TableStore

FIRST = dt.datetime(2026, 4, 1, 10)


def trades(spark, days):
    """Made-up trades, one for each (event id, day)."""
    return spark.createDataFrame([(e, "AAA", None, 1, FIRST + dt.timedelta(days=d), FIRST, 0) for e, d in days], schemas.RAW_TRADES)


def found(index, spark, *ids):
    days = index.days(spark.createDataFrame([(i,) for i in ids], "event_id string"))
    return [(d - FIRST.date()).days for d in days]


def test_additions_are_found_and_merged(spark, monkeypatch):
    monkeypatch.setattr(id_index, "FANOUT", 2)
    store = TableStore(spark, tempfile.mkdtemp(prefix="candela-index-"))
    store.initialize("raw_trades", trades(spark, [(f"e{n}", n % 7) for n in range(200)]))
    index = IdIndex(store, "raw_trades")
    assert found(index, spark, "e3", "e12", "e10", "unknown", None) == [3, 5]
    assert sorted(r.event_id for r in store.stored_trades("raw_trades", trades(spark, [("e3", 0)])).collect()) == sorted(
        f"e{n}" for n in range(200) if n % 7 == 3
    )
    for n in range(5):
        index.add(trades(spark, [(f"new{n}", 10 + n), ("e3", 20)]))
    assert sorted(store.parts(index.name).values()) == [0, 0, 1, id_index.WHOLE]
    assert found(index, spark, "e3") == [3, 20] and found(index, spark, "new0", "new4") == [10, 14]
    assert len(store.unused_folders(index.name, keep=1)) == 2
    # A table that is written anew stays covered.
    store.initialize("raw_trades", trades(spark, [("other", 30)]))
    assert found(index, spark, "other") == [30]


def test_lookup_reads_only_the_slices_of_its_ids(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="candela-slices-"))
    store.initialize("raw_trades", trades(spark, [(f"e{n}", 0) for n in range(300)]))
    index = IdIndex(store, "raw_trades")
    assert found(index, spark, "e1") == [0]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        index.lookup(trades(spark, [("e1", 0)])).explain("formatted")
    assert "PartitionFilters: [isnotnull(slice" in plan.getvalue()


def test_no_trades_and_empty_tables(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="candela-none-"))
    assert found(IdIndex(store, "raw_trades"), spark, "e1") == []
    assert store.stored_trades("raw_trades", trades(spark, [("e1", 0)])).count() == 0


def test_a_large_batch_reads_the_table_and_needs_no_index(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="candela-large-batch-"))
    store.initialize("raw_trades", trades(spark, [(f"e{n}", n % 7) for n in range(100)]))
    assert store.stored_trades("raw_trades", trades(spark, [(f"e{n}", 0) for n in range(50)])).count() == 100
    new = trades(spark, [("e3", 9), ("new", 9)])
    store.replace_partitions("raw_trades", new, new.selectExpr("to_date(event_time) as d"), added=new)
    assert not IdIndex(store, "raw_trades").exists()
    # The first small batch makes the index, which knows what was stored before it.
    assert store.stored_trades("raw_trades", trades(spark, [("new", 0)])).count() == 2
    assert IdIndex(store, "raw_trades").exists()
