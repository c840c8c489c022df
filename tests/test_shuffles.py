"""Steps of large batches bring rows together once; the rows are made up for the test."""

from __future__ import annotations

import re

import pytest

from candela import schemas
from candela.operators import history, ingest
from candela.operators import bars as B
from candela.plans.pipeline import bucket_bars
from candela.sources.tables import empty


@pytest.fixture
def large(spark):
    """A session that joins as it does with tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield spark
    spark.conf.set(name, before)


def planned(df, pattern: str) -> int:
    """How often a step occurs in the plan of a query."""
    return len(re.findall(pattern, df._jdf.queryExecution().executedPlan().toString()))


def rows(spark, name: str):
    """A table with nothing in it that the planner can't tell to be empty."""
    return spark.createDataFrame(spark.sparkContext.emptyRDD(), schemas.TABLES[name])


def test_bars_of_requested_minutes_are_not_shuffled_again_after_the_join(large):
    trades = B.trades_of_raw(rows(large, "raw_trades"))
    buckets = rows(large, "bar_stage").select("symbol", "time_bucket")
    assert planned(bucket_bars(trades, buckets), r"Exchange hashpartitioning\(symbol#\d+, time_bucket#\d+") == 2


def test_versions_of_trades_are_sorted_once(large):
    trades = rows(large, "raw_trades").drop("created_at")
    assert planned(ingest.latest_versions(trades, "seq"), r"Sort \[event_id") == 1


def test_fates_of_trades_need_no_shuffle_by_message(large):
    checked = large.createDataFrame([(1, "e1", None), (1, "e1", None), (2, "e1", "price"), (3, "e2", "price")], "msg_id long, event_id string, reason string")
    traced = history.trace_trades(checked, *[empty(large, n) for n in ("raw_trades", "bar_fact", "symbols")])
    assert planned(traced, r"Exchange hashpartitioning\(msg_id") == 0
    assert {(r.event_id, r.messages, r.accepted, r.reason) for r in traced.collect()} == {("e1", 2, 1, "price"), ("e2", 1, 0, "price")}
