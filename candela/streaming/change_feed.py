"""A feed of every change of the fact table, for copies of it kept elsewhere.

A stream lands the trade messages.  Publishing applies the landed messages of
all closed days to the warehouse and adds the changes of each of these days to
the feed, which readers follow as a stream of files.  However the messages were
batched, and however many days are published at once, a day's changes are the same.

Changes are prepared before the tables change, and published after: a job that
stops in between finds the prepared changes, applies the same messages again,
which changes nothing more, and publishes.  So no change is lost or repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.operators import history as H
from candela.operators import ingest as I
from candela.schemas import FACT_CHANGES
from candela.sources.store import Scratch
from candela.streaming.trade_stream import TradeStreamJob

# What a feed without parts covers: nothing, as no message is this old.
START = (dt.date(1900, 1, 1), -1)


def _bounds(part: str) -> tuple[dt.date, int]:
    """The last day and the last landed batch that a part of the feed covers."""
    day, batch = part.removeprefix("part=").split("_")
    return dt.date.fromisoformat(day), int(batch)


def _covered(bounds: tuple[dt.date, int]) -> Column:
    """Whether a landed message was there when the feed reached ``bounds``."""
    return (F.col("day") <= F.lit(bounds[0])) & (F.col("batch_id") <= bounds[1])


@dataclass
class FactFeed:
    """The change feed of the fact table that ``job`` maintains in its store."""

    job: TradeStreamJob

    @property
    def path(self) -> str:
        """Folder of the published changes."""
        return self.job.store.path("fact_changes")

    def land(self, source: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
        """Take in the messages that have landed since the last call."""
        TradeStreamJob(self.job.spark, self.job.store, ("messages",)).run(source, checkpoint, max_files_per_trigger)

    def publish(self, through: dt.date | None = None) -> None:
        """Apply the landed messages of all days up to ``through`` (all landed days by default) and publish the changes.

        These days are then closed: a message that arrives later for one of
        them counts with the next day that is published.
        """
        store = self.job.store
        for part in store.names(f"{self.path}/_prepared"):  # left by a job that stopped
            self._finish(part)
        done = self._published()
        open_days = self._landed().where(~_covered(done) & (F.col("day") > F.lit(done[0])))
        if through is not None:
            open_days = open_days.where(F.col("day") <= F.lit(through))
        last = open_days.agg(F.max("day"), F.max("batch_id")).first()
        if last[0] is None:
            return
        batch = max(last[1], self._landed().agg(F.max("batch_id")).first()[0])
        part = f"part={last[0].isoformat()}_{batch}"
        msgs = self._messages(done, _bounds(part))
        tables = [store.read(name) for name in (self.job.raw, "bar_fact", "symbols")]
        work = f"{self.path}/_work/{uuid.uuid4().hex}"
        with Scratch(store) as scratch:
            accepted = scratch.keep(I.accepted_trades(msgs, keep=("msg_id", "day")))
            H.fact_changes(accepted, *tables, keep=scratch.keep).write.parquet(work)
        store.move(work, f"{self.path}/_prepared/{part}")
        self._finish(part)

    def _published(self) -> tuple[dt.date, int]:
        return max((_bounds(n) for n in self.job.store.names(self.path) if n.startswith("part=")), default=START)

    def _landed(self) -> DataFrame:
        return self.job.store.read_batches("trade_msgs", "batch_id").withColumn("day", H.broker_day("broker_ts"))

    def _messages(self, done: tuple[dt.date, int], until: tuple[dt.date, int]) -> DataFrame:
        """Messages that a part brings in; those of closed days get its first day."""
        fresh = self._landed().where(_covered(until) & ~_covered(done))
        first = fresh.where(F.col("day") > F.lit(done[0])).agg(F.min("day")).first()[0]
        return fresh.withColumn("day", F.greatest("day", F.lit(first)))

    def _finish(self, part: str) -> None:
        """Apply the messages of a prepared part to the tables, then publish it."""
        day, batch = _bounds(part)
        msgs = self._messages(self._published(), (day, batch))
        self.job.apply(msgs.drop("day", "batch_id"), (day - dt.date(1970, 1, 1)).days)
        self.job.store.move(f"{self.path}/_prepared/{part}", f"{self.path}/{part}")

    def read(self) -> DataFrame:
        """All published changes."""
        return self.job.spark.read.schema(FACT_CHANGES).parquet(f"{self.path}/part=*")

    def read_stream(self) -> DataFrame:
        """The published changes as a stream, from the first; each part comes whole."""
        return self.job.spark.readStream.schema(FACT_CHANGES).parquet(f"{self.path}/part=*")
