"""Where trades are stored: an index from event ids to days.

Trades are kept by day, but corrections name them by event id.  The index tells
on which days the trades of a batch may lie, so that a batch reads these days
and no others.  It holds the hash of each id with its day, dealt over slices by
hash and sorted within them; a lookup reads only the slices of its ids.

Entries are only ever added, and before the trades themselves.  An id that has
moved, or whose write was stopped, names a day too many, which costs a little
reading; it never names one too few.

Each addition writes a part of its own.  When ``FANOUT`` parts of a level have
come together, the next addition merges them into one of the level above, so an
entry is rewritten as often as the index grows by that factor.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICES = 32
FANOUT = 8
# Level of an index built from a whole table: additions don't rewrite it before it would be small beside them.
WHOLE = 9
SCHEMA = "id_hash long, event_date date, slice int"


def entries(trades: DataFrame) -> DataFrame:
    """Index entries of trades with ``event_id`` and ``event_time``."""
    return _hashed(trades, F.to_date("event_time").alias("event_date")).where(F.col("event_date").isNotNull())


def _hashed(rows: DataFrame, *more) -> DataFrame:
    return rows.select(F.xxhash64("event_id").alias("id_hash"), *more).withColumn("slice", F.pmod("id_hash", F.lit(SLICES)).cast("int"))


@dataclass
class IdIndex:
    """The index of one table of trades in a :class:`~candela.sources.store.TableStore`."""

    store: object
    table: str

    @property
    def name(self) -> str:
        """Name under which the store keeps the index."""
        return f"{self.table}_ids"

    def _read(self, parts: list[str]) -> DataFrame:
        data = f"{self.store.path(self.name)}/data"
        return self.store.spark.read.schema(SCHEMA).option("basePath", data).parquet(*[f"{data}/{p}" for p in parts]).drop("write")

    def exists(self) -> bool:
        """Whether the table has an index yet; the first lookup makes it."""
        return bool(self.store.versions(self.name))

    def build(self) -> None:
        """Make the index anew from the stored trades."""
        self._write(entries(self.store.read(self.table)), {}, WHOLE)

    def add(self, trades: DataFrame) -> None:
        """Enter trades that are about to be stored."""
        if not self.exists():
            self.build()
        parts = self.store.parts(self.name)
        new, level = entries(trades), 0
        while len(full := [p for p, at in parts.items() if at == level]) >= FANOUT:
            new = new.unionByName(self._read(full))
            parts = {p: at for p, at in parts.items() if at != level}
            level += 1
        self._write(new, parts, level)

    def _write(self, rows: DataFrame, kept: dict[str, int], level: int) -> None:
        part = self.store.new_part()
        dealt = rows.distinct().repartition(SLICES, "slice").sortWithinPartitions("slice", "id_hash")
        dealt.write.partitionBy("slice").parquet(f"{self.store.path(self.name)}/data/{part}")
        self.store.commit(self.name, kept | {part: level})

    def lookup(self, ids: DataFrame) -> DataFrame:
        """Index entries of the given event ids, read from their slices only."""
        wanted = _hashed(ids).distinct()
        slices = sorted(r[0] for r in wanted.select("slice").distinct().collect())  # at most SLICES numbers
        found = self._read(list(self.store.parts(self.name))).where(F.col("slice").isin(slices))
        return found.join(wanted, ["slice", "id_hash"], "left_semi")

    def days(self, ids: DataFrame) -> list[dt.date]:
        """Days on which trades of the given event ids may be stored."""
        if not self.exists():
            self.build()
        return sorted(r[0] for r in self.lookup(ids).select("event_date").distinct().collect())  # calendar days
