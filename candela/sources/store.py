"""A folder of warehouse tables with versions.

Tables are Parquet, those of trades and bars with one folder per day of their
time column and sorted by symbol and time within it, so that file statistics
let a reader skip other symbols.  Files are never changed.  An update writes the
new content of the days it touches to a folder of its own, then adds a commit to
the table's log: a small file that names the folder of every day.  Readers
follow the last commit.  A job that is stopped at any point before its commit
changes nothing, and earlier versions stay readable, as do DataFrames that were
read from them.

Append-style tables (rejected messages, requests, counts) are partitioned by
batch id, so re-running a batch replaces its own rows instead of adding copies.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela import schemas
from candela.functions.timecols import MINUTES_PER_DAY
from candela.sources.id_index import IdIndex
from candela.sources.tables import conform, empty, read_written, write_table

# Partition column of each maintained table, and how it derives from the row.
PARTITIONS: dict[str, tuple[str, Callable[[], Column]]] = {
    "raw_trades": ("event_date", lambda: F.to_date("event_time")),
    "topic_trades": ("event_date", lambda: F.to_date("event_time")),
    "bar_stage": ("bucket_date", lambda: F.to_date("time_bucket")),
    "bar_fact": ("bar_date", lambda: F.date_from_unix_date(F.floor(F.col("time_id") / MINUTES_PER_DAY).cast("int"))),
    "quarantine": ("bucket_date", lambda: F.to_date("time_bucket")),
}
# Order of the rows within a day.
SORTED_BY = {
    "raw_trades": ("symbol", "event_time"),
    "topic_trades": ("symbol", "event_time"),
    "bar_stage": ("symbol", "time_bucket"),
    "bar_fact": ("symbol", "time_id"),
}
# Tables small by construction (one row per calendar minute or per listed
# symbol), rewritten whole when they change.
WHOLE_TABLES = ("minute_dim", "symbols", "hot_bars")
# Event ids are many if there is one for every so many stored trades.
MANY_IDS = 20
BATCH_TABLES = ("rebuild_requests", "rejected_messages", "field_errors", "intake_counts", "job_attempts", "trade_msgs")


def days_of(minutes: DataFrame, column: str = "time_bucket") -> DataFrame:
    """The distinct days (``_day``) that a time column names."""
    return minutes.select(F.to_date(column).alias("_day")).distinct()


def on_days(df: DataFrame, name: str, days: DataFrame, others: bool = False) -> DataFrame:
    """Rows of a dated table on the given days, or on all ``others``."""
    _, derive = PARTITIONS[name]
    return df.join(days, derive() == F.col("_day"), "left_anti" if others else "left_semi")


def dealt_by_day(df: DataFrame, name: str) -> DataFrame:
    """Rows with their day, few files' worth per day, sorted within it; AQE splits a day that holds a large share of the rows."""
    col, derive = PARTITIONS[name]
    return df.withColumn(col, derive()).hint("rebalance", col).sortWithinPartitions(col, *SORTED_BY.get(name, ()))


def write_partitioned(df: DataFrame, out: str, name: str) -> DataFrame:
    """Write a table under ``out``, a dated one in few files per date, and read it back."""
    if name not in PARTITIONS:
        write_table(conform(df, name), f"{out}/{name}")
        return read_written(df.sparkSession, f"{out}/{name}", name)
    write_table(dealt_by_day(conform(df, name), name), f"{out}/{name}", [PARTITIONS[name][0]])
    return conform(df.sparkSession.read.schema(schemas.TABLES[name]).parquet(f"{out}/{name}"), name)


def write_days(old: DataFrame, new: DataFrame, days: DataFrame, out: str, name: str) -> DataFrame:
    """Write ``new``, the content of a dated table on ``days``, under ``out``; returns the whole table.

    All other days stay in the files that ``old`` reads, so a job writes as
    much as it changes.
    """
    written = write_partitioned(new, out, name)
    return conform(on_days(old, name, days, others=True), name).unionByName(written)


class Scratch:
    """Results that several steps of one job read, written once as Parquet; they are removed when the job is done.

    A step reads only the columns it needs, and the planner knows their size.
    """

    def __init__(self, store: TableStore):
        self.store = store
        self.path = store.path(f"_work/{uuid.uuid4().hex}")
        self.count = 0

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` written and read back."""
        path = f"{self.path}/{self.count}"
        self.count += 1
        df.write.parquet(path)
        return self.store.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        path, fs = self.store._files(self.path)
        fs.delete(path, True)


@dataclass
class TableStore:
    """Warehouse tables under one folder, read and updated day by day."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _files(self, path: str):
        """The path and its file system."""
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def names(self, path: str) -> list[str]:
        """Names in a folder; none if it is missing."""
        p, fs = self._files(path)
        return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []

    def move(self, part: str, final: str) -> None:
        """Give a complete file or folder its name; fails if the name is taken."""
        source, fs = self._files(part)
        target, _ = self._files(final)
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(source, target):
            raise RuntimeError(f"another job has written {final}")

    def versions(self, name: str) -> list[int]:
        """Numbers of the versions of a table, oldest first."""
        return sorted(int(n) for n in self.names(f"{self.path(name)}/commits") if n.isdecimal())

    def parts(self, name: str, version: int | None = None) -> dict:
        """What the commit of a version names: the folder written for each day of a table, or for all of it under an empty name."""
        known = self.versions(name)
        if version is None and not known:
            return {}
        path, fs = self._files(f"{self.path(name)}/commits/{known[-1] if version is None else version}")
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def commit(self, name: str, folders: dict) -> None:
        """Add a version.  Its file gets its name once it is complete; a second writer of the same number fails."""
        number = max(self.versions(name), default=-1) + 1
        commits = f"{self.path(name)}/commits"
        part, fs = self._files(f"{commits}/_{uuid.uuid4().hex}")
        out = fs.create(part, False)
        out.write(bytearray(json.dumps(folders), "utf-8"))
        out.close()
        self.move(part.toString(), f"{commits}/{number}")

    @staticmethod
    def new_part() -> str:
        """Name of a new folder for one write."""
        return f"write=w{uuid.uuid4().hex}"

    def _write(self, name: str, df: DataFrame, kept: dict[str, str]) -> None:
        """Write rows to a new folder and commit them together with the ``kept`` folders of other days."""
        folder = self.new_part()
        path = f"{self.path(name)}/data/{folder}"
        if name in PARTITIONS:
            dealt_by_day(conform(df, name), name).write.partitionBy(PARTITIONS[name][0]).parquet(path)
            written = [n for n in self.names(path) if "=" in n]
        else:
            conform(df, name).write.parquet(path)
            written = [""]
        self.commit(name, kept | dict.fromkeys(written, folder))

    def exists(self, name: str) -> bool:
        """Whether a table has been written (a file-system lookup, no schema inference)."""
        if name in BATCH_TABLES:
            path, fs = self._files(self.path(name))
            return fs.exists(path)
        return bool(self.versions(name))

    def _scan(self, name: str, version: int | None = None) -> DataFrame | None:
        """A scan with the declared schema plus the layout column, so nothing is inferred; null if there are no rows."""
        schema = schemas.TABLES[name]
        if name in BATCH_TABLES:
            if not self.exists(name):
                return None
            full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType(), True)])
            return self.spark.read.schema(full).parquet(self.path(name))
        data = f"{self.path(name)}/data"
        paths = [f"{data}/{folder}/{day}".rstrip("/") for day, folder in sorted(self.parts(name, version).items())]
        if not paths:
            return None
        extra = [T.StructField(PARTITIONS[name][0], T.DateType(), True)] if name in PARTITIONS else []
        return self.spark.read.schema(T.StructType([*schema.fields, *extra])).option("basePath", data).parquet(*paths)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """The content of a table now or at a version, in its declared schema (empty if never written)."""
        rows = self._scan(name, version)
        return empty(self.spark, name) if rows is None else conform(rows, name)

    def read_partitions(self, name: str, dates: DataFrame) -> DataFrame:
        """Rows of the given days only (partition pruning by semi-join)."""
        rows = self._scan(name)
        if rows is None or name in WHOLE_TABLES:
            return self.read(name)
        col, _ = PARTITIONS[name]
        return conform(rows.join(F.broadcast(dates.select(F.col("d").alias(col)).distinct()), col, "left_semi"), name)

    def stored_trades(self, name: str, ids: DataFrame) -> DataFrame:
        """Trades of the days on which those with the given event ids may lie, found through the table's index.

        Many ids lie on nearly every day, so for them the whole table is read and no index is needed.
        """
        rows = self._scan(name)
        if rows is None:
            return empty(self.spark, name)
        if MANY_IDS * ids.count() >= rows.count():
            return conform(rows, name)
        days = IdIndex(self, name).days(ids)
        if not days:
            return empty(self.spark, name)
        return conform(rows.where(F.col(PARTITIONS[name][0]).isin(days)), name)

    def initialize(self, name: str, df: DataFrame) -> None:
        """Write a table's full content."""
        if IdIndex(self, name).exists():
            IdIndex(self, name).add(df)
        self._write(name, df, {})

    def replace_partitions(self, name: str, new_rows: DataFrame, touched_dates: DataFrame, added: DataFrame | None = None) -> None:
        """Replace the touched days of a table with ``new_rows``, the full new content of those days.

        ``new_rows`` may read the table itself.  Touched days without rows are left out of the new version.
        For trades, ``added`` holds those of ``new_rows`` that the index of event ids may not know yet.
        """
        if name in WHOLE_TABLES:
            self.initialize(name, new_rows)
            return
        # Touched days are bounded by the calendar, not by rows.
        col, _ = PARTITIONS[name]
        touched = {f"{col}={r[0].isoformat()}" for r in touched_dates.select("d").distinct().collect() if r[0]}
        if added is not None and IdIndex(self, name).exists():
            IdIndex(self, name).add(added)
        self._write(name, new_rows, {day: folder for day, folder in self.parts(name).items() if day not in touched})

    def unused_folders(self, name: str, keep: int = 10) -> list[str]:
        """Folders that the last ``keep`` versions of a table don't need, for whoever tidies up; nothing is removed here."""
        used = {folder for v in self.versions(name)[-keep:] for part in self.parts(name, v).items() for folder in part}
        return [f"{self.path(name)}/data/{n}" for n in self.names(f"{self.path(name)}/data") if n not in used]

    def append_batch(self, name: str, rows: DataFrame, batch_id: int) -> None:
        """Write one batch's rows of an append-style table, replacing any earlier try."""
        out = conform(rows, name).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.path(name))

    def read_batches(self, name: str, *keep: str) -> DataFrame:
        """All rows of a table, over all batches; ``keep`` may name ``batch_id``, for tables written batch by batch."""
        rows = self._scan(name) if keep else None
        return self.read(name) if rows is None else rows.select(*schemas.TABLES[name].names, *keep)

    def read_batch(self, name: str, batch_id: int) -> DataFrame:
        """One batch of an append-style table (partition pruned by batch id)."""
        rows = self._scan(name)
        return empty(self.spark, name) if rows is None else conform(rows.where(F.col("batch_id") == batch_id), name)

    def new_messages(self, msgs: DataFrame, batch_id: int) -> DataFrame:
        """Messages that no other batch has recorded, copies within ``msgs`` included; records them for this batch.

        The record is kept by broker date.  Copies of a message share its
        broker time, so only the dates of ``msgs`` are looked up, however late
        a copy comes.
        """
        day = F.coalesce(F.to_date("broker_ts"), F.date_from_unix_date(F.lit(0)))
        keys = msgs.select("msg_id", day.alias("broker_date"))
        path, fs = self._files(self.path("seen_messages"))
        fresh = msgs
        if fs.exists(path):
            days = [r[0] for r in keys.select("broker_date").distinct().collect()]  # calendar days, not rows
            schema = "msg_id long, batch_id long, broker_date date"
            seen = self.spark.read.schema(schema).parquet(self.path("seen_messages"))
            seen = seen.where(F.col("broker_date").isin(days) & (F.col("batch_id") != batch_id))
            fresh = msgs.join(seen.select("msg_id"), "msg_id", "left_anti").select(msgs.columns)
        # Dealt by date, or every task would write a file for every date.
        dealt = keys.withColumn("batch_id", F.lit(batch_id).cast("long")).hint("rebalance", "broker_date")
        dealt.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id", "broker_date").parquet(self.path("seen_messages"))
        return fresh
