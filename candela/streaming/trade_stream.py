"""Streaming intake and bar maintenance over landed trade messages.

Messages are read with a declared schema from a landing location (files as a
topic-to-files connector writes them; one file or a folder), from the
earliest record, ``max_files_per_trigger`` files per micro-batch.  Every
micro-batch runs inside ``foreachBatch``, where it is a plain batch
DataFrame and can use joins and partition rewrites:

1. quarantine rejected messages and record the batch's counts;
2. save the batch's rebuild requests (before raw changes, so a retried batch
   still knows which buckets a correction left);
3. merge accepted trades into the raw layer by event id (larger arrival wins);
4. rebuild the requested buckets' staging bars, time rows and facts from raw;
5. quarantine buckets of unknown symbols and those that failed at every try,
   take the ones that loaded out of the quarantine, and refresh hot rows of
   changed symbols.

Every write is keyed by batch id or is a recompute from raw, so when Spark
re-runs a batch after a failure (or a restart resumes from the checkpoint)
the tables end the same: no loss and no double counting.  Copies of a
message carry the same ``msg_id`` and broker time; the store records the ids of
each broker date, so a copy counts once however late it or the message comes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela import schemas
from candela.functions.timecols import minute_start
from candela.operators import bars as B
from candela.operators import ingest as I
from candela.operators.reports import latest_bars_per_symbol
from candela.plans.pipeline import Materialize, StepResult, Warehouse, advance_hot_rows, checkpointed, rebuild_buckets
from candela.sources.store import Scratch, TableStore
from candela.sources.tables import conform, empty

STEPS = ("messages", "rejects", "counts", "raw", "bars", "hot")


def read_trade_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Landed trade messages as a stream, copies included."""
    r = spark.readStream.schema(schemas.TRADE_MSGS).format(fmt)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.load(source)


def read_topic_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Trade messages of a topic as a stream from the earliest offset; needs Spark's Kafka connector."""
    records = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    return I.messages_of_records(records.option("startingOffsets", "earliest").load())


@dataclass
class TradeStreamJob:
    """A restartable streaming job maintaining tables in a :class:`TableStore`.

    Of several versions of a trade the one with the largest ``msg_id`` wins.
    Messages of a topic have no such number across partitions.  With
    ``from_topic`` the raw layer is the table ``topic_trades``, and the record
    that arrived last wins, also over any trade stored before.
    """

    spark: SparkSession
    store: TableStore
    steps: tuple[str, ...] = STEPS
    hot_rows: int = 20
    from_topic: bool = False

    @property
    def raw(self) -> str:
        """Name of the raw layer's table."""
        return "topic_trades" if self.from_topic else "raw_trades"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch; safe to run again for the same batch id."""
        with Scratch(self.store) as scratch:
            if "messages" in self.steps:
                # Dealt first, so that messages are sorted once and not again after the shuffle.
                batch = scratch.keep(batch.repartition("msg_id").dropDuplicates(["msg_id"]))
            self.apply(self.store.new_messages(batch, batch_id), batch_id)

    def apply(self, msgs: DataFrame, batch_id: int) -> None:
        """Apply messages to the tables; doing it again under the same id changes nothing more.

        Only the table of messages needs them without copies; all other steps count a message once by its id.
        """
        with Scratch(self.store) as scratch:
            self._apply(msgs, batch_id, scratch.keep)

    def _apply(self, msgs: DataFrame, batch_id: int, keep: Materialize) -> None:
        st, steps = self.store, self.steps
        if "messages" in steps:
            st.append_batch("trade_msgs", msgs, batch_id)
        if not ({"rejects", "counts", "raw", "bars"} & set(steps)):
            return
        order = I.ARRIVAL if self.from_topic else ()
        view = keep(I.intake_view(msgs, keep=("msg_id", "msg_key", *order)).drop("errors", "wire_price", "event_time_text"))
        if "rejects" in steps:
            st.append_batch("rejected_messages", I.rejects_from_view(view), batch_id)
        if "counts" in steps:
            st.append_batch("intake_counts", I.counts_from_view(view), batch_id)
        if not ({"raw", "bars"} & set(steps)):
            return
        acc = I.accepted_from_view(view, keep=("msg_id", *order))
        # Stored versions of the batch's ids, found once: they name the buckets
        # a correction leaves and the raw partitions the merge rewrites.
        new_rows = keep(I.latest_versions(acc, "msg_id", order=order))
        stored = keep(I.stored_versions(new_rows, st.stored_trades(self.raw, new_rows)))
        earlier = st.read_batch("rebuild_requests", batch_id).select("symbol", "time_bucket")
        touched = I.touched_buckets_of(acc, stored).unionByName(earlier).distinct()
        st.append_batch("rebuild_requests", B.rebuild_requests(touched, F.lit(batch_id)), batch_id)
        requests = st.read_batch("rebuild_requests", batch_id).select("symbol", "time_bucket")

        raw_dates = new_rows.select(F.to_date("event_time").alias("d")).unionByName(
            stored.select(F.to_date("event_time").alias("d"))
        ).distinct()
        merged = I.merge_raw(st.read_partitions(self.raw, raw_dates), new_rows, order or ("seq",))
        st.replace_partitions(self.raw, merged, raw_dates, added=new_rows)
        if "bars" not in steps:
            return
        res = self.rebuild(requests, keep)
        self._judge(res.buckets, res.quarantine)
        if "hot" in steps:
            st.initialize("hot_bars", self._hot_bars(res))

    def _hot_bars(self, res: StepResult) -> DataFrame:
        """The newest facts of every symbol after a rebuild."""
        st = self.store
        fact = st.read("bar_fact")
        if not st.exists("hot_bars"):
            return latest_bars_per_symbol(fact, None, self.hot_rows)
        return advance_hot_rows(st.read("hot_bars"), fact, res.buckets, conform(B.bars_as_facts(res.bars), "bar_fact"), self.hot_rows)

    def rebuild(self, requests: DataFrame, keep: Materialize = checkpointed) -> StepResult:
        """Rebuild the store's bars, minutes and facts of distinct (symbol, time_bucket) buckets from its raw trades.

        ``keep`` holds the rebuilt bars, which the result reads.
        """
        st = self.store
        dates = requests.select(F.to_date("time_bucket").alias("d")).distinct()
        wh = Warehouse(
            raw=st.read_partitions(self.raw, dates),
            stage=st.read_partitions("bar_stage", dates),
            fact=st.read_partitions("bar_fact", dates),
            dim=st.read_partitions("minute_dim", dates),
            symbols=st.read("symbols"),
        )
        res = rebuild_buckets(wh, requests, "refresh", drop_empty=True, materialize=keep, distinct=True)
        st.replace_partitions("bar_stage", res.warehouse.stage, dates)
        st.replace_partitions("minute_dim", res.warehouse.dim, dates)
        st.replace_partitions("bar_fact", res.warehouse.fact, dates)
        return res

    def _judge(self, buckets: DataFrame, held: DataFrame) -> None:
        """Let the quarantine hold those of ``buckets`` that are in ``held``, and no other of them."""
        key = ["symbol", "time_bucket"]
        if held.isEmpty() and self.store.read("quarantine").join(buckets, key, "left_semi").isEmpty():
            return
        dates = buckets.select(F.to_date("time_bucket").alias("d")).distinct()
        others = self.store.read_partitions("quarantine", dates).join(buckets, key, "left_anti")
        self.store.replace_partitions("quarantine", others.select(held.columns).unionByName(held), dates)

    def outcomes(self) -> DataFrame:
        """What became of every (symbol, minute) that has a trade: loaded, or quarantined with a reason."""
        trades = B.trades_of_raw(self.store.read(self.raw))
        minutes = trades.groupBy("symbol", minute_start("event_time").alias("time_bucket")).agg(
            F.count(F.lit(1)).alias("trade_count"), F.try_sum("volume").alias("total_volume")
        )
        held = self.store.read("quarantine").select("symbol", "time_bucket", "reason", "retry_count")
        quarantined = F.col("reason").isNotNull()
        return minutes.join(held, ["symbol", "time_bucket"], "left").select(
            "symbol",
            "time_bucket",
            F.when(quarantined, F.lit("quarantined")).otherwise(F.lit("loaded")).alias("outcome"),
            "reason",
            F.coalesce("retry_count", F.lit(0)).alias("retry_count"),
            "trade_count",
            F.when(~quarantined, F.col("total_volume")).alias("total_volume"),
        )

    def replay_quarantine(self, more: DataFrame | None = None) -> DataFrame:
        """Rebuild quarantined buckets, and ``more``, and take those that succeed out of the quarantine; returns them.

        A bucket fails while it holds trades of a symbol that is still unknown, or more volume than a bar holds.
        """
        st = self.store
        waiting = st.read_batches("quarantine").select("symbol", "time_bucket")
        waiting = checkpointed((waiting if more is None else waiting.unionByName(more)).distinct())
        unknown = waiting.join(st.read("symbols").select("symbol"), "symbol", "left_anti")
        dates = unknown.select(F.to_date("time_bucket").alias("d")).distinct()
        traded = B.minute_buckets(B.trades_of_raw(st.read_partitions(self.raw, dates)))
        held = unknown.join(traded, ["symbol", "time_bucket"], "left_semi")
        released = checkpointed(waiting.join(held, ["symbol", "time_bucket"], "left_anti"))
        known = released.join(st.read("symbols").select("symbol"), "symbol", "left_semi")
        failed = self.rebuild(known).quarantine
        self._judge(released, failed)
        return released.join(failed, ["symbol", "time_bucket"], "left_anti")

    def purge_quarantine(self) -> int:
        """Empty the quarantine and return how many requests it held."""
        n = self.store.read("quarantine").count()
        self.store.initialize("quarantine", empty(self.spark, "quarantine"))
        return n

    def run(self, source: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
        """Process all landed files available now, then stop; a later run resumes from the checkpoint."""
        self.run_stream(read_trade_stream(self.spark, source, max_files_per_trigger), checkpoint)

    def run_stream(self, stream: DataFrame, checkpoint: str) -> None:
        """Process what a stream of trade messages has available now, then stop; a later run resumes."""
        q = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def load_starting_state(store: TableStore, tables: dict[str, DataFrame]) -> None:
    """Copy starting tables into the store once, in its partitioned layout."""
    for name, df in tables.items():
        store.initialize(name, conform(df, name))


def intake_totals(store: TableStore) -> DataFrame:
    """Running intake counters: the sum of every recorded batch's counts."""
    c = store.read_batches("intake_counts")
    return c.agg(
        F.coalesce(F.sum("messages"), F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce(F.sum("accepted"), F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce(F.sum("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
    )
