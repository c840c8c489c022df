"""Mixing sources to target weights by weighted fair queueing.

Every document joins the queue of its source in a shuffled but repeatable
order.  Its virtual finish time is the number of words its source has queued
up to and including it, divided by the source's target.  Serving all queues in
order of finish time gives each source its share at any point; serving stops
when the word budget is used up.  A source whose target exceeds its size is
queued again, up to ``max_epochs`` times.

No queue is ever sorted in one task.  A queue is cut into slices by the
shuffling hash and the common time line into slices of finish time.  Slice
totals are summed first, so only rows of one slice are ordered together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_SLICE = 20_000


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Target of each source: (source, source_no, source_size, target).

    ``sizes`` has (source, source_size).  Sources in code point order, null
    last, take the weights in turn.  They share the total size by weight, but
    none gets more than ``max_epochs`` times its own size; what is above that
    is shared again among the others.  In order of cap per weight the capped
    sources come first, so one pass of running sums finds the common level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    s = (
        sizes.withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(cycle, ((F.col("source_no") - 1) % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    )
    by_level = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))),
    )
    # The first source that the level leaves below its cap fixes the level of all that follow.
    fits = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    common = F.first(fits, ignorenulls=True).over(by_level.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return s.select(
        "source", "source_no", "source_size",
        F.coalesce(F.least(common * F.col("weight"), F.col("cap")), F.col("cap")).alias("target"),
    )


def word_count(text: str = "text") -> Column:
    """Words of a text; none if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place_in_queue(doc_id: Column, size: Column, seed: int, slices: int) -> Column:
    """What the queue of a source is ordered by: slice, shuffling hash and id."""
    place = F.xxhash64(F.lit(seed), doc_id, size)
    return F.struct(F.pmod(place, F.lit(slices)).alias("slice"), place.alias("place"), doc_id.alias("doc_id"))


def served(docs: DataFrame, weights: Sequence[float], max_epochs: int, seed: int) -> tuple[DataFrame, int]:
    """Every document with its source, size, target and the copies that the mix takes, and the number of slices."""
    sized = staged(docs.select("doc_id", "source", word_count().alias("size")), "mix_sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = staged(source_targets(sizes, weights, max_epochs), "mix_targets")
    totals = sizes.agg(F.sum("source_size").alias("words"), F.sum("n").alias("rows")).first()
    budget, slices = totals["words"] or 0, max(1, (totals["rows"] or 0) // ROWS_PER_SLICE)

    rows = (
        sized.join(targets.withColumnRenamed("source", "_source"), sized["source"].eqNullSafe(F.col("_source")))
        .withColumn("_at", place_in_queue(F.col("doc_id"), F.col("size"), seed, slices))
        .select("doc_id", "source", "size", "source_no", "source_size", "target", "_at.place", "_at.slice")
    )
    queue = Window.partitionBy("source_no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (
        rows.groupBy("source_no", "slice").agg(F.sum("size").alias("words"))
        .select("source_no", "slice", F.coalesce(F.sum("words").over(queue), F.lit(0)).alias("ahead"))
    )
    within = (
        Window.partitionBy("source_no", "slice").orderBy("place", "doc_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    queued = staged(
        rows.join(ahead, ["source_no", "slice"]).withColumn("queued", F.col("ahead") + F.sum("size").over(within))
        .drop("slice", "ahead"),
        "mix_queue",
    )

    def finish(epoch):
        return (F.col("queued") + epoch * F.col("source_size")) / F.col("target")

    # Serve copies in order of finish time until the budget is used up.
    copies = (
        queued.where("size > 0").select("*", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))).alias("epoch"))
        .select("doc_id", "place", "size", finish(F.col("epoch")).alias("finish"))
        .withColumn("time_slice", F.floor(F.col("finish") * slices))
    )
    upto = Window.orderBy("time_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        copies.groupBy("time_slice").agg(F.sum("size").alias("words"))
        .select("time_slice", "words", F.sum("words").over(upto).alias("served"))
        .where(F.col("served") > budget).orderBy("time_slice").first()
    )
    if last is None:
        taken = F.when(F.col("size") > 0, F.lit(max_epochs)).otherwise(0)
    else:
        order = Window.orderBy("finish", "place", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cut = (
            copies.where(F.col("time_slice") == last["time_slice"])
            .withColumn("served", F.sum("size").over(order) + F.lit(last["served"] - last["words"]))
            .where(F.col("served") > budget).orderBy("finish", "place", "doc_id").first()
        )
        taken = F.lit(0)
        for epoch in range(max_epochs):
            t = finish(F.lit(epoch))
            first_out = F.struct(F.lit(cut["finish"]), F.lit(cut["place"]), F.lit(cut["doc_id"]).cast(docs.schema["doc_id"].dataType))
            served = F.struct(t.alias("col1"), F.col("place").alias("col2"), F.col("doc_id").alias("col3")) < first_out
            taken += F.when((F.col("size") > 0) & served, 1).otherwise(0)
    return queued.select("doc_id", "source", "size", "source_size", "target", taken.cast("int").alias("copies")), slices


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), max_epochs: int = 3, seed: int = 17
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are
    ignored.  Returns doc_id, size (words), source_size, target (of the
    source, in words), taken (words taken, repeats counted) and copies.

    Null text counts as no words; documents without words are taken zero
    times.  A null source is a source of its own.  Repeated rows are separate
    documents.  An empty table gives an empty result.
    """
    mix, _ = served(docs, weights, max_epochs, seed)
    taken = (F.col("size") * F.col("copies")).cast("long").alias("taken")
    return mix.select("doc_id", "size", "source_size", "target", taken, "copies")


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = (5.0, 2.0, 1.0), max_epochs: int = 3, seed: int = 17
) -> DataFrame:
    """``docs`` as the mix serves them: each row as often as it is taken, numbered in a last column.

    That column is ``mix_copy``, with underscores added if ``docs`` has one of
    that name.  A source serves its queue in order, so each copy number ends at
    one place in it.  These places are all that is joined to the documents; no
    text is shuffled.
    """
    mix, slices = served(docs, weights, max_epochs, seed)
    at = place_in_queue(F.col("doc_id"), F.col("size"), seed, slices)
    ends = [F.max(F.when(F.col("copies") > n, at)).alias(f"end{n}") for n in range(max_epochs)]
    # One row for each source.
    last = staged(mix.where("size > 0").groupBy("source").agg(*ends), "mix_ends").alias("last")
    name = "mix_copy"
    while name in docs.columns:
        name += "_"
    d = docs.alias("d")
    size = word_count("d.text")
    mine = place_in_queue(F.col("d.doc_id"), size, seed, slices)
    copies = sum((F.when((size > 0) & (mine <= F.col(f"last.end{n}")), 1).otherwise(0) for n in range(max_epochs)), F.lit(0))
    taken = d.join(last, F.col("d.source").eqNullSafe(F.col("last.source"))).select("d.*", F.sequence(F.lit(0), copies).alias("_copies"))
    return taken.select(*docs.columns, F.explode(F.slice("_copies", 2, max_epochs)).alias(name))
