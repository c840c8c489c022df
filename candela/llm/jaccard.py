"""Documents that share most of their word shingles, found by joining parity sketches.

Each shingle of a document toggles bits of a sketch that its hash picks.
Shingles that two documents share leave no trace in the difference of their
sketches, so sketches never differ in more places than the documents do.

1. Documents with equal sets of shingles form a class; only classes are compared.
2. Two sets that are similar enough differ in at most ``d`` shingles, where
   ``d`` follows from their size.  Per band of sizes, a sketch is cut into
   ``3 * (d + 1)`` segments, of which at most ``d`` can differ.  If all
   documents order their segments alike, two similar ones share one among
   their first ``d + 1``.  Segments that are common in the corpus come last, so
   that a passage many documents hold makes no candidates.
3. Classes that share a segment are candidates.  As only components are asked
   for, one class stands for each component at first.  What lies in different
   components then is compared in full, unless sketches rule a link out.
   All comparisons count shingles.
4. Links are joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.components import connected_components
from candela.llm.staging import staged
from candela.llm.words import ODD, WordReader, Words, letter_values, mix

COUNTER_BITS = 18  # of the hash of a segment; segments that share a counter count as equally frequent
SKETCH = [f"s{i}" for i in range(16)]  # 64 bits each, to rule pairs out before they are compared
NARROW = 512  # sets larger than this have a wide sketch besides
ROUNDS = 2  # in which components are compared by one set each, before all that is left open is compared
SHARE = 1000  # documents that one task compares with the same other one
EDGES = reduce(lambda e, _: [*e, max(e[-1] + 1, e[-1] * 3 // 2)], range(80), [1])  # where bands of set sizes begin


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, sorted, and where those of each text begin.

    A text of fewer words than a shingle has one, of all its words.
    """
    n = np.diff(words.first)
    hashes, texts = [], []
    for length in range(1, size + 1):
        some = np.flatnonzero(n == length if length < size else n >= size)
        at = np.repeat(words.first[some], np.maximum(n[some] - length + 1, 1)) if len(some) else np.empty(0, np.int64)
        if not len(at):
            continue
        windows = n[some] - length + 1
        at = at + np.arange(len(at)) - np.repeat(np.cumsum(windows) - windows, windows)
        h = np.full(len(at), length, np.uint64)
        for j in range(length):
            h = h * np.uint64(ODD) + words.hash[at + j]
        hashes.append(mix(h))
        texts.append(np.repeat(some, windows))
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(n) + 1, np.int64)
    h, text = np.concatenate(hashes), np.concatenate(texts)
    order = np.lexsort((h, text))
    h, text = h[order], text[order]
    new = np.r_[True, (h[1:] != h[:-1]) | (text[1:] != text[:-1])]
    return h[new], np.searchsorted(text[new], np.arange(len(n) + 1))


def per_text(values: np.ndarray, first: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
    """``values`` reduced over each text; zero for texts without any."""
    out = np.zeros(len(first) - 1, values.dtype)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        out[filled] = ufunc.reduceat(values, first[filled])
    return out


def taken(h: np.ndarray, first: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of some texts only, and where those of each text begin."""
    n = np.diff(first)[texts]
    begin = np.r_[0, np.cumsum(n)]
    return h[np.repeat(first[texts] - begin[:-1], n) + np.arange(begin[-1])], begin


def set_ids(h: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number for each set of shingles."""
    return mix(per_text(mix(h ^ np.uint64(ODD)), first) + np.diff(first).astype(np.uint64)).view(np.int64)


def sketches(h: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Parity sketches of fixed width: one row of 64-bit numbers for each text."""
    out = np.zeros((len(first) - 1) * len(SKETCH), np.uint64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    np.bitwise_xor.at(out, text * len(SKETCH) + (h >> np.uint64(60)).astype(np.int64), np.uint64(1) << (h >> np.uint64(54) & np.uint64(63)))
    return out.reshape(-1, len(SKETCH)).view(np.int64)


def wide_sketch(h: np.ndarray) -> np.ndarray | None:
    """A parity sketch with a bit or two for each shingle of a large set; null for others."""
    if len(h) <= NARROW:
        return None
    width = 1 << len(h).bit_length()
    odd = np.bincount((h >> np.uint64(8)).astype(np.int64) & width - 1, minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def wide_difference(a: Column, b: Column) -> Column:
    """Bits in which two wide sketches differ; null if one is missing or over twice as wide as the other.

    Widths are powers of two, so a sketch is folded to half its width by adding up its halves.
    """
    size = F.least(F.size(a), F.size(b))

    def folded(x: Column) -> Column:
        halves = F.zip_with(F.slice(x, 1, size), F.slice(x, size + 1, size), Column.bitwiseXOR)
        return F.when(F.size(x) == size, x).when(F.size(x) == 2 * size, halves)

    return F.aggregate(F.zip_with(folded(a), folded(b), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), Column.__add__)


def most_different(percent: int) -> np.ndarray:
    """For each band, in how many shingles a set of the band and a larger one can differ while they are similar."""
    least = np.array(EDGES[1:], object) - 1
    return ((100 - percent) * (least + least * 100 // percent) // (100 + percent)).astype(np.int64)


def segments(h: np.ndarray, first: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(text, key, shingles in it, how many are needed) of all sketch segments, one turn for each band that a text meets partners in."""
    n = np.diff(first)
    differ = most_different(percent)
    band = np.searchsorted(EDGES, n, "right") - 1
    lowest = np.searchsorted(EDGES, -(-n * percent // 100), "right") - 1
    down = 0
    while len(some := np.flatnonzero((band - down >= lowest) & (n > 0))):
        b = band[some] - down
        down += 1
        some, b = some[differ[b] > 0], b[differ[b] > 0]
        if not len(some):
            continue
        parts = 3 * (differ[b] + 1)
        begin = np.cumsum(parts) - parts
        x = mix(taken(h, first, some)[0] + np.repeat(b, n[some]).astype(np.uint64) * np.uint64(ODD))
        at = np.repeat(begin, n[some]) + (x % np.repeat(parts, n[some]).astype(np.uint64)).astype(np.int64)
        value = np.zeros(int(parts.sum()), np.uint64)
        np.bitwise_xor.at(value, at, mix(x))
        filled = np.bincount(at, minlength=len(value))
        number = np.arange(len(value)) - np.repeat(begin, parts) + (np.repeat(b, parts) << 40)
        yield np.repeat(some, parts), mix(value + mix(number.astype(np.uint64))), filled, np.repeat(differ[b] + 1, parts)


class SetReader:
    """Reads texts as sets of shingles, a few texts at a time."""

    def __init__(self, size: int):
        self.size = size
        self.reader = WordReader(letter_values(fold_case=True))

    def __call__(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for w in self.reader.read(texts):
            yield w.at, *shingle_sets(w, self.size)


def sets_of(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, sketches) of every document; equal sets have equal numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = SetReader(size)
        for batch in batches:
            for at, h, first in sets(batch.column("text")):
                ids = batch.column("doc_id").slice(at, len(first) - 1)
                wide = [wide_sketch(h[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
                columns = [np.diff(first), set_ids(h, first), *sketches(h, first).T.copy()]
                yield pa.RecordBatch.from_arrays(
                    [ids, *map(pa.array, columns), pa.array(wide, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_id", *SKETCH, "wide"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    longs = ", ".join(f"{c} long" for c in ("n_shingles", "set_id", *SKETCH))
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, {longs}, wide array<long>")


def segment_counts(docs: DataFrame, size: int, percent: int) -> np.ndarray:
    """How often segments occur in all documents, added up in a fixed number of counters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, n = SetReader(size), np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for _, h, first in sets(batch.column("text")):
                for _, key, _, _ in segments(h, first, percent):
                    n += np.bincount((key >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(n))
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at])], ["counter", "n"])

    counted = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(1 << COUNTER_BITS, np.int64)
    out[counted["counter"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    return out


def shared_segments(docs: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """(key, set_id): the segments that several sets share, of those that each set is sent with."""
    # Common segments come last, in steps of a factor of two.  Of the others, those of most shingles are the least likely to
    # agree by chance.
    common = np.maximum(np.frexp(counts / max(2 * counts.mean(), 1))[1], 0).astype(np.uint64)
    commonness = docs.sparkSession.sparkContext.broadcast(common)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, seen = SetReader(size), np.empty(0, np.int64)
        for batch in batches:
            for _, h, first in sets(batch.column("text")):
                ids = set_ids(h, first)
                # Of equal sets in a task, one is enough.
                new = np.unique(ids, return_index=True)[1]
                new = new[~np.isin(ids[new], seen)]
                seen = np.union1d(seen, ids[new])
                h, first = taken(h, first, new)
                ids = ids[new]
                for text, key, filled, needed in segments(h, first, percent):
                    late = np.where(filled, commonness.value[key >> np.uint64(64 - COUNTER_BITS)], np.uint64(63))
                    few = (15 - np.minimum(filled, 15)).astype(np.uint64)
                    order = np.lexsort((late << np.uint64(58) | few << np.uint64(54) | key >> np.uint64(10), text))
                    place = np.arange(len(text)) - np.searchsorted(text, text)
                    sent = order[place < needed]
                    yield pa.RecordBatch.from_arrays([pa.array(key[sent].view(np.int64)), pa.array(ids[text[sent]])], ["key", "set_id"])

    one_key = Window.partitionBy("key")
    keys = docs.select("text").mapInArrow(pick, "key long, set_id long")
    ends = keys.select("*", F.min("set_id").over(one_key).alias("_low"), F.max("set_id").over(one_key).alias("_high"))
    return ends.where("_low != _high").select("key", "set_id")


def can_be_similar(percent: int) -> Column:
    """Whether sizes and sketches of ``a`` and ``b`` leave room for enough shared shingles."""
    n, m = F.col("a.n_shingles"), F.col("b.n_shingles")
    most = (100 - percent) * (n + m) / (100 + percent)
    narrow = reduce(Column.__add__, [F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in SKETCH])
    wide = F.coalesce(wide_difference(F.col("a.wide"), F.col("b.wide")) <= most, F.lit(True))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (narrow <= most) & wide


def close_pairs(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) without those that differ too much by their sketches."""
    a, b = classes.alias("a"), classes.alias("b")
    both = pairs.alias("p").join(a, F.col("p.a") == F.col("a.set_id")).join(b, F.col("p.b") == F.col("b.set_id"))
    return both.where(can_be_similar(percent)).select("p.a", "p.b")


def similar_pairs(pairs: DataFrame, classes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) of set numbers whose sets are similar enough, counted over all their shingles.

    The text of ``b`` goes to where that of ``a`` is; an ``a`` with many partners is dealt over several tasks.
    """
    pairs = staged(close_pairs(pairs, classes, percent), "close_sets")
    shares = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / SHARE).alias("shares"))
    sides = pairs.join(shares, "a").select("a", F.pmod(F.xxhash64("b"), "shares").alias("share"), F.col("b").alias("set_id"))
    heads = shares.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"), F.col("a").alias("set_id"))
    asked = sides.unionByName(heads).join(classes.select("set_id", "first_doc"), "set_id")
    texts = asked.join(docs.select("doc_id", "text"), F.col("first_doc").eqNullSafe(F.col("doc_id"))).select("a", "share", "set_id", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, head, mine = SetReader(size), None, np.empty(0, np.uint64)
        for batch in batches:
            a, b = (batch.column(c).to_numpy() for c in ("a", "set_id"))
            linked = np.zeros(len(batch), bool)
            for at, h, first in sets(batch.column("text")):
                ids = set_ids(h, first)
                for i in range(len(ids)):
                    row, other = at + i, h[first[i] : first[i + 1]]
                    if ids[i] != b[row]:
                        continue  # another text with the same document id
                    if a[row] == b[row]:
                        head, mine = a[row], other
                    elif head == a[row]:
                        place = np.minimum(np.searchsorted(mine, other), len(mine) - 1)
                        shared = int((mine[place] == other).sum())
                        linked[row] = 100 * shared >= percent * (len(mine) + len(other) - shared)
            yield pa.RecordBatch.from_arrays([pa.array(a[linked]), pa.array(b[linked])], ["a", "b"])

    dealt = texts.repartition("a", "share").sortWithinPartitions("a", "share", F.col("a") != F.col("set_id"))
    return dealt.mapInArrow(compare, "a long, b long").distinct()


def open_keys(shared: DataFrame, parts: DataFrame | None) -> DataFrame:
    """(key, set_id, part): the segments whose sets lie in several components; at first each set is its own."""
    if parts is None:
        return shared.select("key", "set_id", F.col("set_id").alias("part"))
    one_key = Window.partitionBy("key")
    part = F.coalesce("component", "set_id").alias("part")
    placed = shared.join(parts, shared["set_id"] == parts["node"], "left").select("key", "set_id", part)
    ends = placed.select("*", F.min("part").over(one_key).alias("_low"), F.max("part").over(one_key).alias("_high"))
    return ends.where("_low != _high").select("key", "set_id", "part")


def pairs_of_parts(open_sets: DataFrame) -> DataFrame:
    """(a, b): one set of each component that a segment touches, with one of the first component; as many pairs as sets at most."""
    one = open_sets.groupBy("key", "part").agg(F.min_by("set_id", F.xxhash64("key", "set_id")).alias("b"))
    a = F.first("b").over(Window.partitionBy("key").orderBy("part")).alias("a")
    return one.select(a, "b").where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def pairs_across(open_sets: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """(a, b): all sets that share a segment but no component, unless sizes or sketches show that they differ too much."""
    known = open_sets.join(classes.drop("first_doc"), "set_id")
    met = (F.col("a.key") == F.col("b.key")) & (F.col("a.part") < F.col("b.part")) & can_be_similar(percent)
    return known.alias("a").join(known.alias("b"), met).select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct()


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Components of ``docs`` (doc_id, text) under links between sets of word shingles.

    Two documents are linked when the shingles they share are ``percent`` or
    more of those that either has; letters A-Z count as lower case.  Returns
    doc_id, n_shingles (distinct ones) and component_id, the smallest doc_id
    that can be reached over links.

    A text of fewer words than ``size`` is one shingle.  Texts without words,
    null or empty, are linked with nothing and are their own component.
    Repeated rows each give a row.  A null doc_id takes part; a component has a
    null name if all its ids are null.  Other columns are ignored.
    """
    found = staged(sets_of(docs, size), "shingle_sets")
    values = [F.first(c).alias(c) for c in ("n_shingles", *SKETCH, "wide")]
    classes = staged(found.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_doc"), *values), "shingle_classes")
    counts = segment_counts(docs, size, percent)
    shared = staged(shared_segments(docs, counts, size, percent), "shared_segments")

    links, parts = None, None
    for _ in range(ROUNDS):
        found_now = similar_pairs(pairs_of_parts(open_keys(shared, parts)), classes, docs, size, percent)
        links = staged(found_now if links is None else links.unionByName(found_now), "similar_sets")
        parts = staged(connected_components(links), "parts")
    across = pairs_across(open_keys(shared, parts), classes, percent)
    links = links.unionByName(similar_pairs(across, classes, docs, size, percent))
    parts = connected_components(links)

    named = classes.join(parts, classes["set_id"] == parts["node"], "left").select("set_id", "first_doc", F.coalesce("component", "set_id").alias("part"))
    least = named.groupBy("part").agg(F.min("first_doc").alias("component_id"))
    of_set = named.join(least, "part").select("set_id", "component_id")
    return found.join(of_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
