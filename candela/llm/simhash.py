"""Near-duplicate documents by SimHash, with all pairs found by anchor points.

Each document gets a 64-bit fingerprint; near copies differ in few bits.  To
find all pairs within a few bits without comparing all pairs, the bits are cut
into three blocks of at most 23.  Of four differing bits, some two blocks hold
at most two.  The 4,096 words of the perfect Golay code are the anchors of a
block: every pattern of 23 bits is within three bits of one.  Two patterns at
distance two have a midpoint; both lie within the covering radius plus one of
the midpoint's anchor.  So a fingerprint is sent to every pair of anchors that
it comes that close to, and only fingerprints that share a pair are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.components import connected_components
from candela.llm.staging import staged

BLOCKS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GENERATOR = 0b101011100011  # of the Golay code of 23 bits
RADIUS = 3
SMALL_GROUP = 8  # groups up to this size are compared all at once
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of a text; zero without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    h = np.fromiter((digest(b" ".join(words[i : i + shingle]), 42) for i in range(n)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65536):
        bits = np.unpackbits(h[at : at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, bits) of every row of ``docs`` (doc_id, text); ``bits`` is the fingerprint as a signed number."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(made.view(np.int64))], ["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(make, f"doc_id {kind}, bits long")


def syndromes(x: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit patterns by the generator: zero for anchors, alike for patterns that lie alike to them."""
    x = x.astype(np.int64)
    for bit in range(22, 10, -1):
        x = np.where(x >> bit & 1, x ^ (GENERATOR << bit - 11), x)
    return x


def offsets_to_anchors(slack: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each syndrome the patterns that lead to an anchor: (first place by syndrome, pattern, bits beyond the radius)."""
    patterns = [sum(1 << b for b in bits) for n in range(RADIUS + slack + 1) for bits in combinations(range(23), n)]
    p = np.array(patterns, np.int64)
    s = syndromes(p)
    order = np.argsort(s, kind="stable")
    beyond = np.maximum(np.bitwise_count(p).astype(np.int64) - RADIUS, 0)
    return np.searchsorted(s[order], np.arange(2049)), p[order], beyond[order]


def anchors(block: np.ndarray, table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place in ``block``, anchor, bits beyond the radius) of all anchors near each pattern."""
    first, pattern, beyond = table
    s = syndromes(block)
    n = first[s + 1] - first[s]
    who = np.repeat(np.arange(len(block)), n)
    which = np.arange(len(who)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[s], n)
    return who, block[who] ^ pattern[which], beyond[which]


def anchor_keys(bits: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """(place in ``bits``, key) of every pair of anchors a fingerprint is sent to."""
    x = bits.view(np.uint64)
    # Two of three blocks hold at most two thirds of the differing bits; half of these reach the midpoint.
    slack = (max_distance * 2 // 3 + 1) // 2
    table = offsets_to_anchors(slack)
    near = [anchors((x >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64), table) for at, width in BLOCKS]
    places, keys = [], []
    for one, two in combinations(range(len(BLOCKS)), 2):
        (who1, a1, beyond1), (who2, a2, beyond2) = near[one], near[two]
        # Pair each anchor of the first block with those of the second, for the same fingerprint.
        n2 = np.bincount(who2, minlength=len(x))
        begin2 = np.cumsum(n2) - n2
        times = n2[who1]
        left = np.repeat(np.arange(len(who1)), times)
        right = np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times) + begin2[who1[left]]
        keep = beyond1[left] + beyond2[right] <= slack
        left, right = left[keep], right[keep]
        places.append(who1[left])
        keys.append((one + two) << 46 | a1[left] << 23 | a2[right])
    return np.concatenate(places), np.concatenate(keys)


def link_group(x: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints of one group as their distances do, at most one for each.

    A found fingerprint is taken out of the group before its neighbours are
    looked for, so a dense group costs little more than one pass.
    """
    a, b = [], []
    rest = x
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = np.bitwise_count(rest ^ at) <= max_distance
            found = rest[near]
            if len(found):
                a.append(np.full(len(found), at))
                b.append(found)
                queue += list(found)
                rest = rest[~near]
    none = np.empty(0, np.uint64)
    return (np.concatenate(a), np.concatenate(b)) if a else (none, none)


def link_groups(key: np.ndarray, x: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal keys."""
    begin = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, np.int64)
    size = np.diff(np.r_[begin, len(key)])
    small = np.repeat(size <= SMALL_GROUP, size)
    a, b = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for lag in range(1, min(SMALL_GROUP, len(key))):
        i = np.flatnonzero(small[lag:] & (key[lag:] == key[:-lag]) & (np.bitwise_count(x[lag:] ^ x[:-lag]) <= max_distance))
        a.append(x[i])
        b.append(x[i + lag])
    for i in np.flatnonzero(size > SMALL_GROUP):
        one, two = link_group(x[begin[i] : begin[i] + size[i]], max_distance)
        a.append(one)
        b.append(two)
    return np.concatenate(a), np.concatenate(b)


def links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """(a, b): links between the distinct fingerprints ``bits`` that connect all within ``max_distance`` bits."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(bits), 20_000):
                some = bits[at : at + 20_000]
                place, key = anchor_keys(some, max_distance)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(some[place])], ["anchor", "bits"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(key: np.ndarray, x: np.ndarray) -> Iterator[pa.RecordBatch]:
            a, b = link_groups(key, x, max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        key, x = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            key = np.concatenate([key, batch.column(0).to_numpy(zero_copy_only=False)])
            x = np.concatenate([x, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)])
            done = int(np.searchsorted(key, key[-1])) if len(key) else 0  # the last group may go on in the next batch
            if done:
                yield from linked(key[:done], x[:done])
                key, x = key[done:], x[done:]
        yield from linked(key, x)

    sent = distinct.mapInArrow(send, "anchor long, bits long")
    return sent.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Near-duplicate groups of ``docs`` (doc_id, text).

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id: the
    smallest doc_id that can be reached over fingerprints that differ in at
    most ``max_distance`` bits.  A text with fewer words than a shingle is one
    shingle; texts without words, null or empty, have fingerprint zero, which
    links like any other.  Repeated rows each give a row.
    """
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    distinct = staged(prints.groupBy("bits").agg(F.min("doc_id").alias("first_doc")), "distinct_fingerprints")
    parts = connected_components(links(distinct.select("bits"), max_distance))
    grouped = distinct.join(parts, distinct["bits"] == parts["node"], "left").select(
        "bits", "first_doc", F.coalesce("component", "bits").alias("component")
    )
    least = grouped.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    named = grouped.join(least, "component").select("bits", "component_id")
    return prints.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one row for each near-duplicate group: that of the smallest doc_id, columns as they are.

    Rows that share a doc_id are judged by their own texts; of those with equal
    fingerprints one stays.  Rows with a null doc_id stay, as nothing names
    their group.  Only rows that share an id are shuffled with their texts.
    """
    groups = staged(near_duplicates(docs, shingle, max_distance).where("doc_id is not null"), "groups")
    shared = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    repeats = groups.where("doc_id != component_id").select("doc_id").join(shared, "doc_id", "left_anti")
    alone = docs.join(repeats.unionByName(shared), "doc_id", "left_anti").select(docs.columns)

    @F.pandas_udf("string")
    def own_fingerprint(text: pd.Series) -> pd.Series:
        return text.map(lambda t: f"{fingerprint(t, shingle):016x}")

    first = groups.where("doc_id = component_id").join(shared, "doc_id", "left_semi").select(
        F.col("doc_id").alias("_id"), F.col("fingerprint").alias("_kept")
    ).distinct()
    together = docs.join(shared, "doc_id", "left_semi").select(*docs.columns, own_fingerprint("text").alias("_own"))
    judged = together.join(first, (F.col("doc_id") == F.col("_id")) & (F.col("_own") == F.col("_kept")), "left_semi")
    return alone.unionByName(judged.dropDuplicates(["doc_id", "_own"]).select(docs.columns))
