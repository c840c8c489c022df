"""Passages that occur earlier in the corpus, found with Aho-Corasick automata.

A window is a run of consecutive words of one document.  Every window that
occurs earlier, in a document of smaller id or before in the same one, is
removed; what is left is what the corpus says for the first time.

1. Each window picks an anchor: the phrase of a few words in it with the
   smallest hash.  Equal windows pick equal anchors, and neighbouring windows
   mostly share one.  Anchors are counted over the corpus; only windows whose
   anchor recurs can recur themselves.
2. The text around recurring anchors is sent to the shard of the anchor, so
   that all candidates for one passage meet there.  Of equal pieces that a
   task holds, only the first is sent with its text.
3. A shard confirms which windows recur word by word, compiles these into an
   automaton and streams its texts through it.  Every occurrence but the first
   is a repeat.
4. The repeats are taken out of the documents.

An anchor that a large part of all documents share is dealt over several
shards.  What is first in its shard then meets once more, window by window.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.words import ODD, WordReader, mix

PHRASE = 4  # words of an anchor, if the window is long enough
SHARE = 5000  # occurrences of an anchor that one shard takes
SHARD_BYTES = 4_000_000  # text that one automaton is built for
PIECES_BYTES = 32_000_000  # text that a task holds to find equal pieces before it sends them
SPANS = "key long, doc_id long, version long, start int, end int, text binary"


def anchor_runs(hashes: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, text, first window, windows) of each run of windows that share an anchor."""
    phrase = min(PHRASE, window)
    n = len(hashes) - window + 1
    last = np.repeat(first[1:], np.diff(first))  # end of the text of each word
    inside = np.flatnonzero(np.arange(max(n, 0)) + window <= last[: max(n, 0)])
    if not len(inside):
        return (np.empty(0, np.int64),) * 4
    g = np.zeros(len(hashes) - phrase + 1, np.uint64)
    for j in range(phrase):
        g = g * np.uint64(ODD) + hashes[j : j + len(g)]
    g = mix(g)
    at = np.lib.stride_tricks.sliding_window_view(g, window - phrase + 1).argmin(axis=1)[inside] + inside
    begin = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    text = np.searchsorted(first, inside[begin], "right") - 1
    return g[at[begin]].view(np.int64), text, inside[begin] - first[text], np.diff(np.r_[begin, len(at)])


def find_anchors(docs: DataFrame, window: int) -> DataFrame:
    """(anchor, doc_id, run): ``n`` windows of a document from ``place`` on share an anchor.

    ``run`` is ``place * window + n - 1``: one number keeps the shuffle of all anchors small, and ``n`` is at most ``window``.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for w in reader.read(batch.column("text")):
                anchor, text, place, n = anchor_runs(w.hash, w.first, window)
                columns = [anchor, ids[w.at + text], place.astype(np.int64) * window + n - 1]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor", "doc_id", "run"])

    return docs.where("doc_id is not null").mapInArrow(scan, "anchor long, doc_id long, run long")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by ``key`` as tables that never part the rows of a key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if sum(b.nbytes for b in held) >= SHARD_BYTES and held[0].column("key")[0] != batch.column("key")[-1]:
            table = pa.Table.from_batches(held)
            key = table.column("key").to_numpy()
            done = int(np.searchsorted(key, key[-1]))
            yield table.slice(0, done)
            held = table.slice(done).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def repeats_of(table: pa.Table, window: int, last: bool) -> Iterator[tuple]:
    """Rows of ``SPANS``: repeated words of each document, and what has to meet the other shards.

    ``table`` has the same columns; rows without text are repeats found before
    and pass through.  ``text`` starts at word ``start`` of its document.  A
    negative ``end`` marks text of an anchor dealt over several shards; its
    windows that are first here are returned again, unless this is the ``last`` turn.
    """
    found = pc.is_null(table.column("text"))
    yield from zip(*(c.to_pylist() for c in table.filter(found).columns), strict=True)
    rows = table.filter(pc.invert(found))
    rows = rows.take(pc.sort_indices(rows, sort_keys=[(c, "ascending") for c in ("doc_id", "version", "start")]))
    # Of pieces with equal text the first stands for all: whatever it holds, the others repeat.
    pieces: dict[bytes, tuple] = {}
    texts = rows.column("text").to_pylist()
    for text, *place, end in zip(texts, *(rows.column(c).to_pylist() for c in ("doc_id", "version", "start", "end")), strict=True):
        doc, version, start = place
        first = pieces.setdefault(text, (doc, version, start, end < 0))
        if first[:3] != (doc, version, start):
            yield start, doc, version, start, start + text.count(b" ") + 1, None

    cut = []
    seen: Counter[str] = Counter()
    for text, place in pieces.items():
        gaps = list(accumulate([0, *(len(w) + 1 for w in text.split(b" "))]))
        padded = f" {text.decode('latin-1')} "
        phrases = [padded[a : b + 1] for a, b in zip(gaps, gaps[window:], strict=False)]
        seen.update(phrases)
        cut.append((place, padded, gaps, phrases))
    automaton = ahocorasick.Automaton()
    for phrase, n in seen.items():
        if n > 1:
            automaton.add_word(phrase, (len(phrase), phrase))
    if len(automaton):
        automaton.make_automaton()
    met: dict[str, tuple] = {}
    for (doc, version, start, shared), text, gaps, phrases in cut:
        repeated = []
        if len(automaton):
            for end, (length, phrase) in automaton.iter(text):
                here = (doc, version, start + bisect_left(gaps, end - length + 1))
                if met.setdefault(phrase, here) != here:
                    repeated.append(here[2])
        span = [-1, -1]
        for at in repeated:
            if at > span[1]:
                if span[1] > 0:
                    yield span[0], doc, version, *span, None
                span = [at, at]
            span[1] = at + window
        if repeated:
            yield span[0], doc, version, *span, None
        if shared and not last:
            gone = set(repeated)
            for at, phrase in enumerate(phrases, start):
                if at not in gone:
                    data = phrase[1:-1].encode("latin-1")
                    key = int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "big", signed=True)
                    yield key, doc, version, at, -1, data


def equal_pieces_joined(rows: list[tuple]) -> list[tuple]:
    """``rows`` of ``SPANS`` where the first of equal texts stands for all, and the others are repeats without text."""
    first: dict[bytes, tuple] = {}
    for _, *place, _, text in rows:
        first[text] = min(first.get(text, place), place)
    return [
        row if first[row[5]] == list(row[1:4]) else (row[3], *row[1:4], row[3] + row[5].count(b" ") + 1, None) for row in rows
    ]


def find_repeats(docs: DataFrame, window: int) -> DataFrame:
    """(doc_id, version, start, end): words that windows with an earlier occurrence cover; spans may overlap."""
    anchors = find_anchors(docs, window)
    recurring = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    shards = F.ceil(F.col("times") / SHARE)
    places = (
        anchors.join(recurring, "anchor")
        .withColumn("key", F.when(shards > 1, F.xxhash64("anchor", F.pmod(F.xxhash64("doc_id"), shards))).otherwise(F.col("anchor")))
        .groupBy("doc_id").agg(F.collect_list(F.struct("key", "run", (shards > 1).alias("shared"))).alias("places"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for doc, text, places in zip(*(batch.column(c) for c in ("doc_id", "text", "places")), strict=True):
                if not places.is_valid or not text.is_valid:
                    continue
                data, doc = text.as_py().encode(), doc.as_py()
                words, version = data.split(), zlib.crc32(data)
                for key, run, shared in zip(*(f.to_pylist() for f in places.values.flatten()), strict=True):
                    place, n = run // window, run % window + 1
                    piece = b" ".join(words[place : place + n + window - 1])
                    rows.append((key, doc, version, place, -1 if shared else 0, piece))
                    size += len(piece)
                if size > PIECES_BYTES:
                    yield to_batch(equal_pieces_joined(rows))
                    rows, size = [], 0
        yield to_batch(equal_pieces_joined(rows))

    def turn(last: bool):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in whole_groups(batches):
                yield to_batch(list(repeats_of(table, window, last)))

        return find

    pieces = docs.join(places, "doc_id", "left").select("doc_id", "text", "places").mapInArrow(cut, SPANS)
    once = pieces.repartition("key").sortWithinPartitions("key").mapInArrow(turn(last=False), SPANS)
    return once.repartition("key").sortWithinPartitions("key").mapInArrow(turn(last=True), SPANS).drop("key", "text")


def to_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
    columns = zip(*rows, strict=True) if rows else [[]] * 6
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["key", "doc_id", "version", "start", "end", "text"]
    )


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` (doc_id, text) without passages that occur earlier.

    Each word covered by a window of ``window`` words that also starts earlier
    (in a document of smaller id, or before in the same one) is removed;
    windows are those of the full texts.  Returns doc_id, n_words, n_removed,
    kept_sha256 (SHA-256 of the kept words, one space apart) and spans (the
    word ranges removed).

    Null and empty texts have no words.  Rows that share both id and text are
    one document and give equal rows; rows that share the id only are ordered
    by a checksum of their text.  A row with a null id keeps all its words.
    """
    d = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = find_repeats(d, window).groupBy("doc_id").agg(F.collect_list(F.struct("version", "start", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                data = (text.as_py() or "").encode()
                words = data.split()
                if not spans.is_valid:
                    out.append((len(words), 0, hashlib.sha256(b" ".join(words)).hexdigest(), []))
                    continue
                version = zlib.crc32(data)
                kept, removed, at = [], [], 0
                for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() if s["version"] == version):
                    if removed and start <= removed[-1]["end"]:
                        removed[-1]["end"] = max(end, removed[-1]["end"])
                    else:
                        removed.append({"start": start, "end": end})
                for r in removed:
                    kept += words[at : r["start"]]
                    at = r["end"]
                kept += words[at:]
                out.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest(), removed))
            columns = list(zip(*out, strict=True)) if out else [[]] * 4
            span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            types = [pa.int64(), pa.int64(), pa.string(), span]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "spans"],
            )

    return d.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_sha256 string, spans array<struct<start: int, end: int>>"
    )
