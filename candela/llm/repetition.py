"""Stretches of a text that repeat themselves: lists pasted over and over, stuck generators, boilerplate.

A run is a stretch of consecutive words with a smallest period ``q``: words
``q`` apart are equal, and neither neighbour can be added.

1. For every period a grid of places is tried.  Its step is just small enough
   that each run long enough to count holds a place of the grid where a few
   words equal those one period on.  As the step grows with the period, the
   grids of all periods together have about n log n places.
2. From such a place the run reaches as far as the texts from there and from
   one period on agree, in both directions.  These common lengths come from a
   difference cover: only suffixes that start at places of the cover are
   sorted.  Any two places reach the cover together within a few words, and
   from there a sparse table of minima gives the common length at once.

Documents are read whole and in batches, many texts to one array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candela.llm.words import ODD, WordReader, Words, mix

# Any difference modulo PERIOD is one between two of these residues.
COVER, PERIOD = np.array([0, 1, 3, 9]), 13
FILTER = 4  # words that have to agree before common lengths are looked up
RUNS = "array<struct<start: long, length: long, period: long>>"


def shared_steps() -> np.ndarray:
    """For two residues, the least number of words after which both places lie in the cover."""
    inside = np.isin(np.arange(PERIOD), COVER)
    i, j, step = np.ogrid[:PERIOD, :PERIOD, :PERIOD]
    return np.argmax(inside[(i + step) % PERIOD] & inside[(j + step) % PERIOD], axis=2)


class CommonLengths:
    """How many words agree from two places on, in an array where each text ends in a word of its own."""

    def __init__(self, words: np.ndarray):
        self.steps = shared_steps()
        self.words = np.concatenate([words, mix(np.arange(2 * PERIOD, dtype=np.uint64) + np.uint64(len(words)))])
        at = (np.arange(len(words) // PERIOD + 1)[:, None] * PERIOD + COVER).ravel()
        at = at[at < len(words)]
        block = np.zeros(len(at), np.uint64)
        for j in range(PERIOD):
            block = block * np.uint64(ODD) + self.words[at + j]
        # Rank suffixes by their first block, then by twice as many blocks each time, until all ranks differ.
        ranks = [np.unique(mix(block), return_inverse=True)[1].astype(np.int64)]
        while len(at) and ranks[-1].max() + 1 < len(at):
            ahead = len(COVER) << len(ranks) - 1
            after = np.zeros(len(at), np.int64)
            after[:-ahead] = ranks[-1][ahead:] + 1
            ranks.append(np.unique(ranks[-1] * (len(at) + 1) + after, return_inverse=True)[1].astype(np.int64))
        self.rank = ranks[-1]
        order = np.argsort(self.rank)
        self.least = [self.blocks_of_neighbours(ranks, order)]
        while len(self.least[-1]) > 1 << len(self.least) - 1:
            half = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    @staticmethod
    def blocks_of_neighbours(ranks: list[np.ndarray], order: np.ndarray) -> np.ndarray:
        """Equal blocks of each suffix and the next one in order."""
        one, two = order[:-1].copy(), order[1:].copy()
        equal = np.zeros(len(one), np.int64)
        for level in range(len(ranks) - 2, -1, -1):
            inside = np.flatnonzero(np.maximum(one, two) < len(order))
            same = inside[ranks[level][one[inside]] == ranks[level][two[inside]]]
            equal[same] += 1 << level
            one[same] += len(COVER) << level
            two[same] += len(COVER) << level
        return equal

    def plain(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``i`` and ``j`` on, counted one by one up to ``most``."""
        n = np.zeros(len(i), np.int64)
        going = np.flatnonzero(most > 0)
        while len(going):
            going = going[self.words[i[going] + n[going]] == self.words[j[going] + n[going]]]
            n[going] += 1
            going = going[n[going] < most[going]]
        return n

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Equal words from each place in ``i`` and in ``j`` on; the two places differ and lie in one text."""
        step = self.steps[i % PERIOD, j % PERIOD]
        n = self.plain(i, j, step)
        synced = np.flatnonzero(n == step)
        a, b = i[synced] + step[synced], j[synced] + step[synced]
        place = np.zeros(PERIOD, np.int64)
        place[COVER] = np.arange(len(COVER))
        one, two = (self.rank[x // PERIOD * len(COVER) + place[x % PERIOD]] for x in (a, b))
        low, high = np.minimum(one, two), np.maximum(one, two)
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        blocks = np.empty(len(low), np.int64)
        for k in np.unique(level):
            some = np.flatnonzero(level == k)
            blocks[some] = np.minimum(self.least[k][low[some]], self.least[k][high[some] - (1 << k)])
        rest = self.plain(a + blocks * PERIOD, b + blocks * PERIOD, np.full(len(a), PERIOD))
        n[synced] += blocks * PERIOD + rest
        return n


def joined(words: Words, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of some texts in one array, with a word of its own before and after each, and where each text starts."""
    size = np.diff(words.first)[texts]
    start = np.cumsum(size + 1) - size
    out = mix(np.arange(1, int((size + 1).sum()) + 2, dtype=np.uint64) * np.uint64(ODD))
    taken = np.repeat(words.first[texts] - np.cumsum(size) + size, size) + np.arange(int(size.sum()))
    out[np.repeat(start - np.cumsum(size) + size, size) + np.arange(int(size.sum()))] = words.hash[taken]
    return out, start


def grid_hits(hashes: np.ndarray, text: np.ndarray, longest: int, least: int, times: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) where a few words equal those one period on, at least one for each run."""
    few = min(FILTER, least - least // times)
    phrase = np.zeros(max(len(hashes) - few + 1, 0), np.uint64)
    for j in range(few):
        phrase = phrase * np.uint64(ODD) + hashes[j : j + len(phrase)]
    places, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for q in range(1, longest // times + 1):
        step = max(least, times * q) - q - few + 1
        at = np.flatnonzero(phrase[: len(phrase) - q : step] == phrase[q::step]) * step
        if len(at):
            at = at[text[at] == text[at + q]]
            places.append(at)
            periods.append(np.full(len(at), q))
    return np.concatenate(places), np.concatenate(periods)


def runs_of(words: Words, least: int, times: int) -> np.ndarray:
    """All runs of a few texts as rows (text, start, length, period), sorted."""
    size = np.diff(words.first)
    all_texts = np.flatnonzero(size >= least)
    none = np.empty((0, 4), np.int64)
    if not len(all_texts):
        return none
    hashes, start = joined(words, all_texts)
    text = np.repeat(np.arange(len(all_texts) + 1), np.diff(np.r_[0, start, len(hashes)]))  # one more than the place in all_texts
    at, q = grid_hits(hashes, text, int(size.max()), least, times)
    if not len(at):
        return none
    # Sort suffixes of those texts only that may hold a run.
    some = np.unique(text[at]) - 1
    fewer, begin = joined(words, all_texts[some])
    who = np.searchsorted(some, text[at] - 1)
    i = at - start[text[at] - 1] + begin[who]
    ahead = CommonLengths(fewer)(i, i + q)
    last = len(fewer) - 1
    back = CommonLengths(fewer[::-1])(last - i + 1, last - i - q + 1)
    found = np.stack([all_texts[some][who], i - back - begin[who], ahead + back + q, q], axis=1)
    found = found[found[:, 2] >= np.maximum(least, times * found[:, 3])]
    found = found[np.lexsort(found.T[[3, 2, 1, 0]])]
    # A run is found again at multiples of its period; the smallest comes first.
    new = np.r_[True, (found[1:, :3] != found[:-1, :3]).any(axis=1)] if len(found) else np.empty(0, bool)
    found = found[new]
    return found[np.lexsort(found.T[[3, 1, 0]])]


def collapsed(words: Words, text: int, runs: np.ndarray) -> bytes:
    """The words of a text without those that a run repeats, joined by one space."""
    begin, end = words.first[text], words.first[text + 1]
    edge = np.zeros(end - begin + 1, np.int64)
    np.add.at(edge, runs[:, 1] + runs[:, 3], 1)
    np.add.at(edge, runs[:, 1] + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(edge[:-1]) == 0) + begin
    data = words.data.tobytes()
    return b" ".join(data[a:b] for a, b in zip(words.start[kept].tolist(), words.end[kept].tolist(), strict=True))


def find_runs(docs: DataFrame, least: int = 24, times: int = 3) -> DataFrame:
    """Runs of every text of ``docs`` (doc_id, text), and the text with each run cut to its first period.

    A run has at least ``least`` words and ``times`` (two or more) periods.
    Returns doc_id, runs (start, length and period in words, by start, then
    period) and collapsed: the words that no run repeats, joined by one space.
    Null texts and texts without words have no runs and an empty collapsed
    text.  Each row is judged by itself, so repeated and null ids do no harm;
    other columns are ignored.
    """
    if times < 2 or least < 2 * times:
        raise ValueError("runs need two periods or more, and two words a period at least")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            for w in reader.read(batch.column("text")):
                runs = runs_of(w, least, times)
                first = np.searchsorted(runs[:, 0], np.arange(len(w) + 1))
                texts = [collapsed(w, i, runs[first[i] : first[i + 1]]) for i in range(len(w))]
                rows = pa.StructArray.from_arrays([pa.array(runs[:, c]) for c in (1, 2, 3)], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(w.at, len(w)),
                        pa.ListArray.from_arrays(pa.array(first, pa.int32()), rows),
                        pa.array(texts, pa.binary()).cast(pa.string()),
                    ],
                    ["doc_id", "runs", "collapsed"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, runs {RUNS}, collapsed string")
