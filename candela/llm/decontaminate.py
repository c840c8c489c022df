"""Documents that hold a benchmark item, exactly or with a few words changed.

A document is compared with an item in windows of about the item's size.  Edit distance is hard to index, so windows and items go through
a random walk (the CGK embedding): at each step the current word is written
down, and a random bit of that word decides whether the walk moves on.  After
an inserted, deleted or changed word two walks soon run together again, so a
small edit distance becomes a small Hamming distance.  Few sampled steps then
serve as a key: where a document's words equal an item's at all of them, the
window around them is a candidate.  The sampled steps lie close together, and
walks start at several places of an item, so that a long item needs only one
stretch with few edits.  Walks with other random bits are added until edited
copies of the items themselves are found as often as asked for.  The edit
distance of each candidate is then computed exactly.

Items of few words are looked up by a hash of all their words instead.  In
scripts that set no spaces, such as Chinese or Thai, each character counts as
a word.

Case and punctuation are ignored.  All walks of many texts take their steps at
once, and a window is given up at the first sampled word that no item has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.words import ODD, WordReader, letter_values, mix

PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"
WIDE_PUNCTUATION = r"[\x{3001}-\x{3003}\x{3008}-\x{3011}\x{3014}-\x{301F}\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
SAMPLES = 3  # sampled steps that make a key
FIRST_SAMPLE = 4  # the first sampled step is among so many
STRETCH = 32  # words of an item that a walk samples at most
STRIDE = 8  # words between the places of an item where walks start
TRIALS = 400  # edited copies that tell how many walks are needed
MOST_WALKS = 64
BLOCK_BYTES = 8_000_000  # text of benchmark items held by a task at once


@dataclass
class Walk:
    """One random walk: its factor, sampled steps, and the items' words and keys there."""

    factor: np.uint64
    steps: np.ndarray
    seen: np.ndarray  # for each sample, whether some item has a word with these upper 16 bits
    keys: np.ndarray  # sorted
    items: np.ndarray  # the item of each key
    places: np.ndarray  # the word of the item at the last sampled step


@dataclass
class ItemIndex:
    """Benchmark items as word hashes, walks over the longer ones, and keys of the short ones."""

    ids: list
    words: list[np.ndarray]
    allowed: np.ndarray  # edits allowed in each item
    walks: list[Walk]
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # by number of words: sorted keys, and the item of each


def spaced(texts: pa.Array) -> pa.Array:
    """Texts with spaces around each character of scripts that set none, and without wide punctuation."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return texts
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    high = np.flatnonzero(data >= 0xE0)  # first bytes of characters that take three or more
    if not len(high):
        return texts
    mask = np.zeros(len(texts), bool)
    mask[np.searchsorted(offsets, high + offsets[0], "right") - 1] = True
    some = pc.replace_substring_regex(texts.filter(pa.array(mask)), WIDE_PUNCTUATION, " ")
    return pc.replace_with_mask(texts, pa.array(mask), pc.replace_substring_regex(some, UNSPACED, r" \1 "))


def plain_words(reader: WordReader, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(word hashes, first word of each text, place of the first text), without words of punctuation only."""
    for w in reader.read(spaced(texts)):
        kept = w.hash != 0
        yield w.hash[kept], np.r_[0, np.cumsum(kept)][w.first], w.at


def take(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    return words.take(at, mode="clip")


def build_index(items: pd.DataFrame, similarity: float, recall: float, min_words: int, seed: int = 11) -> ItemIndex:
    """Index items (item_id, text); items of similar length share walks, as do all long ones."""
    reader, rng = WordReader(letter_values(PUNCTUATION, fold_case=True)), np.random.default_rng(seed)
    ids, words = [], []
    for h, first, at in plain_words(reader, pa.array(items["text"], pa.string())):
        for i in range(len(first) - 1):
            if first[i + 1] > first[i]:
                ids.append(items["item_id"].iloc[at + i])
                words.append(h[first[i] : first[i + 1]])
    length = np.array([len(w) for w in words], np.int64)
    allowed = np.floor(length * (1 - similarity) + 1e-9).astype(np.int64)
    short = {}
    for n in np.unique(length[length < min_words]).tolist():
        members = np.flatnonzero(length == n)
        keys = key_of(np.array([words[i] for i in members]).T)
        order = np.argsort(keys, kind="stable")
        short[n] = keys[order], members[order]
    walks = []
    levels = np.where(length < min_words, 0, np.frexp(np.minimum(length, STRETCH))[1])
    for level in np.unique(levels[levels > 0]):
        members = np.flatnonzero(levels == level)
        stretch = min(STRETCH, int(length[members].min()))
        joined, begin = np.concatenate([words[i] for i in members]), np.r_[0, np.cumsum(length[members])]
        starts = [np.r_[np.arange(0, n - stretch, STRIDE), n - stretch] for n in length[members]]
        owner = np.repeat(np.arange(len(members)), [len(s) for s in starts])
        start = np.concatenate(starts) + begin[owner]
        # The shortest items have the fewest places to start at, so they are the hardest to find.
        tried = np.resize(members[np.argsort(length[members], kind="stable")[:TRIALS]], TRIALS)
        copies = [edited(words[i], int(allowed[i]), rng) for i in tried]
        text, ends = np.concatenate(copies), np.cumsum([len(c) for c in copies])
        found = np.zeros(TRIALS, bool)
        for _ in range(MOST_WALKS):
            walk = make_walk(joined, start, begin, members, owner, stretch, rng)
            walks.append(walk)
            at, item, _ = candidates(text, walk)
            copy = np.searchsorted(ends, at, "right")
            found[copy[tried[copy] == item]] = True
            if found.mean() >= recall:
                break
    return ItemIndex(ids, words, allowed, walks, short)


def edited(words: np.ndarray, edits: int, rng: np.random.Generator) -> np.ndarray:
    """A copy with random words inserted, deleted or changed, between other random words."""
    others = rng.integers(1, 1 << 63, edits + STRIDE + STRETCH, np.uint64)
    copy = [words[i : i + 1] for i in range(len(words))]
    for at, other in zip(rng.choice(len(words), edits, replace=False), others[:edits, None], strict=True):
        copy[at] = [other[:0], other, np.concatenate([other, copy[at]])][rng.integers(3)]
    return np.concatenate([others[edits : edits + STRIDE], *copy, others[edits + STRIDE :]])


def make_walk(
    words: np.ndarray, start: np.ndarray, begin: np.ndarray, members: np.ndarray, owner: np.ndarray, stretch: int, rng: np.random.Generator
) -> Walk:
    """A walk with new random bits over ``words``, the joined items, from each start."""
    # A walk moves on at every second step, so these steps stay within the stretch.
    last = max(SAMPLES + FIRST_SAMPLE, int(1.5 * stretch))
    factor = np.uint64(rng.integers(1 << 62) * 2 + 1)
    later = rng.choice(np.arange(FIRST_SAMPLE, last), SAMPLES - 1, replace=False)
    steps = np.sort(np.r_[rng.integers(FIRST_SAMPLE), later])
    scaled, at, now, met = words * factor, start, 0, []
    for step in steps:
        at, now = np.minimum(walk_on(scaled, at, now, step), begin[owner + 1] - 1), step
        met.append(take(scaled, at))
    seen = np.zeros((SAMPLES, 1 << 16), bool)
    for k in range(SAMPLES):
        seen[k, met[k] >> np.uint64(48)] = True
    keys = key_of(np.array(met, np.uint64))
    order = np.argsort(keys, kind="stable")
    return Walk(factor, steps, seen, keys[order], members[owner[order]], (at - begin[owner])[order])


def key_of(samples: np.ndarray) -> np.ndarray:
    key = np.zeros(samples.shape[1], np.uint64)
    for s in samples:
        key = mix((key ^ s) * np.uint64(ODD))
    return key


def walk_on(words: np.ndarray, at: np.ndarray, step: int, until: int) -> np.ndarray:
    """Places after the steps from ``step`` to ``until``; a bit of the current word tells whether to move."""
    for i in range(step, until):
        # Bits above the lowest eight; the bit tested is shifted to the sign and from there to one.
        at = at - (take(words, at).view(np.int64) << (55 - i % 40) >> 63).astype(at.dtype)
    return at


def candidates(words: np.ndarray, walk: Walk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, item, word of the item) at the last sampled step of walks whose key equals an item's."""
    scaled = words * walk.factor
    at = np.arange(len(words), dtype=np.int32)
    met, now = np.empty((0, len(words)), np.uint64), 0
    for seen, step in zip(walk.seen, walk.steps, strict=True):
        at = walk_on(scaled, at, now, step)
        word = take(scaled, at)
        kept = np.flatnonzero(seen.take(word.view(np.uint16)[3::4]))
        at, met, now = at[kept], np.vstack([met[:, kept], word[kept]]), step
    met_at, which = equal_keys(key_of(met), walk.keys)
    return np.minimum(at[met_at], len(words) - 1), walk.items[which], walk.places[which]


def equal_keys(keys: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places in ``keys`` and in the sorted ``known`` that hold the same key."""
    first, end = np.searchsorted(known, keys, "left"), np.searchsorted(known, keys, "right")
    n = end - first
    return np.repeat(np.arange(len(keys)), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)


def find_short(words: np.ndarray, first: np.ndarray, index: ItemIndex) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, first word, words) of the first exact copy of each short item in each text."""
    for n, (known, members) in index.short.items():
        if n <= len(words):
            start, which = equal_keys(key_of(np.lib.stride_tricks.sliding_window_view(words, n).T), known)
            text = np.searchsorted(first, start, "right") - 1
            pairs = pd.DataFrame({"text": text, "item": members[which], "start": start - first[text]})[start + n <= first[text + 1]]
            for t, i, begin in pairs.drop_duplicates(["text", "item"]).itertuples(index=False):
                yield int(t), int(i), int(begin), n


def edit_distances(
    item: np.ndarray, words: np.ndarray, begin: np.ndarray, first: np.ndarray, end: np.ndarray, allowed: int
) -> Iterator[tuple[int, int, int, int]]:
    """(place in ``begin``, edits, first word, words) of the best window near each begin, if its edits are allowed.

    A window starts and ends where it fits best, within the text from ``first`` to ``end``; of equal ones the
    earliest is taken.
    """
    width = len(item) + 3 * allowed + 1
    at = begin[:, None] + np.arange(width + 1)
    inside = (at >= first[:, None]) & (at < end[:, None])
    window = np.where(inside, take(words, at), 0)[:, :-1]
    # A cell holds edits times ``one`` plus the start of the window, so that the least cell has the earliest start.
    one = width + 1
    steps = np.arange(width + 1)
    row, mine = np.where(inside, steps, (allowed + 1) * one), np.arange(len(begin))
    for i, word in enumerate(item):
        new = np.minimum(row[:, 1:] + one, row[:, :-1] + (window != word) * one)
        new = np.concatenate([row[:, :1] + one, new], axis=1)
        row = np.minimum.accumulate(new - steps * one, axis=1) + steps * one
        if i % 8 == 7 or i == len(item) - 1:
            kept = row.min(axis=1) < (allowed + 1) * one
            row, window, mine = row[kept], window[kept], mine[kept]
            if not len(mine):
                return
    best = row.argmin(axis=1)
    for k, cell, stop in zip(mine, row[np.arange(len(row)), best], best, strict=True):
        edits, start = divmod(int(cell), one)
        yield int(k), edits, int(begin[k]) + start, int(stop) - start


def find_items(reader: WordReader, texts: pa.Array, index: ItemIndex) -> Iterator[tuple[int, int, int, int, int]]:
    """(place of the text, item, edits, first word, words) of the best window for each text and item."""
    for words, first, at in plain_words(reader, texts):
        for t, i, start, length in find_short(words, first, index):
            yield at + t, i, 0, start, length
        if not len(words) or not index.walks:
            continue
        word, item, place = map(np.concatenate, zip(*(candidates(words, w) for w in index.walks), strict=True))
        # Candidates that start within as many words as edits are allowed are compared at once.
        allowed = index.allowed[item]
        begin = (word.astype(np.int64) - place) // (allowed + 1) * (allowed + 1) - allowed
        pairs = pd.DataFrame({"item": item, "text": np.searchsorted(first, word, "right") - 1, "begin": begin}).drop_duplicates()
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for i, mine in pairs.groupby("item"):
            text, begin, size = mine["text"].to_numpy(), mine["begin"].to_numpy(), len(index.words[i])
            for some in np.array_split(np.arange(len(mine)), -(-len(mine) * size // 100_000)):
                t = text[some]
                for k, edits, start, length in edit_distances(index.words[i], words, begin[some], first[t], first[t + 1], int(index.allowed[i])):
                    found = (edits, start - int(first[t[k]]), length)
                    best[int(t[k]), int(i)] = min(found, best.get((int(t[k]), int(i)), found))
        for (t, i), (edits, start, length) in best.items():
            yield at + t, i, edits, start, length


def item_indexes(items: DataFrame, similarity: float, recall: float, min_words: int) -> Iterator[ItemIndex]:
    """Indexes over all items, each over a block of bounded size."""
    named = items.select("item_id", "text").where("text is not null")
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for b in range(blocks):
        block = named.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b)
        yield build_index(block.toPandas(), similarity, recall, min_words)


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, similarity: float = 0.8, recall: float = 0.98, min_words: int = 8
) -> DataFrame:
    """Benchmark items found in ``docs``: one row for each document and item that it holds.

    ``docs`` has (doc_id, text), ``items`` (item_id, text).  Returns doc_id,
    item_id, edits (words inserted, deleted or changed), similarity (1 less
    edits by words of the item), first_word and n_words of the best window,
    counted without words of punctuation only.

    An item is found if its edits are at most ``1 - similarity`` of its words.
    Exact copies are always found, and copies with as many edits as allowed at
    a rate of about ``recall``; fewer edits make that rate higher.
    Items of fewer than ``min_words`` words are found as exact copies only.  An
    item of one common word is thus found in most documents.  In scripts that
    set no spaces, characters count as words.  Null and empty texts hold nothing.  Repeated documents and
    items give rows each.
    """
    kinds = [docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, edits int, similarity double, first_word int, n_words int"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in item_indexes(items, similarity, recall, min_words):
        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            reader = WordReader(letter_values(PUNCTUATION, fold_case=True))
            for batch in batches:
                rows = [
                    (batch.column("doc_id")[t].as_py(), index.ids[i], e, 1 - e / len(index.words[i]), begin, n)
                    for t, i, e, begin, n in find_items(reader, batch.column("text"), index)
                ]
                if rows:
                    out = pd.DataFrame(rows, columns=["doc_id", "item_id", "edits", "similarity", "first_word", "n_words"])
                    yield pa.RecordBatch.from_pandas(
                        out.astype({"edits": "int32", "first_word": "int32", "n_words": "int32"}), preserve_index=False
                    )

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return found


def holds_none(index: ItemIndex):
    """A function of a text column: whether the text holds no item of ``index``."""

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        reader = WordReader(letter_values(PUNCTUATION, fold_case=True))
        held = {t for t, *_ in find_items(reader, pa.array(texts, pa.string(), from_pandas=True), index)}
        return pd.Series([i not in held for i in range(len(texts))], dtype=bool)

    return clean


def without_benchmark_items(
    docs: DataFrame, items: DataFrame, similarity: float = 0.8, recall: float = 0.98, min_words: int = 8
) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item; nothing is shuffled."""
    for index in item_indexes(items, similarity, recall, min_words):
        docs = docs.where(holds_none(index)("text"))
    return docs
