"""Token counts of a byte-level byte-pair vocabulary, without making tokens.

A text is cut at special tokens and then into pieces (words with the space
before them, numbers, signs).  The bytes of a piece are a linked list of
symbols; a heap gives the adjacent pair of lowest rank, which is merged, until
no pair has a rank.  The number of tokens is the number of symbols at the start
less the number of merges.  Counts of pieces met before are remembered.
"""

from __future__ import annotations

import gc
import json
import re
import sys
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from types import ModuleType

import pandas as pd
import regex
from pyspark.sql import DataFrame

# How byte-level vocabularies cut text into pieces.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for ASCII text, for a faster engine.
ASCII_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
REMEMBERED = 1_000_000


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def worker_cache() -> dict:
    """A dictionary that lives as long as the Python worker, so that its later tasks find it."""
    return sys.modules.setdefault("candela_worker_cache", ModuleType("candela_worker_cache")).__dict__


class PieceCounts(dict):
    """Tokens of each piece met so far; others are merged when asked for."""

    def __init__(self, merges: PairMerges):
        super().__init__()
        self.merges, self.letters = merges, byte_letters()

    def __missing__(self, piece: str) -> int:
        n = self.merges.merged(piece.encode().decode("latin-1").translate(self.letters))
        if len(piece) < 64:
            self[piece] = n
        return n


class PairMerges:
    """Merge ranks of a vocabulary and the special tokens it cuts out of a text first."""

    def __init__(self, ranks: dict[tuple[str, str], int], specials: list[str]):
        self.ranks, self.specials = ranks, specials
        self.known = PieceCounts(self)

    @classmethod
    def from_json(cls, vocabulary: str) -> PairMerges:
        """From the content of a tokenizer file in JSON format.

        Only byte-level pair vocabularies without a normaliser are read;
        anything else raises ValueError.
        """
        d = json.loads(vocabulary)
        pre = d.get("pre_tokenizer") or {}
        if d["model"].get("type") != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or d.get("normalizer"):
            raise ValueError("not a byte-level pair vocabulary without a normaliser")
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in d["model"]["merges"]]
        return cls({p: i for i, p in enumerate(pairs)}, [t["content"] for t in d.get("added_tokens") or []])

    def merged(self, piece: str) -> int:
        """Number of symbols of a piece (in byte letters) after all merges."""
        rank_of, left = self.ranks.get, len(piece)
        symbol, end = list(piece), len(piece) - 1
        # rank[i] is that of the pair that starts at i; a heap entry holds a rank above 32 bits of place.
        rank = [rank_of(pair) for pair in zip(piece, piece[1:], strict=False)]
        heap = [r << 32 | i for i, r in enumerate(rank) if r is not None]
        if not heap:
            return left
        heapify(heap)
        rank.append(None)
        after, before = list(range(1, left + 1)), list(range(-1, end))
        while heap:
            entry = heappop(heap)
            i = entry & 0xFFFFFFFF
            if rank[i] != entry >> 32:
                continue  # one of the two symbols has been merged since
            j = after[i]
            both = symbol[i] = symbol[i] + symbol[j]
            rank[j], rank[i] = None, None
            left -= 1
            k = after[i] = after[j]
            if k <= end:
                before[k] = i
                r = rank[i] = rank_of((both, symbol[k]))
                if r is not None:
                    heappush(heap, r << 32 | i)
            h = before[i]
            if h >= 0:
                r = rank[h] = rank_of((symbol[h], both))
                if r is not None:
                    heappush(heap, r << 32 | h)
        return left


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024) -> DataFrame:
    """Tokens of every whole text of ``docs`` (doc_id, text).

    ``vocabulary`` is the content of a tokenizer file, whose size does not
    depend on the data.  Returns doc_id, n_bytes (UTF-8), n_tokens and
    over_limit (more than ``limit`` tokens).  Special tokens written out in a
    text count as one token each.  Null and empty texts have no tokens.
    Repeated rows are counted each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merges = worker_cache().get(shared.value)
        if merges is None:
            merges = worker_cache()[shared.value] = PairMerges.from_json(shared.value)
            gc.freeze()  # the ranks stay for good; looking through them again and again takes a third of the time
        pieces, ascii_pieces, known = regex.compile(PIECES), re.compile(ASCII_PIECES, re.ASCII), merges.known
        cut = regex.compile("|".join(map(regex.escape, sorted(merges.specials, key=len, reverse=True))) or r"(?!)")

        def tokens(text: str) -> int:
            if len(known) > REMEMBERED:
                known.clear()
            return sum(map(known.__getitem__, (ascii_pieces if text.isascii() else pieces).findall(text)))

        for pdf in batches:
            out = []
            for text in pdf["text"]:
                text = text or ""
                parts = cut.split(text)
                out.append((len(text.encode()), sum(map(tokens, parts)) + len(parts) - 1))
            got = pd.DataFrame(out, columns=["n_bytes", "n_tokens"], index=pdf.index)
            yield pdf[["doc_id"]].assign(n_bytes=got.n_bytes, n_tokens=got.n_tokens, over_limit=got.n_tokens > limit)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
