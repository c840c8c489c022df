"""Vectors as short codes: each part of a vector becomes the number of the closest entry of a codebook.

Components are whole numbers, so codes and errors are exact and the same on
any cluster.  The closest entry is looked up in a geometric near-neighbour
access tree over the codebook.  A few entries are its split points; every other
entry is a child of the nearest one.  For each split point and child the tree
keeps the range of distances between them.  A query at distance d of a split
point, with its best entry so far at distance r, needs a child only if that
range meets [d - r, d + r]; else the whole subtree is left out.  Distances are
rounded outwards for this test, and those that are compared are whole numbers,
so ties go to the entry that comes first.

A task keeps its vectors in arrays, and all of them walk the tree together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.staging import staged

SPLITS = 8
LEAF = 24  # entries that are compared without splitting them further
OUTWARDS = 1e-9  # relative error allowed for in square roots
EXACT_IN_DOUBLE = 2**53
LARGEST = 2**26  # components from here on could not be squared and added in 64 bits


def squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``x`` to each entry, in whole numbers."""
    most = max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * int(most) ** 2 * x.shape[1] < EXACT_IN_DOUBLE:
        a, b = x.astype(np.float64), entries.astype(np.float64)
        return ((a**2).sum(1)[:, None] - 2.0 * (a @ b.T) + (b**2).sum(1)).astype(np.int64)
    return np.stack([((x - e) ** 2).sum(1) for e in entries], axis=1)


class Tree:
    """A near-neighbour access tree over rows of ``points``; ``number`` holds their places in the codebook."""

    def __init__(self, points: np.ndarray, number: np.ndarray):
        self.children: list[Tree | None] = []
        self.points, self.number = points, number
        if len(points) <= LEAF:
            return
        # Far-apart split points: each next one is the entry farthest from those before.
        split = [0]
        gap = squared_distances(points, points[:1])[:, 0]
        while len(split) < SPLITS and gap.max() > 0:
            split.append(int(gap.argmax()))
            gap = np.minimum(gap, squared_distances(points, points[split[-1:]])[:, 0])
        rest = np.setdiff1d(np.arange(len(points)), split)
        d = squared_distances(points[rest], points[split])
        child = d.argmin(1)
        if len(split) == 1:  # all entries are equal
            return
        self.points, self.number = points[split], number[split]
        root = np.sqrt(d.astype(np.float64))
        self.low, self.high = np.zeros((2, len(split), len(split)))
        for c in range(len(split)):
            mine = child == c
            self.children.append(Tree(points[rest[mine]], number[rest[mine]]) if mine.any() else None)
            if mine.any():
                self.low[:, c] = root[mine].min(0) * (1 - OUTWARDS)
                self.high[:, c] = root[mine].max(0) * (1 + OUTWARDS)

    def search(self, x: np.ndarray, who: np.ndarray, best: np.ndarray, found: np.ndarray) -> None:
        """Lower ``best`` (squared distance) and ``found`` (place) of the rows ``who`` of ``x`` by entries of this tree."""
        d = squared_distances(x[who], self.points)
        least = d.min(1)
        place = np.where(d == least[:, None], self.number, np.iinfo(np.int64).max).min(1)
        better = (least < best[who]) | ((least == best[who]) & (place < found[who]))
        best[who[better]], found[who[better]] = least[better], place[better]
        if not self.children:
            return
        root = np.sqrt(d.astype(np.float64))
        # The child around the nearest split point comes first, as it most likely holds the nearest entry.
        home = d.argmin(1)
        for first in (True, False):
            for c, child in enumerate(self.children):
                if child is None:
                    continue
                some = np.flatnonzero((home == c) == first)
                reach = np.sqrt(best[who[some]].astype(np.float64))[:, None] * (1 + OUTWARDS) + root[some] * OUTWARDS
                needed = (root[some] - reach <= self.high[:, c]) & (root[some] + reach >= self.low[:, c])
                some = some[needed.all(1)]
                if len(some):
                    child.search(x, who[some], best, found)


def nearest_entries(x: np.ndarray, tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    """(place, squared distance) of the closest entry of each row, the smallest place among ties."""
    best = np.full(len(x), np.iinfo(np.int64).max)
    found = np.full(len(x), np.iinfo(np.int64).max)
    tree.search(x, np.arange(len(x)), best, found)
    return found, best


@dataclass(frozen=True)
class Codebooks:
    """Entries of every part: (part, entry, position within the part)."""

    entries: np.ndarray

    def trees(self) -> list[Tree]:
        return [Tree(part, np.arange(len(part))) for part in self.entries]


def whole_components(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component, or null if one is null, not finite or too large."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LARGEST))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def rows_of(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, label, x) of the vectors that have codes; written once, as every round reads them."""
    x = vectors.select("vec_id", "label", whole_components(F.col("embedding"), scale).alias("x"))
    return staged(x.where("x is not null and size(x) > 0"), "whole_vectors")


def fit_codebooks(x: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> Codebooks | None:
    """Codebooks for ``x`` (vec_id, x), which starts with its first ``entries`` vectors by id; null if it is empty.

    A round assigns every part to its closest entry and moves each entry to
    the mean of its parts, rounded down.  Entries without parts stay.
    """
    first = [r["x"] for r in x.orderBy("vec_id", "x").limit(entries).collect()]
    if not first:
        return None
    width = len(first[0])
    if width % parts:
        raise ValueError(f"vectors of {width} components can't be cut into {parts} equal parts")
    if not x.where(F.size("x") != width).isEmpty():
        raise ValueError("all vectors need the same number of components")
    books = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()

    for _ in range(rounds):
        trees = Codebooks(books).trees()

        def add_up(batches: Iterator[pa.RecordBatch], trees: list[Tree] = trees, shape: tuple = books.shape) -> Iterator[pa.RecordBatch]:
            sums, n = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
            for batch in batches:
                rows = rows_of(batch.column("x"), width).reshape(len(batch), parts, -1)
                for p, tree in enumerate(trees):
                    place, _ = nearest_entries(rows[:, p], tree)
                    np.add.at(sums[p], place, rows[:, p])
                    n[p] += np.bincount(place, minlength=shape[1])
            part, entry, at = np.nonzero(np.broadcast_to(n[:, :, None] > 0, shape))
            columns = [part, entry, at, sums[part, entry, at], n[part, entry]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["part", "entry", "at", "value", "n"])

        # At most one row for each entry and component comes to the driver, whatever the number of vectors.
        sums = x.select("x").mapInArrow(add_up, "part long, entry long, at long, value long, n long")
        for r in sums.groupBy("part", "entry", "at").agg(F.sum("value").alias("value"), F.sum("n").alias("n")).collect():
            books[r["part"], r["entry"], r["at"]] = r["value"] // r["n"]
    return Codebooks(books)


def encode(x: DataFrame, books: Codebooks) -> DataFrame:
    """(vec_id, label, codes, error) of every row of ``x``: its entry in each part, and the squared distance to them in all."""
    trees = books.trees()
    parts, _, size = books.entries.shape

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = rows_of(batch.column("x"), parts * size).reshape(len(batch), parts, size)
            found = [nearest_entries(rows[:, p], tree) for p, tree in enumerate(trees)]
            flat = np.stack([place for place, _ in found], axis=1).ravel()
            codes = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, parts), pa.int32()), pa.array(flat))
            columns = [batch.column("vec_id"), batch.column("label"), codes, pa.array(sum(d for _, d in found))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "codes", "error"])

    kinds = {c: x.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    return x.mapInArrow(code, f"vec_id {kinds['vec_id']}, label {kinds['label']}, codes array<long>, error long")


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, Codebooks | None]:
    """Codes of ``vectors`` (vec_id, embedding, label), and the codebooks that turn them back into vectors.

    Vectors without components, or with one that is null, not finite or of
    ``LARGEST / scale`` or more in size, have no code and no row.  Repeated
    rows each give a row; among equal ids, the codebooks start with the
    smaller vector.  Fewer vectors than ``entries`` make smaller codebooks; an
    empty table gives an empty result and none.  Other columns are ignored.
    """
    x = whole_vectors(vectors, scale)
    books = fit_codebooks(x, parts, entries, rounds)
    if books is None:
        return x.select("vec_id", "label", F.array().cast("array<long>").alias("codes"), F.lit(0).cast("long").alias("error")), None
    return encode(x, books), books
