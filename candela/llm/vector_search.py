"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut into two halves and each half is quantised by its own set of
centroids, so a pair of centroids names a cell.  A query ranks the centroids
of both halves and walks the cells in order of their summed distance with a
heap, until the cells it has opened hold enough entries.  The entries of these
cells are then compared with the query exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.staging import staged


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def centroids(points: np.ndarray, k: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Lloyd's k-means on a bounded sample; at most as many centroids as distinct points."""
    rng = np.random.default_rng(seed)
    distinct = np.unique(points, axis=0)
    c = distinct[rng.permutation(len(distinct))[:k]].astype(np.float64)
    for _ in range(rounds):
        near = nearest(points, c)
        sums = np.zeros_like(c)
        np.add.at(sums, near, points)
        n = np.bincount(near, minlength=len(c))
        c[n > 0] = sums[n > 0] / n[n > 0, None]
    return c


def nearest(points: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Index of the closest centroid of each point."""
    return np.argmin((c**2).sum(1) - 2.0 * (points @ c.T), axis=1)


def cells_by_distance(left: np.ndarray, right: np.ndarray, filled: np.ndarray, enough: int) -> list[int]:
    """Cells in order of ``left[i] + right[j]`` until they hold ``enough`` entries.

    ``filled[i, j]`` is the number of entries of a cell; empty cells are
    passed over.  The heap holds the next untried cell of each opened row.
    """
    a, b = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    heap, opened, found = [(left[a[0]] + right[b[0]], 0, 0)], [], 0
    while heap and found < enough:
        _, i, j = heapq.heappop(heap)
        n = filled[a[i], b[j]]
        if n:
            opened.append(int(a[i]) * len(right) + int(b[j]))
            found += int(n)
        if j + 1 < len(b):
            heapq.heappush(heap, (left[a[i]] + right[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (left[a[i + 1]] + right[b[0]], i + 1, 0))
    return opened


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    n_centroids: int = 64,
    share: float = 0.45,
    least: int = 2000,
    sample_rows: int = 20_000,
    n_parts: int = 16,
    part_rows: int = 50_000,
    query_rows: int = 20_000,
) -> DataFrame:
    """The ``k`` entries with the largest inner product found for each query.

    ``vectors`` and ``queries`` have (vec_id, embedding).  Returns query_id,
    rank, vec_id, score; a query never finds its own id.  The centroids are
    fitted on at most ``sample_rows`` vectors; every vector is indexed.  A
    query opens cells until they hold ``share`` of all entries and at least
    ``least``.  The default share finds nine in ten of the true neighbours even
    of vectors without clusters; clustered vectors need far less.  Scores are
    exact, in double precision; ties go to the smaller vec_id.  A task holds
    about ``part_rows`` entries and ``query_rows`` queries at once.

    Vectors that are null, zero, of another length than most, or that hold
    null or non-finite components take no part.  Of rows with equal vec_id
    each is an entry.  Empty tables give an empty result.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"

    def clean(df: DataFrame) -> DataFrame:
        return df.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", "embedding")

    entries = clean(vectors)
    widths = entries.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return spark.createDataFrame([], schema)
    width, total = widths["width"], widths["count"]
    entries = entries.where(F.size("embedding") == width)
    # The ids' hashes give a repeatable sample; its rows are bounded by the limit.
    kept = F.xxhash64("vec_id") % 1_000_003
    share_kept = min(1.0, 0.9 * sample_rows / total)
    sample = entries.where(F.abs(kept) <= share_kept * 1_000_003).limit(sample_rows).toPandas()
    if not len(sample):
        sample = entries.limit(sample_rows).toPandas()
    half = (width + 1) // 2
    points = np.array(sample["embedding"].tolist(), dtype=np.float64)
    c1, c2 = centroids(points[:, :half], n_centroids), centroids(points[:, half:], n_centroids) if width > 1 else np.zeros((1, 0))

    def to_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                x = np.array(pdf["embedding"].tolist(), dtype=np.float64)
                yield pdf.assign(cell=nearest(x[:, :half], c1) * len(c2) + nearest(x[:, half:], c2))

    vector_type = entries.schema["embedding"].dataType.simpleString()
    indexed = staged(entries.mapInPandas(to_cells, f"vec_id long, embedding {vector_type}, cell int"), "vector_cells")
    filled = np.zeros(len(c1) * len(c2), dtype=np.int64)
    for cell, n in indexed.groupBy("cell").count().collect():  # at most n_centroids squared rows
        filled[cell] = n
    filled = filled.reshape(len(c1), len(c2))
    enough = max(least, k + 1, int(share * total))

    # Entries are dealt out in parts that hold some rows of cells each.  Parts of more than part_rows
    # are split further, and their queries go to every split.  Queries are dealt out in blocks, and
    # entries go to every block.
    parts = min(len(c1), n_parts)
    per_part = [int(filled[p::parts].sum()) for p in range(parts)]
    splits = -(-max(per_part) // part_rows)
    wanted = clean(queries).where(F.size("embedding") == width)
    blocks = max(1, -(-wanted.count() // query_rows))

    def to_probes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for vec_id, embedding in zip(pdf["vec_id"], pdf["embedding"], strict=True):
                x = np.asarray(embedding, dtype=np.float64)
                opened = np.array(cells_by_distance(-(c1 @ x[:half]), -(c2 @ x[half:]), filled, enough), dtype=np.int32)
                part = opened // len(c2) % parts
                out += [(vec_id, embedding, opened[part == p], p) for p in np.unique(part)]
            yield pd.DataFrame(out, columns=["vec_id", "embedding", "cells", "part"])

    asked = wanted.dropDuplicates(["vec_id"])
    probes = (
        asked.repartition(spark.sparkContext.defaultParallelism, "vec_id")
        .mapInPandas(to_probes, f"vec_id long, embedding {vector_type}, cells array<int>, part int")
        .withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(splits - 1))))
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    )
    dealt = indexed.withColumn("part", (F.floor(F.col("cell") / len(c2)) % parts).cast("int")).withColumn(
        "split", F.pmod(F.xxhash64("vec_id"), F.lit(splits)).cast("int")
    ).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    n_cells = filled.size

    def rerank(asked: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(asked) and len(entries):
            ids, cell = entries["vec_id"].to_numpy(), entries["cell"].to_numpy()
            e = np.array(entries["embedding"].tolist(), dtype=np.float64)
            n = min(k + 1, len(ids))  # one more than asked for, as the query itself may be there
            for at in range(0, len(asked), 128):
                some = asked.iloc[at : at + 128]
                qids, q = some["vec_id"].to_numpy(), np.array(some["embedding"].tolist(), dtype=np.float64)
                opened = np.zeros((len(q), n_cells), dtype=bool)
                for row, cells in zip(opened, some["cells"], strict=True):
                    row[cells] = True
                scores = np.where(opened[:, cell], q @ e.T, -np.inf)
                last = np.partition(scores, len(ids) - n, axis=1)[:, len(ids) - n]
                # Rounding differs between a product of matrices and of vectors, so near ties stay in.
                near = (scores >= (last - 1e-9 * (1 + np.abs(np.where(np.isfinite(last), last, 0))))[:, None]) & np.isfinite(scores)
                i, j = np.nonzero(near & (qids[:, None] != ids[None, :]))
                found.append((qids[i], ids[j], (q[i] * e[j]).sum(axis=1)))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    found = (
        probes.groupBy("part", "split", "block").cogroup(dealt.groupBy("part", "split", "block"))
        .applyInPandas(rerank, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
