"""Quality grades from an ordinal regression on hashed text.

Documents rated with grades (0, 1, 2 ...) teach one set of weights over hashed
features of a text, and ordered thresholds between the grades.  The cumulative
link model gives the chance of each grade or better; from these follow the
expected grade and the chance of being good enough, by which documents are
selected.

Features are words, the make-up of words (capitals, digits, signs, other
letters) in runs of three characters, and how often words repeat each other.
All are hashed into a fixed number of places, so the model has the same size
for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.words import WordReader, Words

SHAPES, WORDS, REPEATS = 1 << 11, 1 << 11, 16
PLACES = SHAPES + WORDS + REPEATS


def shape_values() -> np.ndarray:
    """A class for each byte: letters, capitals, digits and bytes of other scripts; each sign has its own."""
    kind = np.arange(256, dtype=np.uint32) + 8
    kind[97:123], kind[65:91], kind[48:58], kind[128:] = 0, 1, 2, 0
    kind[[9, 11, 12, 13, 32]] = 3
    kind[10] = 4
    return kind


SHAPE = shape_values()


def features(w: Words) -> np.ndarray:
    """One row of features for each text of ``w``."""
    out = np.zeros((len(w), PLACES), np.float32)
    kind = SHAPE[w.data]
    three = ((kind[:-2] * 263 + kind[1:-1]) * 263 + kind[2:]) * np.uint32(2654435761) >> np.uint32(21) if len(kind) > 2 else kind[:0]
    word = (w.hash >> np.uint64(53)).astype(np.int64)
    again = np.r_[False, w.hash[1:] == w.hash[:-1]] if len(w.hash) else np.empty(0, bool)
    for i in range(len(w)):
        a, b = w.first[i], w.first[i + 1]
        if a == b:
            continue
        shapes = np.bincount(three[w.start[a] : max(w.start[a], w.end[b - 1] - 2)], minlength=SHAPES)
        out[i, :SHAPES] = np.sqrt(shapes / max(1, shapes.sum()))
        out[i, SHAPES : SHAPES + WORDS] = 0.3 * np.sqrt(np.bincount(word[a:b], minlength=WORDS) / (b - a))
        out[i, SHAPES + WORDS + int(again[a + 1 : b].mean() * (REPEATS - 1)) if b > a + 1 else -1] = 1.0
    return out


@dataclass(frozen=True)
class OrdinalModel:
    """Shared weights and ordered thresholds: P(grade > k) = logistic(x . weights - thresholds[k])."""

    grades: list[int]
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, x: np.ndarray) -> np.ndarray:
        """Chance of a grade above each threshold, one column for each."""
        return 1 / (1 + np.exp(-np.clip((x @ self.weights)[:, None] - self.thresholds, -40, 40)))


def fit_ordinal(x: np.ndarray, y: np.ndarray, rounds: int = 300, decay: float = 1e-5, rate: float = 0.05) -> OrdinalModel:
    """Fit by gradient steps with momentum (Adam) on the likelihood of the ratings ``y``.

    Thresholds are a first value and positive gaps, so they stay in order.
    """
    grades = sorted(set(y.tolist()))
    k, level = len(grades) - 1, np.searchsorted(grades, y)
    if k < 1:
        return OrdinalModel(grades, np.zeros(x.shape[1], np.float32), np.empty(0, np.float32))
    p = np.zeros(x.shape[1] + k)
    m, v = np.zeros_like(p), np.zeros_like(p)

    def unpack(p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return p[:-k].astype(np.float32), np.cumsum(np.r_[p[-k], np.exp(p[len(p) - k + 1 :])])

    for t in range(1, rounds + 1):
        w, theta = unpack(p)
        s = (x @ w).astype(np.float64)
        # The chance of a grade is the difference of two neighbouring cumulative chances.
        cum = np.column_stack([np.ones(len(s)), 1 / (1 + np.exp(-np.clip(s[:, None] - theta, -40, 40))), np.zeros(len(s))])
        slope = cum * (1 - cum)
        i = np.arange(len(s))
        upper, lower = slope[i, level], slope[i, level + 1]
        chance = np.maximum(cum[i, level] - cum[i, level + 1], 1e-9)
        g_theta = np.zeros(k + 2)
        np.add.at(g_theta, level, upper / chance)
        np.add.at(g_theta, level + 1, -lower / chance)
        g_theta = g_theta[1:-1] / len(s)
        back = np.cumsum(g_theta[::-1])[::-1]
        g = np.r_[-(((upper - lower) / chance).astype(np.float32) @ x) / len(s) + decay * w, back[0], back[1:] * np.exp(p[len(p) - k + 1 :])]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        p -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return OrdinalModel(grades, *unpack(p))


def fit(docs: DataFrame, ratings: DataFrame, sample_rows: int = 8000) -> OrdinalModel:
    """Learn from ``docs`` (doc_id, text) and ``ratings`` (doc_id, grade).

    At most about ``sample_rows`` rated documents are used, chosen by the hash
    of their id; their features come to the driver (16 kB each).  Null grades
    are ignored; of several ratings of a document the lowest counts.
    """
    known = ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    total = known.count()
    if total > sample_rows:
        known = known.where(F.pmod(F.xxhash64(F.lit("quality"), "doc_id"), F.lit(total)) < sample_rows)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            for w in reader.read(batch.column("text")):
                rows = [x.tobytes() for x in features(w).astype(np.float16)]
                yield pa.RecordBatch.from_arrays([batch.column("grade").slice(w.at, len(w)), pa.array(rows, pa.binary())], ["grade", "x"])

    # The sample bounds the labels' side, so it is broadcast and no text is shuffled.
    rated = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("grade", "text")
    got = rated.mapInArrow(extract, "grade int, x binary").toArrow()
    x = np.frombuffer(b"".join(got["x"].to_pylist()), np.float16).reshape(-1, PLACES).astype(np.float32)
    return fit_ordinal(x, got["grade"].to_numpy())


def grade(docs: DataFrame, model: OrdinalModel, good: int) -> DataFrame:
    """``docs`` with ``expected_grade`` and ``p_good``, the chance of grade ``good`` or better.

    Every row is graded; texts without words, null or empty, are graded as a
    text without any feature.  A model that saw fewer than two grades gives
    every text the one it saw (or null).
    """
    grades = model.grades
    steps, at = np.diff(grades), int(np.searchsorted(grades, good))

    def score(texts: pa.Array, reader: WordReader) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for w in reader.read(texts):
            above = model.above(features(w))
            every = np.column_stack([np.ones(len(w)), above, np.zeros(len(w))])
            yield grades[0] + above @ steps, every[:, min(at, every.shape[1] - 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            got = list(score(batch.column("text"), reader)) if grades and len(batch) else []
            expected, p = (np.concatenate(c) for c in zip(*got, strict=True)) if got else (pa.nulls(len(batch), pa.float64()),) * 2
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(expected, pa.float64()), pa.array(p, pa.float64())],
                [*batch.schema.names, "expected_grade", "p_good"],
            )

    plain = docs.drop("expected_grade", "p_good")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema)
    return plain.mapInArrow(run, f"{kinds}, expected_grade double, p_good double")


def select_good(docs: DataFrame, ratings: DataFrame, good: int = 1, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose chance of grade ``good`` or better is at least ``least``, columns as they are."""
    # Columns of the caller that have the names of the grades are set aside.
    aside = {c: f"__own_{c}" for c in ("expected_grade", "p_good") if c in docs.columns}
    graded = grade(docs.withColumnsRenamed(aside), fit(docs, ratings), good)
    kept = graded.where(F.coalesce(F.col("p_good") >= least, F.lit(True)))
    return kept.select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])
