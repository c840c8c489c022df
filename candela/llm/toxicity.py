"""Toxicity scores from a weighted lexicon.

A text is folded first: capitals, look-alikes from other alphabets and digits
or signs that stand for letters become plain letters.  An Aho-Corasick
automaton then finds all lexicon stems and all exception phrases in one pass;
a stem inside an exception phrase does not count.  The weights of the stems
found are summed and normalised by the length of the text, and a logistic
curve turns the result into a score between 0 and 1.

The stems, their weights and the curve are learned from labelled documents, so
the same code serves any language that the labels cover.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Letters of other alphabets, full-width letters and signs that look like a plain letter.
LOOK_ALIKES = {
    "а": "a", "ɑ": "a", "α": "a", "@": "a", "в": "b", "с": "c", "ϲ": "c", "ԁ": "d", "е": "e", "ε": "e", "є": "e",
    "һ": "h", "і": "i", "ı": "i", "ι": "i", "ј": "j", "к": "k", "κ": "k", "ӏ": "l", "м": "m", "п": "n", "о": "o",
    "ο": "o", "ρ": "p", "р": "p", "г": "r", "ѕ": "s", "$": "s", "т": "t", "τ": "t", "υ": "u", "ν": "v", "ѵ": "v",
    "ѡ": "w", "х": "x", "χ": "x", "у": "y", "γ": "y",
}
# Digits that stand for a letter inside a word.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b"}
# Phrases in which a word that is often an insult is none.
EXCEPTIONS = (
    "idiot proof", "idiot savant", "trash can", "trash bin", "trash bag", "trash collection", "take out the trash",
    "clown fish", "circus clown", "loser pays", "pond scum", "soap scum",
)
WIDE = {chr(0xFF21 + i): chr(97 + i) for i in range(26)} | {chr(0xFF41 + i): chr(97 + i) for i in range(26)}
# Signs and invisible characters that part words.
BREAKS = {chr(c): " " for c in (*range(128), *range(0x2000, 0x2070), 0xA0) if not chr(c).isalnum() and chr(c) not in "@$"}
FOLD = str.maketrans(LOOK_ALIKES | DIGITS | WIDE | BREAKS)
SHORTEST, LONGEST = 3, 31  # letters of stems besides whole words


def fold(text: str | None) -> str:
    """``text`` in plain lower-case letters, with one space before, between and after words."""
    return f" {' '.join((text or '').lower().translate(FOLD).split())} "


def stems(text: str | None) -> set[str]:
    """The beginnings of all words of a text, and the words themselves."""
    words = {w for w in fold(text).split() if len(w) >= SHORTEST}
    return words | {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST + 1))}


def build_automaton(lexicon: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS) -> ahocorasick.Automaton:
    """An automaton over folded text whose hits carry (length, weight); exceptions have no weight."""
    a = ahocorasick.Automaton()
    for stem, weight in lexicon.items():
        a.add_word(" " + stem, (len(stem) + 1, weight))
    for phrase in exceptions:
        a.add_word(fold(phrase), (len(fold(phrase)), None))
    a.make_automaton()
    return a


def density(text: str | None, automaton: ahocorasick.Automaton) -> tuple[float, int]:
    """Weight of the stems in a text, divided by the logarithm of its length in words; number of stems."""
    folded = fold(text)
    hits, spared = [], []
    for end, (length, weight) in automaton.iter(folded):
        (spared if weight is None else hits).append((end - length + 1, end, weight))
    if spared:
        starts = np.array(sorted(a for a, _, _ in spared))
        ends = np.array(sorted(b for _, b, _ in spared))
        # Inside a phrase, more phrases have begun than ended.
        hits = [h for h in hits if np.searchsorted(starts, h[0], "right") <= np.searchsorted(ends, h[1], "left")]
    return sum(h[2] for h in hits) / math.log(math.e + folded.count(" ")), len(hits)


@dataclass(frozen=True)
class ToxicityModel:
    """Stems with weights, and the logistic curve over the density."""

    lexicon: dict[str, float]
    slope: float
    bias: float


def fit_curve(density: np.ndarray, toxic: np.ndarray, n: np.ndarray, rounds: int = 60) -> tuple[float, float]:
    """Slope and bias of a logistic regression on one feature, with ``n`` documents at each point."""
    x, beta = np.column_stack([density, np.ones_like(density)]), np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (n * (toxic - p)) - 0.01 * beta
        hessian = (x * (n * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return float(beta[0]), float(beta[1])


def fit(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 60_000, min_docs: int = 4, min_ratio: float = 40.0
) -> ToxicityModel:
    """Learn stems, weights and curve from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    About ``sample_rows`` labelled documents are used, chosen by the hash of
    their id.  A stem joins the lexicon if ``min_docs`` toxic documents hold it
    and its share among toxic documents is ``min_ratio`` times its share among
    the others; its weight is the logarithm of that ratio.  Of stems that begin
    alike the heaviest is kept, of equal ones the longest.  Null labels are
    ignored.  Without toxic labels the lexicon is empty.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    total = known.count()
    if total > sample_rows:
        known = known.where(F.pmod(F.xxhash64(F.lit("toxicity"), "doc_id"), F.lit(total)) < sample_rows)
    # The sample bounds the labels' side, so it is broadcast and no text is shuffled.
    marked = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("toxic", "text")

    def count_stems(among: set[str] | None):
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seen, rows = Counter(), 0
            for pdf in batches:
                rows += len(pdf)
                for text in pdf["text"]:
                    seen.update(stems(text) if among is None else stems(text) & among)
            yield pd.DataFrame({"stem": ["", *seen], "docs": [rows, *seen.values()]})

        return count

    def counted(df: DataFrame, among: set[str] | None) -> DataFrame:
        return df.mapInPandas(count_stems(among), "stem string, docs long").groupBy("stem").agg(F.sum("docs").alias("docs"))

    common = counted(marked.where("toxic"), None).where((F.col("docs") >= min_docs) | (F.col("stem") == ""))
    in_toxic = {r["stem"]: r["docs"] for r in common.collect()}  # the sample bounds them
    in_clean = {r["stem"]: r["docs"] for r in counted(marked.where("not toxic"), set(in_toxic)).collect()}
    n_toxic, n_clean = in_toxic.pop("", 0), in_clean.pop("", 0)
    weights = {
        s: math.log((n + 0.5) / (n_toxic + 1) * (n_clean + 1) / (in_clean.get(s, 0) + 0.5)) for s, n in in_toxic.items()
    }
    lexicon: dict[str, float] = {}
    for s in sorted((s for s, w in weights.items() if w >= math.log(min_ratio)), key=lambda s: (-round(weights[s], 6), -len(s), s)):
        if not any(t.startswith(s) or s.startswith(t) for t in lexicon):
            lexicon[s] = weights[s]

    points = with_density(marked, lexicon).groupBy(F.round("density", 2).alias("density")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("toxic").cast("double")).alias("toxic")
    ).toPandas()
    if not len(points):
        return ToxicityModel(lexicon, 1.0, 0.0)
    slope, bias = fit_curve(points["density"].to_numpy(), points["toxic"].to_numpy(), points["n"].to_numpy())
    return ToxicityModel(lexicon, slope, bias)


def with_density(df: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """The other columns of ``df`` and, in place of ``text``, ``density`` and ``hits``."""
    columns = [c for c in df.columns if c != "text"]

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = build_automaton(lexicon)
        for pdf in batches:
            found = [density(t, automaton) for t in pdf["text"]]
            yield pdf[columns].assign(density=[float(d) for d, _ in found], hits=[n for _, n in found])

    kinds = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in columns)
    return df.mapInPandas(weigh, f"{kinds}, density double, hits int")


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, hits) of every row of ``docs``.

    Null and empty texts have no stems and get the score of a text without
    any.  Repeated rows are scored each.
    """
    z = F.lit(model.slope) * F.col("density") + F.lit(model.bias)
    return with_density(docs.select("doc_id", "text"), model.lexicon).select(
        "doc_id", (1 / (1 + F.exp(-z))).alias("score"), "hits"
    )
