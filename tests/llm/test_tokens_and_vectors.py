"""Token counts against the tokenizer library, and vector search against all pairs."""

import os
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from candela.llm import token_counts, vector_search

TEXTS = [
    None, "", " ", "Hello  world", "don't DON'T 'S", "a\n\n b\t\x1c c\x85d", "naïve café 中文字符 １２３ ½", "😀😀 👍🏽", "x" * 3000,
    "end<|endoftext|>of <|endoftext|>", "<|endoftext", "  trailing   ", "\x00\x01 tab\t\ttab", "नमस्ते दुनिया",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def test_counts_equal_those_of_the_library(spark, vocabulary):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    library = Tokenizer.from_str(vocabulary)
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    got = {r.doc_id: r for r in token_counts.count_tokens(df, vocabulary, limit=5).collect()}
    assert {i: r.n_tokens for i, r in got.items()} == want
    assert all(r.n_bytes == len((TEXTS[i] or "").encode()) and r.over_limit == (want[i] > 5) for i, r in got.items())


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError):
        token_counts.PairMerges.from_json('{"model": {"type": "WordPiece"}}')


def test_search_finds_nine_in_ten(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [1.0, None] * 8), (9004, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = vector_search.search(df, df.where("vec_id % 100 = 0"), k=10).collect()
    x = x.astype(np.float64)
    hits = 0
    for q in range(0, 3000, 100):
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == q)
        assert [m[0] for m in mine] == list(range(1, 11))
        assert all(s == pytest.approx(float((x[q] * x[v]).sum()), abs=1e-12) for _, v, s in mine)
        assert [(-s, v) for _, v, s in mine] == sorted((-s, v) for _, v, s in mine)
        score = x @ x[q]
        score[q] = -np.inf
        hits += len({m[1] for m in mine} & set(np.argsort(-score)[:10].tolist()))
    assert hits >= 0.9 * 300 and not {r.query_id for r in got} & {9000, 9100}


def test_blocks_of_queries_find_the_same(spark):
    x = np.random.default_rng(2).normal(size=(1500, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    whole, dealt = (
        {(r.query_id, r.rank, r.vec_id) for r in vector_search.search(df, df.where("vec_id % 10 = 0"), k=5, query_rows=n).collect()}
        for n in (1000, 40)
    )
    assert len(whole) == 750 and dealt == whole


def test_search_returns_all_of_few_and_breaks_ties_by_id(spark):
    df = spark.createDataFrame([(i, [1.0, 1.0]) for i in range(5)], "vec_id long, embedding array<double>")
    got = vector_search.search(df, df.where("vec_id = 2"), k=20).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [0, 1, 3, 4]
    assert vector_search.search(df.limit(0), df.limit(0)).count() == 0


def test_cells_come_in_order_of_summed_distance():
    rng = np.random.default_rng(3)
    a, b, filled = rng.random(9), rng.random(7), rng.integers(0, 3, (9, 7))
    cells = vector_search.cells_by_distance(a, b, filled, int(filled.sum()))
    cost = [a[c // 7] + b[c % 7] for c in cells]
    assert cost == sorted(cost) and len(cells) == (filled > 0).sum()
