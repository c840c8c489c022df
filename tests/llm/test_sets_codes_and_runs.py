"""Similar documents, vector codes and repeated stretches against brute force, on small rows made up here."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from candela.llm import jaccard, mixing, quality, queries, repetition, simhash, toxicity, vector_codes
from candela.llm.words import WordReader


def shingles(text, size=5):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups_by_all_pairs(rows, percent):
    sets = [shingles(t) for _, t in rows]
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                part = [part[j] if p == part[i] else p for p in part]
    least = {}
    for p, (i, _) in zip(part, rows):
        least[p] = min(least.get(p, i), i)
    return sorted((i, len(s), least[p]) for p, s, (i, _) in zip(part, sets, rows))


def edited_texts(n, seed):
    """Made-up texts of 0 to 120 words; most are earlier ones with a few words changed, and many share a passage."""
    rng = random.Random(seed)
    passage = [f"p{i}" for i in range(30)]
    out = []
    for i in range(n):
        if out and rng.random() < 0.6:
            t = rng.choice(out).split()
            for _ in range(rng.randint(0, 3)):
                if t:
                    t[rng.randrange(len(t))] = f"new{rng.randint(0, 9999)}"
        else:
            t = [f"w{rng.randint(0, 500)}" for _ in range(rng.choice((0, 1, 3, 5, 6, 9, 40, 90)))]
            t += passage if rng.random() < 0.4 else []
        out.append(" ".join(t))
    return out


@pytest.mark.parametrize("percent", [80, 60])
def test_similar_documents_match_all_pairs(spark, percent):
    rows = [(i, t.upper() if i % 7 == 0 else t) for i, t in enumerate(edited_texts(250, percent))] + [(900, None), (901, " \n")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("set_id", F.lit("clash")).repartition(5)
    got = sorted(map(tuple, jaccard.similar_documents(df, 5, percent).collect()))
    assert got == groups_by_all_pairs(rows, percent)
    assert sum(c != i for i, _, c in got) > 50


def test_one_text_with_many_near_copies_is_one_group(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "SHARE", 7)
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(words[:50] + [f"x{i}"] + words[50:])) for i in range(60)]
    rows += [(i + 100, rows[i][1]) for i in range(60)]
    got = jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 120


def test_similar_documents_of_odd_input(spark):
    df = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "d e f"), (3, "d e f"), (4, "")], "doc_id int, text string")
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in jaccard.similar_documents(df).collect())
    assert got == [(0, 1, 3), (3, 1, 3), (3, 1, 3), (3, 1, 3), (4, 0, 4)]
    assert jaccard.similar_documents(df.limit(0)).collect() == []


def test_segments_of_similar_sets_meet():
    """Sets at the limit of similarity always share one of the segments that they are sent with."""
    rng = np.random.default_rng(5)
    for n in (5, 9, 10, 27, 90, 400):
        shared = rng.integers(1, 2**63, n, dtype=np.uint64)
        for more in range(n // 4 + 1):
            extra = rng.integers(1, 2**63, more, dtype=np.uint64)
            h, first = np.concatenate([np.sort(shared), np.sort(np.r_[shared, extra])]), np.array([0, n, 2 * n + more])
            sent = ([], [])
            for text, key, _, needed in jaccard.segments(h, first, 80):
                for t in (0, 1):
                    mine = key[text == t]
                    sent[t].extend(sorted(mine)[: needed[text == t][0]] if len(mine) else [])
            assert more == 0 or set(sent[0]) & set(sent[1])


def nearest_by_all(x, entries):
    d = [[sum((int(a) - int(b)) ** 2 for a, b in zip(row, e)) for e in entries] for row in x]
    return [min(range(len(r)), key=lambda i: (r[i], i)) for r in d], [min(r) for r in d]


@pytest.mark.parametrize("size", [3, 200, 20_000_000])
def test_tree_finds_the_first_of_the_nearest_entries(size):
    rng = np.random.default_rng(size)
    entries = rng.integers(-size, size, (150, 3))
    entries[100:] = entries[:50]
    x = np.concatenate([rng.integers(-size, size, (200, 3)), entries])
    place, distance = vector_codes.nearest_entries(x, vector_codes.Tree(entries, np.arange(len(entries))))
    assert (place.tolist(), distance.tolist()) == nearest_by_all(x, entries)


def test_codes_match_plain_rounds(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)], rng.choice([None, 1, 2])) for i in range(300)]
    odd = [(900, None, 1), (901, [1.0] * 7 + [None], 1), (902, [math.nan] * 8, 1), (903, [math.inf] + [0.0] * 7, 1), (904, [1e9] * 8, 1)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("codes", F.lit(1))
    codes, books = vector_codes.compress(df.repartition(4), parts=2, entries=20, rounds=3)

    x = np.array([[math.floor(1024 * v) for v in r[1]] for r in rows]).reshape(-1, 2, 4)
    want = x[:20].transpose(1, 0, 2).copy()
    for _ in range(3):
        for p in range(2):
            near = np.array(nearest_by_all(x[:, p], want[p])[0])
            for k in set(near):
                want[p, k] = x[near == k, p].sum(0) // (near == k).sum()
    assert (books.entries == want).all()
    found = [nearest_by_all(x[:, p], want[p]) for p in range(2)]
    expected = [(i, [found[0][0][i], found[1][0][i]], found[0][1][i] + found[1][1][i]) for i in range(300)]
    assert sorted((r.vec_id, r.codes, r.error) for r in codes.collect()) == expected
    none, no_books = vector_codes.compress(df.limit(0))
    assert none.collect() == [] and no_books is None


def runs_by_all_periods(words, least, times):
    out = {}
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i > start and i + q - start >= max(least, times * q):
                out.setdefault((start, i + q - start), q)
            i += i == start
    return sorted((start, q, n) for (start, n), q in out.items())


@pytest.mark.parametrize("least,times", [(24, 3), (4, 2), (6, 3)])
def test_runs_match_all_periods(least, times):
    rng = random.Random(least)
    texts = []
    for i in range(150):
        t = rng.choices("abcdefghijkl"[: rng.choice((2, 4, 12))], k=rng.randint(0, 90))
        for _ in range(rng.randint(0, 3)):
            part, at = rng.choices("abcdef", k=rng.randint(1, 20)), rng.randint(0, len(t))
            t[at:at] = (part * 12)[: rng.randint(1, 12 * len(part))]
        texts += [t] * rng.choice((1, 1, 2))
    found = 0
    for words in WordReader().read(pa.array([" ".join(t) for t in texts])):
        runs = repetition.runs_of(words, least, times)
        for i, t in enumerate(texts):
            want = runs_by_all_periods(t, least, times)
            assert [(r[1], r[3], r[2]) for r in runs[runs[:, 0] == i].tolist()] == want
            found += len(want)
    assert found > 100


def test_repeated_stretches_are_cut_to_one_period(spark):
    long = " ".join(f"w{i % 7919}" for i in range(60_000))
    rows = [(1, "start " + "a b c " * 10 + "end"), (2, None), (3, ""), (None, "x\t" * 30), (4, long), (4, "a  b")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash"))
    got = {(r.doc_id, len(r.collapsed)): (r.collapsed, [tuple(x) for x in r.runs]) for r in repetition.find_runs(df).collect()}
    short = "start a b c end"
    assert got.pop((1, len(short))) == (short, [(1, 30, 3)])
    assert got.pop((None, 1)) == ("x", [(0, 30, 1)])
    once = " ".join(f"w{i}" for i in range(7919))
    assert got.pop((4, len(once))) == (once, [(0, 60_000, 7919)])
    assert got == {(2, 0): ("", []), (3, 0): ("", []), (4, 3): ("a b", [])}
    report = {(r.doc_id, r.n_runs): r for r in queries.repetition_report(df).collect()}
    assert tuple(report[1, 1])[2:6] == (1, 30, 3, 10_000)
    assert tuple(report[2, 0])[2:6] == (None,) * 4
    assert repetition.find_runs(df.limit(0)).collect() == []


def test_mixed_documents_are_those_that_the_mix_takes(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), rng.choice(["a", "b", "c", None]), i % 3) for i in range(400)]
    df = spark.createDataFrame([*rows, rows[5], (None, "x y", "a", 1)], "doc_id long, text string, source string, mix_copy int").repartition(4)
    want = {}
    for r in mixing.mix_sources(df).where("copies > 0").collect():
        want.setdefault(r.doc_id, []).append(r.copies)
    mixed = mixing.mixed_documents(df)
    assert mixed.columns == [*df.columns, "mix_copy_"]
    got = {}
    for r in mixed.groupBy("doc_id", "text", "source", "mix_copy").agg(F.max("mix_copy_").alias("n"), F.count(F.lit(1)).alias("rows")).collect():
        got[r.doc_id] = r.n
        assert r.rows == r.n * (2 if r.doc_id == 5 else 1)
    assert got == {i: max(n) for i, n in want.items()}


def test_first_of_each_group_judges_rows_by_their_own_text(spark):
    texts = [" ".join(f"{w}{i}" for i in range(40)) for w in "abc"]
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (3, texts[2]), (3, texts[2]), (None, texts[0]), (4, texts[1])]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, texts[0]), (1, texts[0]), (2, texts[1]), (3, texts[2])]


def test_toxic_words_that_begin_like_clean_ones_are_told_apart(spark):
    # Made-up words; each toxic one shares its first nine letters with a clean one.
    clean = ["verkommenheit", "desgraciadamente", "malheureusement", "understandable"]
    bad = ["verkommenster", "desgraciados", "malheureuxxx", "understandoid"]
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices("one two three four five".split(), k=20) + [(bad if i % 4 == 0 else clean)[i // 4 % 4]])) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 400) if i % 3], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()}
    assert all((got[i] > 0.7) == (i % 4 == 0) for i in range(400))


def test_selection_keeps_columns_named_like_its_grades(spark):
    rows = [(i, "good words here" if i % 2 else "bad junk 1 2 3", "mine", str(i)) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, p_good string, expected_grade string")
    kept = quality.select_good(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("grade")))
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect())) == sorted(r for r in rows if r[0] % 2)


def test_the_pipeline_takes_a_secret_key(spark):
    docs = spark.createDataFrame([(1, "Write to jane.doe@example.org or call +1 415 555 0134.", "en", "s", 54)], "doc_id long, text string, lang string, source string, n_chars long")
    plain = corpus_pipeline.hide_personal_data(spark, docs, "").first().text
    spark.conf.set("candela.pseudonym.key", "a key made up for the test")
    try:
        assert plain != docs.first().text != corpus_pipeline.hide_personal_data(spark, docs, "").first().text != plain
    finally:
        spark.conf.unset("candela.pseudonym.key")
