"""Document operators against brute-force versions, on small rows made up here."""

import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from candela.llm import components, decontaminate, licenses, mixing, pii, quality, simhash, substrings, toxicity

SPACE = " \t\n\v\f\r"


def texts(n=120, seed=3, words=60):
    """Made-up texts: random words, some copied in part or whole."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(300)]
    out = []
    for i in range(n):
        t = rng.choices(vocabulary, k=rng.randint(0, words))
        if i > 5 and rng.random() < 0.5:
            old = out[rng.randrange(len(out))].split()
            t = t[: rng.randint(0, 10)] + old[rng.randint(0, 5) :] + t[:3]
        out.append(" ".join(t))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 4}" if i % 9 else None, i) for i, t in enumerate(texts())]
    rows += [(1000, None, "s1", 0), (1001, "", "s2", 0), (1002, " \t\n ", None, 0), (1003, rows[7][1], "s0", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_removed_passages_match_brute_force(docs):
    rows = sorted((r.doc_id, r.text or "") for r in docs.collect())
    for window in (3, 20):
        seen, want = set(), {}
        for i, t in rows:
            words = t.encode().split()
            gone = [False] * len(words)
            for k in range(len(words) - window + 1):
                phrase = tuple(words[k : k + window])
                if phrase in seen:
                    gone[k : k + window] = [True] * window
                seen.add(phrase)
            kept = [w for w, g in zip(words, gone) if not g]
            want[i] = (len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest())
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in substrings.remove_repeats(docs, window).collect()}
        assert got == want
        assert sum(v[1] for v in want.values()) > 0


def test_anchors_shared_by_many_documents_meet_across_shards(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SHARE", 3)
    phrase = " ".join(f"w{i}" for i in range(12))
    df = spark.createDataFrame([(i, f"a{i} b{i} {phrase} c{i}") for i in range(40)], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in substrings.remove_repeats(df, 8).collect()}
    assert got == {i: 12 if i else 0 for i in range(40)}


def test_repeated_rows_and_null_ids_keep_their_words(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (1, text), (None, text), (2, text)]
    got = sorted((r.doc_id or 0, r.n_removed) for r in substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, 30)]


def test_near_duplicates_match_all_pairs(docs):
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicates(docs, 4, 4).collect()}
    prints = {r.doc_id: simhash.fingerprint(r.text, 4) for r in docs.collect()}
    assert {i: f for i, (f, _) in got.items()} == prints
    part = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 4 and part[i] != part[j]:
                    part[i] = part[j] = min(part[i], part[j])
                    changed = True
    assert {i: c for i, (_, c) in got.items()} == part
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(part.values())


def test_all_patterns_within_the_distance_meet_at_an_anchor():
    np = pytest.importorskip("numpy")
    rng = np.random.default_rng(2)
    x = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    y = x.copy()
    for i in range(len(x)):
        for bit in rng.choice(64, 4, replace=False):
            y[i] ^= np.uint64(1) << np.uint64(bit)
    (pa, ka), (pb, kb) = simhash.anchor_keys(x.view(np.int64), 4), simhash.anchor_keys(y.view(np.int64), 4)
    for i in range(len(x)):
        assert set(ka[pa == i]) & set(kb[pb == i])


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)}


def test_benchmark_items_are_found_with_edits(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("klmnoprst", k=5)) for _ in range(500)]
    items = [(i, " ".join(rng.choices(words, k=30))) for i in range(20)] + [(90, None), (91, "too short")]
    rows = []
    for i, t in items[:20]:
        w = t.split()
        if i % 2:
            w[10:12] = ["Changed", "words", "here"]
        rows.append((i, " ".join(rng.choices(words, k=40)) + " " + " ".join(w).upper() + "! " + " ".join(rng.choices(words, k=9))))
    rows += [(50 + i, " ".join(rng.choices(words, k=80))) for i in range(20)] + [(98, None), (99, "")]
    d, b = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.edits, r.first_word) for r in decontaminate.find_benchmark_items(d, b).collect()}
    assert got == {(i, i): (3 if i % 2 else 0, 40) for i in range(20)}
    kept = decontaminate.without_benchmark_items(d, b)
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows[20:]}
    assert decontaminate.find_benchmark_items(d, b.limit(0)).count() == 0


def test_long_benchmark_items_are_found_with_edits(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("klmnoprst", k=5)) for _ in range(3000)]
    items = [(i, rng.choices(words, k=n)) for i, n in enumerate([100] * 20 + [300] * 10 + [1000] * 10)]
    rows = []
    for i, w in items:
        copy = [x if rng.random() > 0.15 else rng.choice(["", "new", "new " + x]) for x in w]
        rows.append((i, " ".join(rng.choices(words, k=30) + copy + rng.choices(words, k=30))))
    d = spark.createDataFrame(rows, "doc_id long, text string")
    b = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_items(d, b).collect()]
    assert all(i == j for i, j in found) and len(found) >= 39


def test_short_and_unspaced_benchmark_items_are_found(spark):
    items = [(1, "What is the capital of France?"), (2, "法国的首都是哪里？"), (3, "Photosynthesis"), (4, "?!"), (5, "水的化学式是什么它在多少度时会结冰")]
    rows = [
        (1, "He asked: what is the CAPITAL of France"), (2, "请问法国的首都是哪里。谢谢"), (3, "On photosynthesis, in short"),
        (4, "What is the capital"), (5, "of France? 法国的首都"), (6, "问：水的化学式是什么它在几多度时会结冰？"), (7, None),
    ]
    d, b = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits, r.first_word, r.n_words) for r in decontaminate.find_benchmark_items(d, b).collect()}
    assert got == {(1, 1, 0, 2, 6), (2, 2, 0, 2, 8), (3, 3, 0, 1, 1), (6, 5, 2, 1, 17)}
    assert {r.doc_id for r in decontaminate.without_benchmark_items(d, b).collect()} == {4, 5, 7}


def test_mix_follows_weights_and_limits(spark, docs):
    rows = mixing.mix_sources(docs).collect()
    size = {r.doc_id: len((r.text or "").encode().split()) for r in docs.collect()}
    assert {r.doc_id: r["size"] for r in rows} == size
    source = {r.doc_id: r.source for r in docs.collect()}
    names = [*sorted({s for s in source.values() if s}), None]
    total = {n: sum(size[i] for i in size if source[i] == n) for n in names}
    left, share, target = sum(total.values()), {n: (5, 2, 1)[i % 3] for i, n in enumerate(names)}, {}
    while True:  # share out, cap, and share the rest again
        level = left / sum(share.values())
        over = [n for n in share if level * share[n] > 3 * total[n]]
        if not over:
            break
        for n in over:
            target[n] = 3 * total[n]
            left -= target[n]
            del share[n]
    target |= {n: level * w for n, w in share.items()}
    for r in rows:
        assert r.target == pytest.approx(target[source[r.doc_id]]) and r.source_size == total[source[r.doc_id]]
        assert r.taken == r["size"] * r.copies and 0 <= r.copies <= 3
    for n in names:
        taken = sum(r.taken for r in rows if source[r.doc_id] == n)
        assert abs(taken - target[n]) <= 2 * max(size.values())
    assert sorted(rows) == sorted(mixing.mix_sources(docs).collect())
    mixed = mixing.mixed_documents(docs)
    assert mixed.count() == sum(r.copies for r in rows) and mixed.columns == [*docs.columns, "mix_copy"]


def test_licences_match_in_other_spelling_and_layout(spark):
    mit = licenses.KNOWN[0][1]
    rows = [
        (1, "Some text.\nreleased under   the MIT licence!\nmore"),
        (2, "Copyright (c) 2020 A. Nobody\n" + mit.upper().replace(". ", ".\n")),
        (3, "the MIT license is short"), (4, None), (5, ""),
    ]
    got = {(r.doc_id, r.scope, r.line, r.license) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(1, "line", 2, "MIT"), (2, "text", None, "MIT")}


def test_whole_licences_are_found(spark):
    names = {
        "Apache-2.0": "Apache-2.0", "BSD": "BSD-3-Clause", "CC0-1.0": "CC0-1.0", "GFDL-1.3": "GFDL-1.3", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0",
        "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0",
    }
    folder = Path("/usr/share/common-licenses")
    if not folder.is_dir():
        pytest.skip("no licence texts on this machine")
    rows = [(f, (folder / f).read_text(encoding="utf-8")) for f in names]
    rows.append(("filled in", rows[0][1].replace("[yyyy] [name of copyright owner]", "2020 A. Nobody")))
    rows.append(("two clauses", "Copyright (c) 2020, A. Nobody\n\n" + next(t for n, t in licenses.KNOWN if n == "BSD-2-Clause" and len(t) > 500)))
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).where("scope = 'text'")
    assert {r.doc_id: r.license for r in found.collect()} == names | {"filled in": "Apache-2.0", "two clauses": "BSD-2-Clause"}


def test_pseudonyms_keep_format_and_links():
    key = b"made-up key"
    # All numbers, names and credentials here are made up for the test.
    text = (
        'Card 4111 1111 1111 1111, again 4111111111111111, order 4111111111111112, call +1 (212) 555-0188, host 10.20.30.40, '
        'on 2001-02-28 mail ann.b@example.org, token = "0123456789abcdef0123456789abcdef"; version 1.2.3, 300.1.1.1.'
    )
    new, kinds = pii.pseudonymise(text, key)
    assert sorted(kinds) == ["address", "card", "card", "credential", "date", "email", "phone"]
    for old in ("4111 1111 1111 1111", "4111111111111111", "212) 555-0188", "10.20.30.40", "2001-02-28", "ann.b@", "0123456789abcdef0"):
        assert old not in new
    for same in ("4111111111111112", "version 1.2.3", "300.1.1.1", "@example.org", 'token = "'):
        assert same in new
    spaced, plain = new.split("Card ")[1][:19], new.split("again ")[1][:16]
    assert spaced.replace(" ", "") == plain and pii.check_digit(plain[:-1]) == plain[-1]
    assert pii.pseudonymise(None, key) == (None, []) and pii.pseudonymise("", key) == ("", [])


def test_permutation_is_one_to_one_without_fixed_points():
    for size in (2, 3, 10, 97, 1000):
        image = [pii.permute(x, size, b"k", "t") for x in range(size)]
        assert sorted(image) == list(range(size)) and all(x != y for x, y in enumerate(image))


def test_pseudonyms_leave_other_columns(docs, empty):
    new = pii.replace_personal_data(docs, "k")
    assert sorted(map(str, new.collect())) == sorted(map(str, docs.collect())) and new.columns == docs.columns
    assert pii.replace_personal_data(empty, "k").count() == 0


def test_toxicity_learns_stems_and_spares_exceptions(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("klmnoprst", k=6)) for _ in range(400)]
    rows, labels = [], []
    for i in range(400):
        t = rng.choices(words, k=40)
        if i % 5 == 0:
            t[7], t[20] = "zurgle" + rng.choice(["n", "st", "", "!!!"]), "Trash"
        rows.append((i, " ".join(t)))
        labels.append((i, int(i % 5 == 0)))
    rows += [(900, None), (901, ""), (902, "ZURGL3 zurgle zurgle tr@sh"), (903, "the trash can by the trash bin"), (904, "zurgle " + "word " * 5)]
    d, l = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*labels, (5, None)], "doc_id long, toxic int")
    model = toxicity.fit(d, l)
    score = {r.doc_id: (r.score, r.hits) for r in toxicity.score(d, model).collect()}
    assert all((score[i][0] > 0.7) == bool(y) for i, y in labels)
    assert score[902][0] > 0.7 and score[900] == score[901] and score[900][0] < 0.5 and score[903][1] == 0
    assert toxicity.score(d, toxicity.fit(d, l.limit(0))).where("score is null").count() == 0


def test_ordinal_grades_on_held_out_documents(spark):
    rng = random.Random(4)
    words = ["".join(rng.choices("klmnoprst", k=6)) for _ in range(400)]
    # Grade 0 shouts, grade 1 shouts a little, grade 2 does not.
    rows = [(i, " ".join(w.upper() + "!!" if rng.random() < (0.9, 0.4, 0)[i % 3] else w for w in rng.choices(words, k=50)), i % 3) for i in range(450)]
    d = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.fit(d, d.where("doc_id < 300").select("doc_id", "grade"))
    assert list(model.thresholds) == sorted(model.thresholds) and len(model.thresholds) == 2
    got = quality.grade(d, model, good=2).where("doc_id >= 300").collect()
    assert sum(round(r.expected_grade) == r.grade for r in got) >= 0.9 * len(got)
    assert sum((r.p_good > 0.5) == (r.grade == 2) for r in got) >= 0.9 * len(got)


def test_quality_keeps_rows_when_nothing_is_rated(docs, empty, spark):
    ratings = spark.createDataFrame([(1, None)], "doc_id long, grade int")
    assert quality.select_good(docs, ratings).count() == docs.count()
    assert quality.select_good(empty, ratings).columns == docs.columns


def test_empty_tables_give_empty_results(empty, spark):
    assert substrings.remove_repeats(empty).count() == 0
    assert simhash.near_duplicates(empty).count() == 0
    assert mixing.mix_sources(empty).count() == 0
    assert licenses.scan_licenses(empty).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(empty, toxicity.fit(empty, labels)).count() == 0
    assert mixing.mix_sources(spark.createDataFrame([(1, None, None)], "doc_id long, text string, source string")).select(F.sum("taken")).first()[0] == 0
