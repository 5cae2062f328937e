"""Vocabulary distances, linked documents and hard negatives against brute force.

Texts, languages and labels are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from loanlens.llm import divergence, hard_negatives, ngram_join
from loanlens.llm.batches import by_text_size

DOCS = "doc_id long, text string, lang string, source string, rank int, term string"


def plain_divergence(rows, least_docs: int, top: int) -> set[tuple]:
    terms = lambda text: re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    rows = [(lang or "", source or "", terms(text or "")) for _, text, lang, source, *_ in rows]
    out = set()
    for lang in {r[0] for r in rows}:
        docs = Counter(t for r in rows if r[0] == lang for t in set(r[2]))
        kept = {t for t, n in docs.items() if n >= least_docs}
        count = {s: Counter(t for r in rows if r[:2] == (lang, s) for t in r[2] if t in kept) for s in {r[1] for r in rows if r[0] == lang}}
        whole = sum(count.values(), Counter())
        share = lambda n, t: 1 + 10 ** 9 * (n[t] + 2) // (sum(n.values()) + 2 * len(kept))
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for s, n in count.items():
            found = [(-sum(apart(share(n, t), share(m, t)) for t in kept), o.encode(), o) for o, m in count.items() if o != s]
            out |= {(lang, s, "pair", o, -v, rank) for rank, (v, _, o) in enumerate(sorted(found), 1)}
            found = [(-apart(share(n, t), share(whole, t)), t.encode(), t) for t in n if share(n, t) > share(whole, t)]
            out |= {(lang, s, "term", t, -v, rank) for rank, (v, _, t) in enumerate(sorted(found)[:top], 1)}
    return out


def made_documents() -> list[tuple]:
    draw = random.Random(8)
    common = [f"{a}{b}" for a in ("Lo", "ra", "é", "日", "x") for b in "abcdefghijklmnopqrst"]
    rows = []
    for i in range(400):
        source = f"s{draw.randrange(19)}"  # more sources than are compared at once
        own = common[hash(source[1:]) % 7:][:60] if i % 3 else common
        rows.append((i, " ".join(draw.choices(own, k=draw.randrange(0, 60))) + draw.choice([".", " 12-ab", ""]), "en", source, 1, "x"))
    rows += [(1000 + i, "only here", "fr", s, 1, "x") for i, s in enumerate(["a", None, "b"])]
    return [*rows, (2000, None, None, None, None, None), (2001, "", "xx", "alone", 1, "x"), *rows[:5]]


def test_source_divergence_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(divergence, "PART_TERMS", 30)
    rows = made_documents()
    got = [tuple(r) for r in divergence.source_divergence(spark.createDataFrame(rows, DOCS).repartition(5), least_docs=10, top_terms=4).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_divergence(rows, 10, 4)
    assert {r[4] for r in got if r[0] == "fr"} == {0}  # pairs without a vocabulary


def test_long_texts_are_cut_between_terms(monkeypatch):
    text = b"one Two  three\xc3\xa9four five-six seveneightnineten eleven"
    want = [t for part in divergence._terms(text) for t in part]
    for size in range(1, 20):
        monkeypatch.setattr(divergence, "WINDOW", size)
        assert [t for part in divergence._terms(text) for t in part] == want == re.findall(rb"[a-z\x80-\xff]+", text.lower())


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert divergence.source_divergence(empty).count() == 0
    assert ngram_join.linked_documents(empty).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(vectors, F.lit(True)).count() == 0


def plain_groups(texts: dict, words: int, percent: int) -> dict:
    sets = {}
    for i, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    group = {i: i for i in sets}
    root = lambda i: i if group[i] == i else root(group[i])
    for i, a in sets.items():
        for j, b in sets.items():
            if i > j and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_linked_documents_equal_all_pairs(spark):
    """Copies, chains of small changes, a shared passage, and short and odd texts."""
    draw = random.Random(2)
    line = lambda n: [f"w{draw.randrange(500)}" for _ in range(n)]
    passage, texts = line(40), []
    for size in (5, 12, 30, 60, 120, 900):
        words = line(size)
        for _ in range(25):  # each one a small change of the one before
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(max(1, size // 60)):
                words[draw.randrange(size)] = f"x{draw.randrange(9)}"
    texts += [" ".join(line(30) + passage) for _ in range(30)]
    texts += [texts[3], texts[3].upper(), None, "", " \t", "one", "ONE", "one two", "é ß 日本 語 ok", "é ß 日本 語 ok "]
    draw.shuffle(texts)
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, *rows[:40], (None, "one", 1)], "doc_id long, text string, id int").repartition(6)
    got = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in ngram_join.linked_documents(docs, words=4, percent=85).collect()}
    want = plain_groups(dict(enumerate(texts)), 4, 85)
    assert got == {(i, *w) for i, w in want.items()}
    assert 20 < len({c for _, c in want.values()}) < len(texts) - 60


def test_sketches_rule_out_pairs_of_variants(spark):
    """Variants that each lack other n-grams of one set: their sketches tell most pairs
    apart, and never two similar sets."""
    draw = np.random.default_rng(5)
    base = draw.integers(0, 1 << 63, 400, dtype=np.uint64)
    sets = [np.sort(draw.choice(base, int(size), replace=False)) for size in draw.integers(330, 400, 60)]
    rows = [(i, len(s), ngram_join._sketch(s).tolist()) for i, s in enumerate(sets)]
    parts = [F.get("sketch", F.lit(i)) for i in range(ngram_join.SKETCH)]
    made = spark.createDataFrame(rows, "id long, n long, sketch array<long>").select("id", *ngram_join._traits(parts, F.lit(0), 85))
    pairs = made.alias("one").join(made.alias("two"), F.col("one.id") < F.col("two.id")).where(ngram_join._possible("one", "two", 85))
    got = {tuple(r) for r in pairs.select("one.id", "two.id").collect()}
    shared = {(i, j): len(np.intersect1d(sets[i], sets[j])) for i in range(60) for j in range(i + 1, 60)}
    similar = {(i, j) for (i, j), n in shared.items() if 100 * n >= 85 * (len(sets[i]) + len(sets[j]) - n)}
    assert similar <= got
    assert len(got - similar) < (len(shared) - len(similar)) / 4

    grams = spark.createDataFrame([(int(g),) for g in base.view(np.int64)], "gram long")
    assert grams.agg(ngram_join._summed_sketch(F.col("gram"))).first()[0] == ngram_join._sketch(base).tolist()


def test_hard_negatives_equal_brute_force(spark):
    x = np.random.default_rng(1).integers(-2, 3, size=(300, 5)).astype("float32")  # few values: many ties
    x[:, 0] += 1
    labels = [int(i) % 3 if i % 11 else None for i in range(300)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(x, labels))]
    odd = [(900, None, 1), (901, [1.0, None, 1.0, 1.0, 1.0], 1), (902, [float("nan")] * 5, 1), (None, [1.0] * 5, 1),
           *((910 + i, [float(i), 1.0], i % 2) for i in range(6))]
    df = spark.createDataFrame([*rows, *odd, *rows[:9]], "vec_id long, embedding array<float>, label int").repartition(3)
    vectors = {i: (np.floor(256 * np.array(v, float)), label) for i, v, label in [*rows, *odd[4:]] if label is not None}
    want = set()
    for a, (va, la) in vectors.items():
        if a % 10:
            continue
        others = sorted((-int(va @ v), i, label) for i, (v, label) in vectors.items() if i != a and len(v) == len(va))
        for s, p, _ in [o for o in others if o[2] == la][:4]:
            hard = [(n, i) for n, i, label in others if label != la and 80 * -s <= 100 * -n <= 100 * -s][:3]
            want |= {(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(hard, 1)}
    got = [tuple(r) for r in hard_negatives.hard_negatives(df, F.col("vec_id") % 10 == 0, positives=4, negatives=3, block_rows=64).collect()]
    assert len(got) == len(set(got))
    assert set(got) == want and len({a for a, *_ in want}) > 20


def test_batches_are_cut_by_text_size():
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 5, None, "b" * 30, "", "c" * 4, "d" * 4]})
    assert [b["text"].to_pylist() for b in by_text_size([batch, batch.slice(0, 0)], most=10)] == [
        ["a" * 5, None], ["b" * 30], ["", "c" * 4, "d" * 4]]
