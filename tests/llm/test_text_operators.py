"""Operators on documents against brute-force versions, on small odd tables.

Texts, labels and credentials are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlens.llm import bpe, language, line_dedup, minhash, mixing, secrets, token_files, toxicity
from loanlens.llm.tables import held_out

SCHEMA = "doc_id long, text string, lang string, source string, score string, _row int"
PLAIN = "the lender reviews every application before the board approves new loans for small firms".split()


def made_texts() -> list[str | None]:
    rng = random.Random(3)
    line = lambda n: " ".join(rng.choices([f"w{i}" for i in range(60)], k=n))
    base = [line(30) + "\n" + line(25) for _ in range(12)]
    near = [t.replace(" w1 ", " other ", 1) for t in base[:6]]
    return [*base, *near, base[0], base[0].upper(), None, "", " ", "one", "one two", "é ß\n日本 語", line(4000), base[3]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "a" if i % 3 else None, "x", i) for i, t in enumerate(made_texts())]
    return spark.createDataFrame([*rows, (None, "no id at all here", None, None, None, None)], SCHEMA).repartition(3)


def texts_of(docs) -> dict:
    return {r["doc_id"]: r["text"] for r in docs.collect() if r["doc_id"] is not None}


def test_near_duplicates_equal_all_pairs(docs):
    sets = {}
    for i, text in texts_of(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 10 * len(a & b) >= 8 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in minhash.near_duplicates(docs, words=4).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_repeated_lines_equal_all_pairs(docs):
    seen, equal, want = [], set(), {}
    for i, text in sorted(texts_of(docs).items()):
        kept, removed = [], 0
        for line in (text or "").split("\n"):
            words = set(line.lower().split(" ")) if line.count(" ") >= 4 else set()
            if line.strip() and (line.lower() in equal or words and any(
                    len(words & w) >= 0.8 * len(words | w) - 1e-9 for w in seen)):
                removed += 1
            else:
                kept.append(line)
            equal.add(line.lower())
            seen.append(words)
        if "".join(kept).strip() or not removed:
            want[i] = None if text is None else "\n".join(kept)
    result = line_dedup.remove_repeated_lines(docs)
    assert result.columns == docs.columns
    assert texts_of(result) == want


def test_new_short_lines_keep_a_document(spark):
    header = "This text is free for everyone to use"
    texts = [f"{header}\nred rose", f"{header}\nblue sky\n\nred rose", f"{header}\n \u3000\nRed rose", f"{header}\n\t"]
    result = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {i: text.split("\n")[0] for i, text in texts_of(result).items()} == {0: header, 1: "blue sky"}


def test_repeated_ids_lose_only_their_own_repeats(spark):
    texts = [(1, "one two three four five six\nfirst"), (2, "wholly new line that nobody else has\nother"), (2, "one two three four five six\nlast")]
    result = line_dedup.remove_repeated_lines(spark.createDataFrame([*texts, texts[1]], "doc_id long, text string"))
    assert sorted(tuple(r) for r in result.collect()) == sorted([*texts[:2], texts[1], (2, "last")])


def test_equal_lines_go_whatever_their_length(spark):
    texts = ["All rights reserved.\n\n春眠不覚暁処処聞啼鳥\n      \none two three", "春眠不覚暁処処聞啼鳥\n\n      \nall rights reserved.\none two four"]
    result = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert texts_of(result) == {0: texts[0], 1: "\n      \none two four"}


def test_lines_of_a_large_similar_group_equal_all_pairs(spark):
    """Variants of one line, some of them similar only to other variants."""
    import random
    draw = random.Random(5)
    base, rows = [f"w{i}" for i in range(30)], []
    for i in range(150):
        words = list(base)
        for at in draw.sample(range(30), draw.randint(0, 6)):
            words[at] = f"x{draw.randint(0, 40)}"
        rows.append((i, " ".join(words)))
    sets = [set(text.split()) for _, text in rows]
    want = {i for i, w in enumerate(sets) if any(len(w & v) >= 0.8 * len(w | v) - 1e-9 for v in sets[:i])}
    left = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert set(range(150)) - set(texts_of(left)) == want
    assert 0 < len(want) < 149


def test_secrets_and_linked_parts(spark):
    rows = ['é password = "hunter22" token: short', "key AKIA" + "A1" * 8, None, "", "f" * 24 + " " + "e" * 23,
            "client_id=desk42 then Zx9" + "aB3" * 7, "client_id=desk42 alone", "é " * 400 + "api-key api_key:abcdef7"]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in found.collect()}
    assert got[0] == [("assign", 2, 22)]
    assert got[1] == [("access", 4, 24)]
    assert got[2] == got[3] == got[6] == []
    assert got[4] == [("hex", 0, 24)]
    assert got[5] == [("account", 0, 16), ("random", 22, 46)]
    assert got[7] == [("assign", 808, 823)]


def test_running_totals_of_long_arrays(spark):
    from pyspark.sql import functions as F
    values = list(range(1000))
    row = spark.createDataFrame([(values,), ([],)], "v array<int>").select(secrets.running_totals(F.col("v")).alias("s")).collect()
    assert row[0]["s"] == np.cumsum(values).tolist()
    assert row[1]["s"] == []


def test_byte_pair_encoding_equals_the_merge_loop(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = Tokenizer.from_file(path)
    codec = bpe.BytePairCodec.from_json(open(path, encoding="utf-8").read())
    rng = random.Random(5)
    parts = ["aaaa", " the", "tion", "  ", "\n\n", "'ll", "日本", "ß", "123", "----", "<|endoftext|>", "😀", " \n ", "x"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(2000)] + ["a" * n for n in range(70)]
    for text, want in zip(texts, reference.encode_batch(texts, add_special_tokens=False)):
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == want.ids
        assert codec.decode(ids) == text
    from pyspark.sql import functions as F
    rows = bpe.encode_and_decode(docs, path, {"doc_id": F.col("doc_id")}).collect()
    assert {r["doc_id"]: r["decoded"] for r in rows if r["doc_id"] is not None} == {i: t or "" for i, t in texts_of(docs).items()}


def test_token_files_give_back_every_document(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start, want = Tokenizer.from_file(path), 0, {}
    for i, text in sorted(texts_of(docs).items()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        want[i] = (start, ids)
        start += len(ids)
    files = token_files.write_token_files(docs, path, end_id=2)
    got = token_files.read_documents(files, docs.select("doc_id")).collect()
    assert {r["key"]: (r["start"], r["ids"]) for r in got} == want
    unknown = docs.sparkSession.createDataFrame([(10 ** 9,), (3,), (3,)], "key long")
    assert [r["key"] for r in token_files.read_documents(files, unknown).collect()] == [3]


def test_words_are_encoded_as_in_whole_texts():
    """Marks, capitals, odd characters, and special tokens in any spelling."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, draw = Tokenizer.from_file(path), random.Random(6)
    pieces = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|StartOfText|>", "It's", "OK.", "a.b", "12,", "É", "e\u0301", "日本", "\n", "\t\u00a0", "'LL", "?", "!!", "İ", "ß", "x"]
    texts = ["".join(draw.choice(pieces) + draw.choice(["", " ", " ", "  "]) for _ in range(draw.randrange(30))) for _ in range(400)]
    with open(path, encoding="utf-8") as f:
        got = token_files.encode_words([*texts, None], f.read(), end_id=2)
    assert [g.tolist() for g in got] == [[*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in [*texts, ""]]


def test_marks_are_parted_from_letters_as_in_whole_texts():
    """Characters in any order, joined without white space more often than not."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, draw = Tokenizer.from_file(path), random.Random(7)
    latin, wide = [chr(c) for c in range(1, 256)] + list("'.,' sté") * 9, ["\u0301", "Σ", "İ", "’", "日", "ŉ", "٣"]
    texts = ["".join(draw.choices(latin + wide * (i % 2), k=draw.randrange(40))) for i in range(1000)]
    with open(path, encoding="utf-8") as f:
        got = token_files.encode_words(texts, f.read(), end_id=2)
    assert [g.tolist() for g in got] == [[*tokenizer.encode(t, add_special_tokens=False).ids, 2] for t in texts]


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(-2 ** 62, 2 ** 62, 5000))
    slots = token_files.find_slots(token_files.build_slots(keys), keys)
    assert sorted(slots) == list(range(len(keys)))


def test_languages_on_held_out_texts(spark):
    from pyspark.sql import functions as F
    rng, words = random.Random(1), {"en": PLAIN, "de": "der die das kredit wird vom ausschuss geprüft und genehmigt für kleine betriebe".split()}
    rows = [(i, " ".join(rng.choices(words[l], k=20)), l) for i in range(80) for l in [rng.choice(["en", "de"])]]
    rows += [(900, None, "en"), (901, "12 !", "de"), (902, PLAIN[2] * 3, None), (None, "x", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    got = {r["doc_id"]: r for r in language.predict_languages(docs, model, {"doc_id": F.col("doc_id")}).collect()}
    assert all(got[i]["lang_pred"] == l for i, _, l in rows[:80])
    assert (got[900]["lang_pred"], got[901]["lang_pred"], got[900]["score"]) == ("und", "und", 0.0)


def test_toxicity_sees_through_spelling(spark):
    from pyspark.sql import functions as F
    rng = random.Random(2)
    rows = [(i, " ".join(rng.sample(PLAIN, 10) + ["idiot"] * (i % 5 == 0))) for i in range(400)]
    hidden = {1000: "you 1d10t", 1001: "such an i d i o t", 1002: "idiooooot", 1003: PLAIN[1], 1004: None, 1005: ""}
    docs = spark.createDataFrame([*rows, *hidden.items()], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels, ~held_out(F.col("doc_id")))
    got = {r["doc_id"]: r["toxicity"] for r in toxicity.toxicity_scores(docs, model, {"doc_id": F.col("doc_id")}).collect()}
    assert all((got[i] >= 0.3) == (i % 5 == 0) for i in range(400))
    assert [got[i] >= 0.3 for i in hidden] == [True, True, True, False, False, False]
    assert toxicity.reject_toxic(docs, model).count() == 323


def test_mixing_meets_target_shares(spark):
    rows = [(i, "text " * 5, "big" if i % 10 else None, 1) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _copy int")
    mixed = mixing.mix_sources(docs, mixing.source_rates(docs, {"big": 1, None: 1}))
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == docs.columns
    assert all(abs(n - 10_000) < 500 for n in counts.values())
    assert mixed.exceptAll(mixing.mix_sources(docs.repartition(5), mixing.source_rates(docs, {"big": 1, None: 1}))).isEmpty()


def test_empty_tables(spark):
    from pyspark.sql import functions as F
    docs = spark.createDataFrame([], SCHEMA)
    folder = os.environ["TOKENIZER_DIR"]
    model = language.fit_languages(docs)
    files = token_files.write_token_files(docs, os.path.join(folder, "word_bpe_49k.json"), end_id=2)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (minhash.near_duplicates(docs), line_dedup.remove_repeated_lines(docs), secrets.find_secrets(docs),
                   mixing.mix_sources(docs, mixing.source_rates(docs)), token_files.read_documents(files, docs.select("doc_id")),
                   language.predict_languages(docs, model, {"doc_id": F.col("doc_id")}),
                   toxicity.reject_toxic(docs, toxicity.fit_toxicity(docs, labels, F.lit(True)))):
        assert result.count() == 0


def test_line_sketches_flip_one_bit_per_word(spark):
    hashes = [[], [0], [0, 0], [5, 69, 133, -1, -64, -65, 2**63 - 1, -2**63], list(range(-300, 300, 7))]
    rows = spark.createDataFrame([(i, h) for i, h in enumerate(hashes)], "i int, h array<long>")
    for i, parity, half in rows.select("i", line_dedup._parity(F.col("h")), line_dedup._parity(F.col("h"), only_half=True)).collect():
        expected = [0, 0]
        for h in hashes[i]:
            expected[0] ^= 1 << h % 64
            expected[1] ^= (h >> 6 & 1) << h % 64
        assert [parity % 2**64, half % 2**64] == expected


def test_long_lines_are_told_by_their_spaces(spark):
    lines = ["a b c d", "a b c d ", "é b c d e", "    x", " x", "a  b  c", "abcde", "a b c d e f g"]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc long, text string")
    for least in (1, 2, 5):
        got = {r["content"]: r["long"] for r in line_dedup._lines(docs, least).collect()}
        assert got == {line: line.count(" ") >= least - 1 for line in lines}
