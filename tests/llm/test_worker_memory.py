"""What a Python worker holds stays bounded, however many texts and stages it serves."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np

from loanlens.llm import bpe, memo, shingles, token_files, toxicity


def specification(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def test_a_worker_keeps_the_tables_of_one_stage():
    text = specification("byte_bpe_50k.json")
    codec = bpe._codec(text)
    assert bpe._codec(text) is codec
    memo.kept("another stage", dict)
    assert codec not in memo._kept.values()


def test_remembered_features_fit_their_bound():
    characters = toxicity.CharacterModel(np.zeros(64), np.zeros(64))
    letters = "abcdefghijklmnopqrstuvwxyz"
    # made-up tokens of several words each
    tokens = ["-".join(letters[(i >> s) % 26] * 2 + letters[(i + s) % 26:][:4] for s in range(6)) + letters[i % 26] for i in range(12_000)]
    features = memo.Memo(lambda t: toxicity.token_features(t, characters), 1 << 20)
    tracemalloc.start()
    for token in tokens:
        assert features[token]
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 2.5 * (1 << 20)  # two generations


def test_pairs_of_tokens_are_remembered_in_fixed_memory():
    codec = bpe.BytePairCodec.from_json(specification("byte_bpe_50k.json"))
    tokens = list(codec.vocabulary.values())[1000:1300]
    tracemalloc.start()
    first = [codec.fits(a, b) for a in tokens for b in tokens]
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 2 << 20
    assert first == [codec._fits(a, b) for a in tokens for b in tokens] and len(set(first)) == 2


def test_texts_of_all_sizes_share_one_table_of_powers():
    shingles._powers.cache_clear()
    tracemalloc.start()
    for size in (17, 18, 19):
        assert len(next(shingles.shingle_sets(["a b " * (1 << size - 2)], 2))) == 2
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 20 << 20


def test_words_are_encoded_in_bounded_groups(monkeypatch):
    monkeypatch.setattr(token_files, "TOGETHER", 10)
    words, sizes = token_files.WordIds(specification("word_bpe_49k.json")), []
    tokenizer = words.tokenizer

    class Watched:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return tokenizer.encode_batch_fast(texts, **options)

    words.tokenizer = Watched()
    texts = {f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(95)}
    words.learn(texts)
    assert max(sizes) == 10 and sum(sizes) == 95
    assert all(np.frombuffer(words[t], "<u4").tolist() == tokenizer.encode(t, add_special_tokens=False).ids for t in texts)


def test_a_word_is_encoded_once_whatever_stands_beside_it(monkeypatch):
    monkeypatch.setattr(memo, "_kept", {})
    text = specification("word_bpe_49k.json")
    names = ["été", "loan", "bank", "rate"]
    texts = [f"{a}{mark}\n{b.title()}{mark}" for a in names for b in names for mark in (",", ".", "!?")]
    token_files.encode_words(texts, text, end_id=2)
    assert set(token_files._words(text)) - {""} == {*names, ",", ".", "!?"}


def test_words_of_small_letters_go_to_the_model_alone(monkeypatch):
    complete, prepared = token_files.Tokenizer, []

    class Watched:
        def __init__(self, model):
            self.inner = complete(model)

        @staticmethod
        def from_str(text):
            watched = Watched.__new__(Watched)
            watched.inner = complete.from_str(text)
            return watched

        def __getattr__(self, name):
            return getattr(self.inner, name)

        def encode_batch_fast(self, texts, **options):
            prepared.extend(texts)
            return self.inner.encode_batch_fast(texts, **options)

    monkeypatch.setattr(token_files, "Tokenizer", Watched)
    text = specification("word_bpe_49k.json")
    words, texts = token_files.WordIds(text), {"loan", "été", "underwriting", "it's", "42"}
    words.learn(texts)
    assert set(prepared) == {"it's", "42"}
    library = complete.from_str(text)
    assert all(np.frombuffer(words[t], "<u4").tolist() == library.encode(t, add_special_tokens=False).ids for t in texts)
