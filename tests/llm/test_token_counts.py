"""Token counts against the tokenizer library, on made-up texts."""

import random

import pytest

from railyard.llm import token_counts
from railyard.llm.packing import default_tokenizer
from railyard.llm.token_counts import TokenCounter, count_tokens, stretches

TEXTS = [None, "", " ", "it's  one\n\n two", "<|endoftext|>a<|endoftext|> <|endoftext|>", "naïve Ünï 漢字 ١٢ 🚂🚂", "՘՘ x", "a" * 5000, "word " * 3000, "  x\x1c\x85y"]


@pytest.fixture(scope="module")
def exact():
    counter = TokenCounter(default_tokenizer())
    return lambda text: counter.encode_lengths([text or ""])[0]


def test_counts_equal_the_tokenizer(exact, monkeypatch):
    chance = random.Random(3)
    parts = ["'s", "'", "ll", " ", "  ", "\n", "\t", "a", "Zug", "é", "7", "42", "...", "<|endoftext|>", "<|", "漢", " ", "🚂", " ", "'re", "_", "́"]
    counter = TokenCounter(default_tokenizer(), {" a": 1, "Zug": exact("Zug")}, remembered=50)
    monkeypatch.setattr(token_counts, "WAITING", 40)
    texts = TEXTS + ["".join(chance.choices(parts, k=chance.randint(1, 30))) for _ in range(5000)]
    assert counter.count(texts) == list(map(exact, texts))


def test_long_texts_are_cut_between_pre_tokens(exact):
    text = "It's  a very\n long  text, isn't it? " * 50
    assert "".join(stretches(text, 7)) == text and len(list(stretches(text, 7))) > 100
    assert sum(exact(part) for part in stretches(text, 7)) == exact(text)


def test_documents_keep_rows_and_columns(spark, exact):
    rows = [(n, text, "kept", 1) for n, text in enumerate(TEXTS)] * 2 + [(None, "x", None, None)]
    found = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, other string, N_Tokens int"), default_tokenizer())
    assert found.columns == ["doc_id", "text", "other", "n_bytes", "n_tokens", "over_limit"]
    got = sorted(((row.doc_id, row.n_bytes, row.n_tokens, row.over_limit) for row in found.collect()), key=str)
    assert got == sorted(((n, len((text or "").encode()), exact(text), exact(text) > 1024) for n, text, *_ in rows), key=str)
    assert count_tokens(found.where("doc_id < 0"), default_tokenizer()).count() == 0
