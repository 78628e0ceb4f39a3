"""Text operators as Spark jobs: odd rows, clashing columns and exact results on small tables."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from railyard.llm import chat_format, decontamination, packing, personal_data, quality_rules, secret_scan

WORDS = [f"w{n}" for n in range(60)]
TEXTS = [None, "", "one two", "one two", " ".join(WORDS), " ".join(WORDS) + " end", " ".join(WORDS[:30]) + " x " + " ".join(WORDS[30:]), "a b c " * 40]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, "kept", 7) for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, Spans string, n_words int")


def test_spans_replace_clashing_columns(docs):
    model = secret_scan.train_secret_model(secret_scan.random_strings(100), ["ordinary", "words"])
    found = secret_scan.scan_documents(docs, model)
    assert [name.lower() for name in found.columns].count("spans") == 1
    assert {row.spans for row in found.collect()} == {""}
    assert personal_data.scan_documents(docs, personal_data.train_field([])).count() == len(TEXTS)


def test_rules_measure_like_brute_force(docs):
    for row in quality_rules.apply_rules(quality_rules.measure(docs), quality_rules.standard_rules()).collect():
        words = (TEXTS[row.doc_id] or "").split()
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + step for i, run in enumerate(runs) if Counter(runs)[run] > 1 for step in range(3)}
        assert (row.n_words, row.n_repeat_words, row.word_chars) == (len(words), len(covered), len("".join(words)))
        assert row.kept == (row.doc_id in (4, 5, 6))


def test_contamination_in_blocks_equals_one_pass(spark, docs):
    items = spark.createDataFrame([(1, " ".join(WORDS[5:18])), (2, "one two"), (3, None), (None, "a b c")], "item_id int, text string")
    rows = [decontamination.find_contamination(docs, items, block_items=size).select("doc_id", "n_words", "n_hit", "items").collect() for size in (100, 1)]
    assert sorted(rows[0]) == sorted(rows[1])
    found = {row.doc_id: (row.n_hit, row["items"]) for row in rows[0]}
    assert (found[0], found[2], found[4], found[7]) == ((0, []), (2, ["2"]), (13, ["1"]), (120, []))


def test_texts_are_tokenized_once(docs, capsys):
    packing.tokenize_pieces(docs, packing.default_tokenizer()).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_packing_whole_documents(docs):
    pieces = packing.pack_documents(docs, packing.default_tokenizer(), capacity=16).toPandas()
    sizes = packing.WordEncoder(packing.default_tokenizer()).encode(TEXTS)
    assert pieces.groupby("doc_id").length.sum().tolist() == [len(ids) + 1 for ids in sizes]
    assert pieces.groupby("sequence_id").length.sum().max() <= 16
    assert not pieces.duplicated(["sequence_id", "offset"]).any()


def test_conversations_with_missing_values(spark):
    # Made-up turns.
    rows = [(1, 0, "user", None), (1, 1, None, "x"), (1, 1, None, "x"), (2, None, "user", "a")]
    found = {row.conv_id: (row.n_turns, row.loss_chars) for row in chat_format.conversation_digests(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    assert found == {1: (3, 0), 2: (1, 0)}
