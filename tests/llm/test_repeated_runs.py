"""Runs of repeated words against a search of all periods, on made-up texts."""

import random

from railyard.llm.repeated_runs import collapse_runs, collapse_texts, run_digests


def brute_force(text):
    """All runs by trying every period at every place, and the words without the repeats."""
    words = (text or "").split()
    runs, dropped = {}, set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                runs.setdefault((start, end + period), period)  # the smallest period comes first
            start = end + 1
    for (start, end), period in runs.items():
        dropped.update(range(start + period, end))
    found = sorted((start, end - start, period) for (start, end), period in runs.items())
    return found, " ".join(word for n, word in enumerate(words) if n not in dropped)


def made_text(chance):
    words = []
    for _ in range(chance.randint(0, 6)):
        block = chance.choices("abcd" if chance.random() < 0.5 else [f"w{n}" for n in range(50)], k=chance.randint(1, 40))
        whole = block * chance.choice([1, 1, 2, 3, 4, 9])
        words += whole[: len(whole) - chance.randint(0, min(3, len(whole) - 1))]
    return chance.choice([" ", "\n ", "\t"]).join(words)


def check(texts):
    for text, (runs, collapsed) in zip(texts, collapse_texts(texts), strict=True):
        found = [(run["start"], run["length"], run["period"]) for run in runs]
        assert (found, collapsed) == brute_force(text), text


def test_runs_equal_a_search_of_all_periods():
    chance = random.Random(4)
    for _ in range(100):
        texts = [made_text(chance) for _ in range(chance.randint(1, 12))]
        check(texts + chance.choices(texts, k=3) + [" x ".join(chance.choices(texts, k=3)), None, "", " \x0b"])


def test_few_different_words():
    chance = random.Random(5)
    for _ in range(200):
        check([" ".join(chance.choices("ab", [9, 1], k=chance.randint(1, 400))) for _ in range(4)])
    check(["a " * 23, "a " * 24, "a b " * 12, "a b c d e f g h " * 3, "a b c d e f g h i " * 3, "a b c d e f g h i " * 2 + "a b"])


def test_a_long_text_of_repeats():
    runs, collapsed = collapse_texts(["one two three " * 300_000])[0]
    assert (runs, collapsed) == ([{"start": 0, "length": 900_000, "period": 3}], "one two three")


def test_documents_keep_rows_and_columns(spark):
    texts = [None, "", "x y " * 20 + "end", "x y " * 20 + "end", "a b c"]
    documents = spark.createDataFrame([(n, text, n, "kept") for n, text in enumerate(texts)], "doc_id long, text string, RUNS int, other string")
    assert collapse_runs(documents).columns == ["doc_id", "text", "other", "runs", "collapsed"]
    found = {row.doc_id: row for row in run_digests(documents).collect()}
    assert [found[n].n_runs for n in range(5)] == [0, 0, 1, 1, 0]
    assert (found[2].start, found[2].length, found[2].period, found[2].exponent_milli) == (0, 40, 2, 20000)
    assert found[0].start is None and found[0].collapsed_sha256 == found[1].collapsed_sha256 is not None
    assert run_digests(documents.where("doc_id < 0")).count() == 0
