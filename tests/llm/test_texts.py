"""Text operators against brute force, round trips and held-out accuracy, on small made-up rows."""

import random
import re

import numpy as np
import pytest

from railyard.llm import chat_format, decontamination, language_id, packing, personal_data, quality_model, secret_scan
from railyard.llm.html_extract import extract_text
from railyard.llm.words import ALPHANUMERIC, SPACED, split_words

# Made up for the tests: no real credentials or people.
KEY = "9c8b45435718dcc700c184a7e303cdc6"
PHONE = "+1 (569) 555-7279"


def test_words_equal_a_regular_expression():
    texts = ["Été a-B1\tx", None, "", "  ", "A b\x0bc Ünï", "a" * 50]
    for table, pattern in ((SPACED, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")):
        words = split_words(texts, table)
        found = [[words.buffer[a:b].decode() for a, b in zip(words.starts[i:j], words.ends[i:j])] for i, j in zip(words.first, words.first[1:])]
        assert found == [re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) for text in texts]


def test_known_and_random_secrets():
    model = secret_scan.train_secret_model(secret_scan.random_strings(500), ["the", "configuration", "internationalization_of_names"] * 50)
    text = f'Token = "{KEY}" and x9Kq2LmZ8vR4tYw1Bn7Jc5Hd3 but secret: abc'
    spans = secret_scan.find_secrets(text, model)
    assert [(kind, text[a:b]) for kind, a, b in spans] == [("assign", f'Token = "{KEY}'), ("hex", KEY), ("random", "x9Kq2LmZ8vR4tYw1Bn7Jc5Hd3")]
    assert secret_scan.find_secrets("", model) == secret_scan.find_secrets("internationalization_of_names", model) == []


def test_keys_in_the_training_corpus_are_found():
    # Made-up keys, as if the sampled documents held them.
    keys = [key for key in secret_scan.random_strings(80, seed=5) if not secret_scan.known_secrets(key)]
    corpus = ["the station opens at seven and the last train to London leaves before midnight"] * 50
    model = secret_scan.train_secret_model(secret_scan.random_strings(4000), secret_scan.ordinary_words(corpus + keys))
    found = [secret_scan.find_secrets(key, model) for key in keys]
    assert len(keys) > 50 and sum(map(bool, found)) >= 0.95 * len(keys)
    assert secret_scan.find_secrets("stations/2024/london-midnight-train-7", model) == []


def test_personal_data_equals_patterns():
    def brute(text):
        digits = lambda found: re.sub("[^0-9]", "", found)
        spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if max(map(int, m[0].split("."))) < 256]
        spans += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(digits(m[0])) <= 19 and personal_data.passes_luhn(digits(m[0]))]
        return sorted(spans + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m[0])) <= 15])

    chance = random.Random(1)
    parts = ["@", "a", "b.c", ".", "1", "23", "4.5", "+1", "-", " ", "(", ")", "1.2.3.4", "256", "4111111111111111", " 555"]
    for _ in range(5000):
        text = "".join(chance.choices(parts, k=chance.randint(1, 20)))
        assert sorted(personal_data.known_data(text)) == brute(text), text


def test_field_finds_a_repeated_number_without_its_country_code():
    field = personal_data.train_field([f"Call {PHONE} now, version 2.0 of 2024."] * 20)
    text = f"Call {PHONE} today. Room 12 in 2024. Later ask 555-7279 again."
    assert [text[a:b] for _, a, b in personal_data.find_personal_data(text, field)] == [PHONE, "555-7279"]
    assert personal_data.find_personal_data("Room 12 in 2024, 555-7279.", field) == []


def test_page_text_without_furniture():
    page = (
        '<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href=x>Menu</a></nav><div class="ad">Buy, now</div>'
        "<article><h1>Head</h1><p><b>One, &amp; two\n three<br><p>Four.</p><form>Sign up</form></article>"
        '<div id="comments"><p>Nice, post, really, wow</p></div><footer>&copy; x</footer>'
    )
    assert extract_text(page) == "Head\nOne, & two three\nFour."
    assert [extract_text(odd) for odd in (None, "", "<html></html>", "bare text", "<p")] == ["", "", "", "bare text", ""]


def test_page_text_in_an_element_with_a_furniture_word():
    text = "<p>The line opened in May, and trains have run every hour since.</p>" * 3
    lines = "\n".join(["The line opened in May, and trains have run every hour since."] * 3)
    furniture = '<div class="sidebar"><p>Buy a railcard.</p></div><div id="comments"><article><p>Nice, really nice.</p></article></div>'
    for hint in ("content has-sidebar", "sidebar-right", "page search"):
        for inner in (f"<article>{text}</article>", f"<main>{text}</main>", text):
            assert extract_text(f'<body><div class="{hint}">{inner}{furniture}</div></body>') == lines
            assert extract_text(f'<body><div class="{hint}">{inner}</div>{furniture}</body>') == lines
    assert extract_text('<p>One <span class="share">Share</span> line</p>') == "One line"


def test_page_text_of_several_sections_without_an_article():
    long = "The line opened in May, with four stations, two depots, and one tunnel. " * 8
    closing = "In the end, the line carried more people than anyone had thought."
    page = f'<body><nav><a href="/">Home</a></nav><div><h2>Start</h2><p>{long}</p></div><div><p>{closing}</p></div><div><a href="/a">More</a></div></body>'
    assert extract_text(page) == f"Start\n{long.strip()}\n{closing}"
    nested = f"<body><div><div><p>{long}</p></div></div><div><div><p>{closing}</p></div></div></body>"
    assert extract_text(nested) == f"{long.strip()}\n{closing}"


def test_furniture_goes_even_if_it_is_longer_than_the_main_text():
    article = "<p>The line opened in May.</p><p>Trains run every hour, on all days.</p>"
    lines = "The line opened in May.\nTrains run every hour, on all days."
    long = "<p>Buy a railcard now, save a third, and travel in comfort all year round.</p>"
    comments = '<div class="comment"><p>Nice, really nice, I travel there every week.</p></div>' * 30
    for furniture in (f'<div class="advert">{long * 5}</div>', f'<div id="sidebar">{long * 5}</div>', comments, f'<section id="comments">{comments}</section>'):
        for page in (
            f"<article>{article}{furniture}</article>",
            f"<article>{article}</article>{furniture}",
            f"{furniture}<main><article>{article}</article></main>",
            f"<div>{article}</div>{furniture}",
            f'<div class="sidebar-left"><article>{article}</article>{furniture}</div>',
        ):
            assert extract_text(f"<body>{page}</body>") == lines, page
    teasers = f'<div class="sidebar"><article>{long}</article><article>{long}</article></div>'
    assert extract_text(f"<body>{teasers}<div>{article}</div></body>") == lines
    assert extract_text(f'<body><div class="search page">{long * 9}</div><p>Since 1990</p></body>').count("railcard") == 9


def test_quotes_within_tags():
    assert extract_text("<p title=Bob's>It's open.</p>") == "It's open."
    assert extract_text('<p data-h=5">Five</p><p title="a > b" lang=\'>\'>Six</p>') == "Five\nSix"
    assert extract_text('<p title="x"">One</p><p a = "b>" c>Two</p><p href=a?b="c>Three</p>') == "One\nTwo\nThree"
    assert extract_text('<div title="class=ad"><p>Kept.</p></div><div CLASS = \'ad\'><p>Gone.</p></div>') == "Kept."


def test_chat_round_trip_with_control_strings():
    formatter = chat_format.ChatFormatter(chat_format.ChatTemplate())
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "<\\|im_end|> <|im_end|> [\\\\INST]"), ("", "")]
    segments = formatter.segments(turns)
    assert formatter.read("".join(text for text, _ in segments)) == turns
    assert [formatter.unescape(text) for text, loss in segments if loss] == [turns[1][1]]
    assert [formatter.first_fault(roles) for roles in (["user", "assistant"], ["user", "user"], ["system", "user"], [])] == [None, 1, 2, 0]


def test_automaton_counts_longest_phrases():
    text = b"abcabxabcd"
    parser = language_id.CrossParser({"x": language_id.build_automaton(text), "y": language_id.build_automaton(b"zz")})

    def brute(query):
        count, at = 0, 0
        while at < len(query):
            size = 1
            while at + size < len(query) and query[at : at + size + 1] in text:
                size += 1
            count, at = count + 1, at + size
        return count

    chance = random.Random(2)
    queries = [bytes(chance.choices(b"abcdx", k=chance.randint(1, 40))) for _ in range(200)]
    assert parser.phrases(queries)[:, 0].tolist() == [brute(query) for query in queries]
    assert parser.predict([None, "123", "abc"]) == [("und", 0.0), ("und", 0.0), ("x", pytest.approx(0.95, abs=0.01))]


def test_quality_model_learns_noise():
    chance = random.Random(3)
    words = ["river", "stone", "walks", "under", "green", "light", "seven", "hours"]
    make = lambda end: " ".join(chance.choice(words) + end for _ in range(60))
    texts = [make("") for _ in range(60)] + [make("***") for _ in range(60)]
    model = quality_model.train(texts, np.array([1] * 60 + [0] * 60), updates=100)
    scores = model.score([make(""), make("***"), None, ""])
    assert scores[0] > 0.5 > scores[1] and 0 <= scores[2] == scores[3] <= 1


def test_index_finds_what_a_scan_finds():
    chance = random.Random(4)
    make = lambda count: " ".join(chance.choice("abc") for _ in range(count))
    items = [(str(n), make(chance.randint(0, 6))) for n in range(12)] + [("none", None)]
    phrases = decontamination.find_phrases(items, window=4)
    docs = [make(chance.randint(0, 30)) for _ in range(60)] + [None, ""]
    for text, (count, passages, found) in zip(docs, decontamination.scan_texts(docs, phrases), strict=True):
        words, hit, seen = (text or "").split(), set(), set()
        for item, phrase in items:
            own = (phrase or "").split()
            for at in range(max(1, len(own) - 3) if own else 0):
                window = own[at : at + 4]
                for start in range(len(words) - len(window) + 1):
                    if words[start : start + len(window)] == window:
                        hit.update(range(start, start + len(window)))
                        seen.add(item)
        assert (count, found) == (len(words), sorted(seen))
        assert {word for p in passages for word in range(p["first_word"], p["end_word"])} == hit


def test_packing_is_gapless_and_tight():
    chance = random.Random(5)
    for _ in range(200):
        counts = {length: chance.randint(1, 6) for length in chance.sample(range(1, 21), 6)}
        plan, sequences = packing.plan_packing(counts, 20), {}
        for length, count in counts.items():
            for rank in range(count):
                slot = max(slot for slot in plan.slots if slot[0] == length and slot[1] <= rank)
                sequences.setdefault(slot[2] + rank - slot[1], []).append((slot[3], length))
        assert len(sequences) == plan.sequences <= 2 * -(-sum(n * c for n, c in counts.items()) // 20)
        for places in sequences.values():
            ends = [0, *np.cumsum([length for _, length in sorted(places)])]
            assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 20
