"""Counts the tokens of texts without writing out their ids.

A byte-level tokenizer first splits a text into pre-tokens (words, numbers,
punctuation, white space) and never merges across them.  So a text has as many
tokens as its pre-tokens have together.  The lengths of frequent pre-tokens go
to all executors in one hash table; a worker encodes any other pre-token once
and remembers its length.  No pre-token is ever shuffled.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from railyard.llm.tables import add_columns, annotate, read_table

#: How the tokenizer splits a text into pre-tokens.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Characters that newer Unicode tables class otherwise than the tokenizer does, and rare planes that may hold more.
UNLIKE = regex.compile(r"[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c\uab6d\U00010000-\U0001efff\U0001fc00-\U0010ffff]")
#: Entries of the table that all executors share, a few megabytes.
FREQUENT = 1 << 16
#: Documents that the table's entries come from, and entries that each of them may name.
SAMPLE_ROWS, SAMPLE_ENTRIES = 1000, 500
#: Lengths that a worker remembers besides; it then starts anew.
REMEMBERED = 200_000
#: Pre-tokens that are looked up before the unknown ones among them are encoded together.
WAITING = 1 << 18
#: Characters of a long text that are split at once.
STRETCH = 1 << 20


def stretches(text: str, size: int = STRETCH) -> Iterator[str]:
    """The text in parts of `size` characters or more, cut only in front of a space that precedes a word."""
    start = 0
    while len(text) - start > size:
        cut = regex.compile(r" (?=\S)").search(text, start + size)
        if cut is None:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


class TokenCounter:
    """Counts tokens by two tiers of known pre-token lengths: the given ones and those met so far."""

    def __init__(self, path: str, frequent: dict[str, int] | None = None, remembered: int = REMEMBERED):
        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        added = data["added_tokens"]
        split = data["pre_tokenizer"] or {}
        if data["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path} isn't a plain byte-level tokenizer")
        self._special = regex.compile("|".join(regex.escape(t["content"]) for t in added) or r"(?!)")
        self._frequent = frequent or {}
        self._remembered = remembered
        self._met: dict[str, int] = {}

    def encode_lengths(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text, by the tokenizer itself."""
        return [len(found.ids) for found in self._tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _settle(self, totals: list[int], waiting: list[tuple[int, list[str]]]) -> None:
        """Encode the pre-tokens that are new among those that wait, and add the lengths of all that wait to their texts."""
        if len(self._met) > self._remembered:
            self._met = {}
        new = list({piece for _, pieces in waiting for piece in pieces if piece not in self._met})
        self._met.update(zip(new, self.encode_lengths(new), strict=True))
        for number, pieces in waiting:
            totals[number] += sum(map(self._met.__getitem__, pieces))
        waiting.clear()

    def count(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each text, 0 for a missing one; a special token's text counts as that one token."""
        totals = [0] * len(texts)
        waiting: list[tuple[int, list[str]]] = []
        held = 0
        for number, text in enumerate(texts):
            if text and not text.isascii() and UNLIKE.search(text):
                totals[number] = self.encode_lengths([text])[0]
                continue
            parts = self._special.split(text or "")
            totals[number] = len(parts) - 1
            for part in parts:
                for stretch in stretches(part):
                    pieces = PRE_TOKEN.findall(stretch)
                    known = list(map(self._frequent.get, pieces))
                    totals[number] += sum(filter(None, known))
                    waiting.append((number, [piece for piece, size in zip(pieces, known, strict=True) if size is None]))
                    held += len(pieces)
                    if held > WAITING:
                        self._settle(totals, waiting)
                        held = 0
        self._settle(totals, waiting)
        return totals


def frequent_lengths(documents: DataFrame, path: str, column: str = "text", size: int = FREQUENT) -> dict[str, int]:
    """Lengths of up to `size` pre-tokens that are frequent in a sample of the documents.

    The sample only decides what is looked up and what is encoded, never a count.
    """

    def start():
        def top(text: str | None) -> tuple[list[str], list[int]]:
            found = Counter(piece for part in stretches(text or "") for piece in PRE_TOKEN.findall(part) if len(piece) <= 64)
            names, counts = zip(*found.most_common(SAMPLE_ENTRIES), strict=True) if found else ((), ())
            return list(names), list(counts)

        return lambda texts: [top(text) for text in texts]

    rows = documents.count()
    sample = documents.select(column).sample(min(1.0, SAMPLE_ROWS / max(1, rows)), seed=1)
    total: Counter[str] = Counter()
    for row in annotate(sample, column, "names array<string>, counts array<long>", start).select("names", "counts").toLocalIterator():
        total.update(dict(zip(row.names, row.counts, strict=True)))
    names = [name for name, _ in total.most_common(size)]
    return dict(zip(names, TokenCounter(path).encode_lengths(names), strict=True))


def count_tokens(documents: DataFrame, path: str, column: str = "text", limit: int = 1024) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and `over_limit` (more than `limit` tokens) to every document.

    A missing text counts as an empty one, with 0 tokens.  Repeated rows stay.
    Columns of these names, in any case, give way.  `path` must lead to the
    tokenizer's file on every executor.
    """
    shared = documents.sparkSession.sparkContext.broadcast(frequent_lengths(documents, path, column))

    def start():
        counter = TokenCounter(path, shared.value)
        return lambda texts: [(size,) for size in counter.count(texts)]

    counted = annotate(documents, column, "n_tokens long", start)
    return add_columns(counted, {"n_bytes": F.coalesce(F.octet_length(column), F.lit(0)).cast("long"), "n_tokens": F.col("n_tokens"), "over_limit": F.col("n_tokens") > limit})


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).select("doc_id", "n_bytes", "n_tokens", "over_limit")
