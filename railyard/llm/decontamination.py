"""Finds benchmark passages in training text with an FM-index per shard.

A shard is a buffer of documents.  Its words become numbers, their suffixes are
sorted, and the Burrows-Wheeler transform goes into a wavelet matrix.  Backward
search then counts every benchmark phrase in a few rank queries, and sampled
suffix positions say where it stands.  Overlapping passages merge into spans to
remove.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.tables import add_columns, annotate, free_name, read_table
from railyard.llm.words import ALPHANUMERIC, Words, buffers, split_words

#: Words of a phrase; a shorter item is one phrase.
WINDOW = 10


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases of some benchmark items.

    Row i of `words` holds phrase i as positions in `vocabulary` plus 1, its
    last word first, then zeros.  `owners[i]` are the items that have it.
    """

    vocabulary: np.ndarray
    words: np.ndarray
    owners: list[list[str]]

    @property
    def lengths(self) -> np.ndarray:
        return (self.words > 0).sum(1)


def find_phrases(items: list[tuple[str, str | None]], window: int = WINDOW) -> Phrases:
    """All runs of `window` consecutive words of the items, given as id and text."""
    words = split_words([text for _, text in items], ALPHANUMERIC)
    vocabulary = np.unique(words.hashes)
    numbers = np.searchsorted(vocabulary, words.hashes) + 1
    owners: dict[tuple[int, ...], set[str]] = {}
    for (item, _), first, end in zip(items, words.first, words.first[1:], strict=False):
        own = numbers[first:end].tolist()
        for at in range(max(1, len(own) - window + 1) if own else 0):
            owners.setdefault(tuple(own[at : at + window]), set()).add(item)
    table = np.zeros((len(owners), window), np.int64)
    for row, phrase in enumerate(owners):
        table[row, : len(phrase)] = phrase[::-1]
    return Phrases(vocabulary, table, [sorted(own) for own in owners.values()])


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Start of each suffix in order, by doubling the compared length until all differ."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    step, size = 1, len(text)
    while True:
        after = np.zeros(size, np.int64)
        after[: max(0, size - step)] = rank[step:] + 1
        keys = rank * (size + 1) + after
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if rank[order[-1]] == size - 1:
            return order
        step *= 2


class WaveletMatrix:
    """Ranks of symbols in a sequence: one bit per level and place, with running counts of zeros."""

    def __init__(self, symbols: np.ndarray):
        self._levels = max(1, int(symbols.max()).bit_length())
        self._zeros: list[np.ndarray] = []
        for level in reversed(range(self._levels)):
            ones = (symbols >> level & 1).astype(bool)
            self._zeros.append(np.concatenate([[0], np.cumsum(~ones)]))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each place."""
        start = np.zeros_like(end)
        for zeros, level in zip(self._zeros, reversed(range(self._levels)), strict=True):
            ones = (symbol >> level & 1).astype(bool)
            start = np.where(ones, zeros[-1] + start - zeros[start], zeros[start])
            end = np.where(ones, zeros[-1] + end - zeros[end], zeros[end])
        return end - start


class FMIndex:
    """Searches a sequence of numbers from 0 up; 0 separates texts and never matches."""

    def __init__(self, text: np.ndarray, sample: int = 8):
        text = np.append(text + 1, 0)  # one smallest symbol, at the end only, keeps steps back exact
        suffixes = sort_suffixes(text)
        self._last = text[suffixes - 1]
        self._matrix = WaveletMatrix(self._last)
        self._before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self._position = np.where(suffixes % sample == 0, suffixes, -1)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that begin with each pattern; a row holds it backwards, padded with zeros."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self._last))
        for column in patterns.T:
            live = np.flatnonzero((column > 0) & (low < high))
            symbol = column[live] + 1
            there = symbol < len(self._before) - 1
            base = self._before[np.where(there, symbol, 0)]
            for bound in (low, high):
                bound[live] = np.where(there, base + self._matrix.rank(symbol, bound[live]), 0)
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each suffix: step back in the text until one is sampled."""
        found, steps = np.full(len(rows), -1), 0
        waiting = np.arange(len(rows))
        while len(waiting):
            position = self._position[rows]
            done = position >= 0
            found[waiting[done]] = position[done] + steps
            waiting, rows = waiting[~done], rows[~done]
            symbol = self._last[rows]
            rows = self._before[symbol] + self._matrix.rank(symbol, rows)
            steps += 1
        return found


def find_passages(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """First word and phrase of every occurrence in a shard.

    Only runs of words that the benchmark knows, long enough for a phrase, are
    indexed; no occurrence can lie elsewhere.
    """
    none = np.empty(0, np.int64)
    if not len(phrases.words) or not len(words.hashes):
        return none, none
    at = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
    known = phrases.vocabulary[at] == words.hashes
    owner = words.owner()
    breaks = np.flatnonzero((known[1:] != known[:-1]) | (owner[1:] != owner[:-1])) + 1
    starts, ends = np.append(0, breaks), np.append(breaks, len(known))
    runs = known[starts] & (ends - starts >= phrases.lengths.min())
    starts, sizes = starts[runs], (ends - starts)[runs]
    if not len(starts):
        return none, none
    # each run is followed by one separator
    begin = np.cumsum(sizes + 1) - sizes - 1
    source = np.arange(begin[-1] + sizes[-1] + 1) + np.repeat(starts - begin, sizes + 1)
    text = at[np.minimum(source, len(at) - 1)] + 1
    text[begin + sizes] = 0
    index = FMIndex(text)
    low, high = index.search(phrases.words)
    counts = np.maximum(high - low, 0)
    rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return source[index.locate(rows)], np.repeat(np.arange(len(counts)), counts)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Union of the spans as spans that neither overlap nor touch."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(zip(starts.tolist(), ends.tolist(), strict=True)):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def scan_texts(texts: list[str | None], phrases: Phrases) -> list[tuple]:
    """Per text: number of words, merged passages, and items found.

    A passage has its first word and the word after its last, and its start and
    end in code points.
    """
    found: list[tuple] = []
    for _, part in buffers(texts):
        words = split_words(part, ALPHANUMERIC)
        first, phrase = find_passages(words, phrases)
        owner = np.searchsorted(words.first, first, "right") - 1
        order = np.argsort(owner, kind="stable")
        bounds = np.searchsorted(owner[order], np.arange(len(part) + 1))
        offset = 0
        for number, text in enumerate(part):
            rows = order[bounds[number] : bounds[number + 1]]
            passages, items = [], set()
            if len(rows):
                data = (text or "").encode("utf-8", "replace")
                for a, b in merge_spans(first[rows], first[rows] + phrases.lengths[phrase[rows]]):
                    start = len(data[: words.starts[a] - offset].decode("utf-8"))
                    size = len(data[words.starts[a] - offset : words.ends[b - 1] - offset].decode("utf-8"))
                    own = int(words.first[number])
                    passages.append({"first_word": a - own, "end_word": b - own, "start": start, "end": start + size})
                items = {item for row in np.unique(phrase[rows]) for item in phrases.owners[row]}
            found.append((int(words.first[number + 1] - words.first[number]), passages, sorted(items)))
            offset += len((text or "").encode("utf-8", "replace")) + 1
    return found


def _words_hit(passages: Column) -> Column:
    """Words covered by passages that may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(0).cast("long").alias("upto"))

    def add(total: Column, passage: Column) -> Column:
        new = F.greatest(F.lit(0), passage["end_word"] - F.greatest(passage["first_word"], total["upto"]))
        return F.struct((total["hit"] + new).alias("hit"), F.greatest(total["upto"], passage["end_word"]).alias("upto"))

    return F.aggregate(F.sort_array(passages), start, add, lambda total: total["hit"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, block_items: int = 20_000, window: int = WINDOW) -> DataFrame:
    """Add n_words, n_hit, passages (spans to remove) and items (ids found, sorted) to each document.

    The benchmark is searched in blocks of about `block_items` items, so that
    what goes to the executors at once is bounded.  Missing texts have no words.
    Items without an id are searched too but not listed.  Columns of the same
    names give way.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    blocks = max(1, -(-items.count() // block_items))
    names = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        phrases = find_phrases([(row.item_id or "", row.text) for row in rows], window)
        name = free_name(docs, f"block_{block}")
        passage = "struct<first_word: long, end_word: long, start: long, end: long>"
        found = annotate(docs, "text", f"found_words long, found_passages array<{passage}>, found_items array<string>", _scanner(phrases))
        held = F.struct("found_words", "found_passages", "found_items")
        docs = found.withColumn(name, held).drop("found_words", "found_passages", "found_items")
        names.append(name)
    passages = F.concat(*[F.col(f"{name}.found_passages") for name in names])
    listed = F.array_remove(F.array_distinct(F.concat(*[F.col(f"{name}.found_items") for name in names])), "")
    result = {"n_words": F.col(f"{names[0]}.found_words"), "n_hit": _words_hit(passages), "passages": F.sort_array(passages), "items": F.sort_array(listed)}
    return add_columns(docs, result).drop(*names)


def _scanner(phrases: Phrases):
    return lambda: lambda texts: scan_texts(texts, phrases)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document of the `documents` table."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, folder, "benchmark"))
    digest = F.sha2(F.concat_ws(",", "items"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
