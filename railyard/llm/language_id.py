"""Language identification by cross-parsing.

A suffix automaton of labelled text stands for each language.  A document is
cut into the longest phrases that occur in that text, one after the other; the
language that needs the fewest phrases per character wins.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.tables import annotate, hash_sample, held_out, read_table
from railyard.llm.words import buffers

#: Language of texts without any letter.
UNDETERMINED = "und"
#: Bytes parsed in one piece: pieces run side by side, and a phrase ends where its piece ends.
PIECE = 256

_OTHER = re.compile(rb"[^a-z\x80-\xff]+")


def letters(text: str | None) -> bytes:
    """Lower-case UTF-8 text with single spaces for whatever is no letter."""
    return _OTHER.sub(b" ", (text or "").lower().encode("utf-8", "replace")).strip()


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter, in any script."""
    return bool(text) and (re.search("[A-Za-z]", text) is not None or any(map(str.isalpha, text)))


@dataclass(frozen=True)
class Automaton:
    """Suffix automaton: `targets[i]` is where `sources[i]` goes on byte `symbols[i]`; state 0 is the start."""

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray
    states: int


def build_automaton(text: bytes) -> Automaton:
    """The smallest automaton that accepts every substring of the text."""
    moves: list[dict[int, int]] = [{}]
    links, lengths, last = [-1], [0], 0
    for symbol in text:
        new = len(moves)
        moves.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = new
            at = links[at]
        if at >= 0:
            after = moves[at][symbol]
            if lengths[after] == lengths[at] + 1:
                links[new] = after
            else:
                copy = len(moves)
                moves.append(dict(moves[after]))
                links.append(links[after])
                lengths.append(lengths[at] + 1)
                while at >= 0 and moves[at].get(symbol) == after:
                    moves[at][symbol] = copy
                    at = links[at]
                links[after] = links[new] = copy
        last = new
    edges = np.array([(state, symbol, target) for state, own in enumerate(moves) for symbol, target in own.items()], np.int32).reshape(-1, 3)
    return Automaton(edges[:, 0], edges[:, 1].astype(np.uint8), edges[:, 2], len(moves))


class CrossParser:
    """Counts the phrases that texts need in each language."""

    def __init__(self, models: dict[str, Automaton]):
        self.languages = sorted(models)
        used = np.unique(np.concatenate([models[name].symbols for name in self.languages]))
        self._width = len(used) + 2  # one class for bytes never seen, one for padding
        self._classes = np.full(256, len(used), np.int32)
        self._classes[used] = np.arange(len(used))
        self._tables = []
        for name in self.languages:
            model = models[name]
            table = np.full((model.states, self._width), -1, np.int32)
            table[model.sources, self._classes[model.symbols]] = model.targets * self._width
            self._tables.append(table.ravel())

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Phrases per text (rows) and language (columns).

        A byte that a language never has ends a phrase and forms one with what follows.
        """
        sizes = np.array([len(text) for text in texts])
        pieces = -(-sizes // PIECE)
        owner = np.repeat(np.arange(len(texts)), pieces)
        codes = np.full(int(pieces.sum()) * PIECE, self._width - 1, np.int32)
        starts = np.concatenate([[0], np.cumsum(pieces)[:-1]]) * PIECE
        data = self._classes[np.frombuffer(b"".join(texts), np.uint8)]
        codes[np.arange(len(data)) + np.repeat(starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)] = data
        steps = np.ascontiguousarray(codes.reshape(-1, PIECE).T)
        counts = np.zeros((len(texts), len(self.languages)), np.int64)
        for column, table in enumerate(self._tables):
            state = np.zeros(len(owner), np.int32)
            total = np.ones(len(owner), np.int64)
            for step in steps:
                after = table[state + step]
                ended = np.flatnonzero(after < 0)
                again = step[ended]
                total[ended] += again < self._width - 1
                after[ended] = np.maximum(table[again], 0)
                state = after
            counts[:, column] = np.bincount(owner, total, len(texts))
        return counts

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text.

        The score compares the winner's phrase count with the others' as
        chances; it nears 1 as the text grows.  Ties go to the first name in
        alphabetical order.  Texts without a letter are `und` with score 0.
        """
        found: list[tuple[str, float]] = []
        for _, part in buffers(texts):
            counts = self.phrases([letters(text) for text in part])
            best = counts.argmin(1)
            scores = 1 / np.exp(np.clip(counts.min(1, keepdims=True) - counts, -50, 0)).sum(1)
            found += [(self.languages[b], float(s)) if has_letter(t) else (UNDETERMINED, 0.0) for t, b, s in zip(part, best, scores, strict=True)]
        return found


def train(docs: DataFrame, sample_bytes: int = 40_000, sample_docs: int = 200) -> dict[str, Automaton]:
    """One automaton per label in `lang`, from about `sample_docs` documents and at most `sample_bytes` bytes each.

    No document gives more than a tenth of its language's bytes, so that one
    odd text cannot speak for a language.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    models = {}
    for row in known.groupBy("lang").count().orderBy("lang").collect():
        own = hash_sample(known.where(F.col("lang") == row["lang"]), "doc_id", sample_docs, row["count"])
        texts = sorted((r.doc_id, letters(r.text)[: sample_bytes // 10]) for r in own.select("doc_id", "text").collect())
        sample = b" ".join(text for _, text in texts)[:sample_bytes]
        if sample:
            models[row["lang"]] = build_automaton(sample)
    return models


def identify(docs: DataFrame, models: dict[str, Automaton]) -> DataFrame:
    """Add `lang_pred` and `score` to each document; columns of the same names give way."""

    def start():
        return CrossParser(models).predict

    return annotate(docs, "text", "lang_pred string, score double", start)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out("doc_id"))
    models = train(docs.where(~F.col("held_out")))
    return identify(docs.select("doc_id", "held_out", "text"), models).select("doc_id", "held_out", "lang_pred", "score")
