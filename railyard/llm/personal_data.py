"""Finds personal data: known shapes by pattern, further mentions by a skip-chain conditional random field.

Words with digits or an @ are the nodes of a field over each document.
Neighbours are linked, and so are distant words that repeat or resemble one
another.  Loopy message passing over these links spreads what the patterns
are sure of, so a phone number that once stands complete is also found where
it stands without its country code.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from railyard.llm.spans import Span, digest, join_spans
from railyard.llm.tables import annotate, hash_sample, read_table

KINDS = ("email", "ip", "card", "phone")
#: Kinds of spans that the field adds, by label.
LINKED = tuple(f"linked_{kind}" for kind in KINDS)

_EMAIL_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ANY = re.compile(r"[0-9@]")
_WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_DIGITS = re.compile(r"[0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    values = [int(digit) for digit in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Addresses, found from each @ outwards, so that long runs without one cost nothing."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _EMAIL_NAME:
            start -= 1
        host = _EMAIL_HOST.match(text, at + 1) if start < at else None
        free = host.end() if host else at + 1
        if host:
            found.append(("email", start, free))
        at = text.find("@", free)
    return found


def known_data(text: str) -> list[Span]:
    """Spans of complete e-mail addresses, IP addresses, card numbers and international phone numbers."""
    if not _ANY.search(text):
        return []
    spans = _emails(text)
    spans += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups())]
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", match.start(), match.end()))
    if "+" in text:
        spans += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


@dataclass(frozen=True)
class Field:
    """Learned weights: features to labels (0 for none, then KINDS), neighbours' labels, and the pull of likeness."""

    weights: np.ndarray
    neighbours: np.ndarray
    likeness: float


FEATURES = 12


@dataclass
class Graph:
    """Nodes of one document with what the patterns say of them (-1: nothing), and links between nodes."""

    spans: list[tuple[int, int]]
    features: np.ndarray
    known: np.ndarray
    near: np.ndarray
    alike: np.ndarray


def _describe(word: str) -> list[float]:
    digits = "".join(_DIGITS.findall(word))
    n = len(digits)
    return [
        1, "@" in word, word.count(".") == 3, word.startswith("+"), n < 7, 7 <= n <= 12, n >= 13,
        14 <= n <= 19 and passes_luhn(digits), any(map(str.isalpha, word)), "-" in word, "(" in word or ")" in word, word.isdigit(),
    ]


def _keys(word: str) -> set[str]:
    """What a word shares with another mention of the same thing."""
    name = word.partition("@")[0]
    digits = "".join(_DIGITS.findall(word))
    keys = {word.lower()} if len(word) >= 7 else set()
    if len(name) >= 7 and any(map(str.isalpha, name)):
        keys.add(name.lower())
    if len(digits) >= 7:
        keys |= {digits, digits[-7:]} if len(digits) <= 12 else {digits}
    return keys


def build_graph(text: str, spans: list[Span]) -> Graph:
    """Nodes for the known spans and for the other words with digits or an @.

    A word is linked with the last one before it that shares a key, so the
    number of links grows with the number of words, not with its square.
    """
    taken = sorted((start, end, KINDS.index(kind) + 1) for kind, start, end in spans)
    nodes = [(start, end, label) for start, end, label in taken]
    at = 0
    for match in _WORD.finditer(text):
        start, end = match.span()
        while start < end and not (text[start].isalnum() or text[start] in "+("):
            start += 1
        while end > start and not text[end - 1].isalnum():
            end -= 1
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if end > start and not (at < len(taken) and taken[at][0] < end):
            nodes.append((start, end, -1))
    nodes.sort()
    words = [text[start:end] for start, end, _ in nodes]
    last: dict[str, int] = {}
    alike = set()
    for number, word in enumerate(words):
        for key in _keys(word):
            if key in last:
                alike.add((last[key], number))
            last[key] = number
    near = [(i, i + 1) for i in range(len(nodes) - 1) if text[nodes[i][1] : nodes[i + 1][0]].isspace()]
    pairs = lambda links: np.array(sorted(links), np.int64).reshape(-1, 2)
    return Graph([node[:2] for node in nodes], np.array([_describe(word) for word in words], float).reshape(-1, FEATURES), np.array([node[2] for node in nodes], np.int64), pairs(near), pairs(alike))


def infer(graph: Graph, field: Field, rounds: int = 8) -> np.ndarray:
    """Chances of each label for each node by loopy message passing."""
    labels = len(KINDS) + 1
    own = graph.features @ field.weights
    sure = graph.known >= 0
    own[sure] = np.where(np.arange(labels) == graph.known[sure][:, None], 0.0, -30.0)
    links = np.concatenate([graph.near, graph.alike])
    if len(links):
        alike = field.likeness * np.eye(labels)
        tables = np.concatenate([np.repeat(field.neighbours[None], len(graph.near), 0), np.repeat(alike[None], len(graph.alike), 0)])
        source, target = np.concatenate([links, links[:, ::-1]]).T
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(links))
        messages = np.zeros((len(source), labels))
        for _ in range(rounds):
            beliefs = own.copy()
            np.add.at(beliefs, target, messages)
            sent = (beliefs[source] - messages[back])[:, :, None] + tables
            top = sent.max(1, keepdims=True)
            new = np.log(np.exp(sent - top).sum(1)) + top[:, 0]
            messages = 0.5 * messages + 0.5 * (new - new.max(1, keepdims=True))
        own = own.copy()
        np.add.at(own, target, messages)
    chances = np.exp(own - own.max(1, keepdims=True))
    return chances / chances.sum(1, keepdims=True)


def train_field(texts: list[str], steps: int = 300, rate: float = 0.5) -> Field:
    """Learn the field from texts that the patterns label; words they leave out count as not personal.

    Feature weights come from gradient ascent on the labels' likelihood, the
    neighbours' table and the pull of likeness from how often linked nodes agree.
    """
    labels = len(KINDS) + 1
    features, targets = [np.zeros((0, FEATURES))], [np.zeros(0, np.int64)]
    together = np.ones((labels, labels))
    agree, differ = 1.0, 1.0
    for text in texts:
        graph = build_graph(text, known_data(text))
        target = np.maximum(graph.known, 0)
        features.append(graph.features)
        targets.append(target)
        np.add.at(together, tuple(target[graph.near].T), 1)
        pairs = target[graph.alike]
        pairs = pairs[pairs.max(1) > 0] if len(pairs) else pairs
        agree += (pairs[:, 0] == pairs[:, 1]).sum()
        differ += (pairs[:, 0] != pairs[:, 1]).sum()
    x, y = np.concatenate(features), np.concatenate(targets)
    weights = np.zeros((FEATURES, labels))
    weights[0, 0] = 3.0  # without evidence, a word is not personal
    for _ in range(steps if len(x) else 0):
        logits = x @ weights
        chances = np.exp(logits - logits.max(1, keepdims=True))
        error = np.eye(labels)[y] - chances / chances.sum(1, keepdims=True)
        weights += rate * (x.T @ error / len(x) - 1e-4 * weights)
    expected = together.sum(1, keepdims=True) * together.sum(0) / together.sum()
    # two mentions of one thing are the same kind far more often than two random words
    likeness = 6.0 + float(np.log(agree / differ))
    return Field(weights, np.log(together / expected), max(likeness, 6.0))


def find_personal_data(text: str, field: Field, least: float = 0.5) -> list[Span]:
    """Known spans, and words that the field labels because they resemble one.

    Without a known span there is nothing to spread, so such texts end early.
    """
    spans = known_data(text)
    if not spans:
        return spans
    graph = build_graph(text, spans)
    if not len(graph.alike) or (graph.known >= 0).all():
        return spans
    chances = infer(graph, field)
    linked = np.unique(graph.alike)
    for number in linked[(graph.known[linked] < 0) & (chances[linked, 0] < 1 - least)]:
        spans.append((LINKED[int(chances[number, 1:].argmax())], *graph.spans[number]))
    return spans


def fit_on_documents(docs: DataFrame, sample_docs: int = 4000) -> Field:
    """Train the field on about `sample_docs` documents."""
    rows = hash_sample(docs.select("doc_id", "text"), "doc_id", sample_docs).select("text").collect()
    return train_field([row.text or "" for row in rows])


def scan_documents(docs: DataFrame, field: Field) -> DataFrame:
    """Add counts of known shapes, their digest, and all spans to each document.

    A missing text counts as empty: no spans, the digest of the empty string.
    Columns of the same names give way.
    """

    def start():
        def work(texts: list[str | None]) -> list[tuple]:
            rows = []
            for text in texts:
                spans = find_personal_data(text or "", field)
                base = [span for span in spans if span[0] in KINDS]
                counts = [sum(span[0] == kind for span in base) for kind in KINDS]
                rows.append((*counts, digest(join_spans(base, KINDS)), join_spans(spans, KINDS + LINKED)))
            return rows

        return work

    return annotate(docs, "text", "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string", start)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of the `documents` table."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan_documents(docs, fit_on_documents(docs)).drop("text")
