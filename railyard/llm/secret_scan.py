"""Finds secrets: known shapes by pattern, unknown ones by character Markov models.

One Markov model describes random strings (keys, digests, tokens), another
ordinary identifiers and words.  A string whose log-likelihood ratio between
the two is high looks random, whatever its prefix or vendor.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from railyard.llm.spans import Span, digest, join_spans, overlaps
from railyard.llm.tables import annotate, hash_sample, read_table

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

ALPHABET = string.ascii_letters + string.digits + "+/_=-"
_CODES = np.full(128, len(ALPHABET), np.int64)
_CODES[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))


def known_secrets(text: str) -> list[Span]:
    """Spans of the three known shapes: assignments to secret names, access keys and long hex digests."""
    lower = text.lower()
    spans: list[Span] = []
    if any(part in lower for part in ("passw", "secret", "token", "api")):  # a plain search is far cheaper than the pattern
        spans += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return spans + [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratios (random against ordinary) of each character given the one before.

    `cut` is the mean ratio per character from which a string counts as random.
    """

    ratios: np.ndarray
    cut: float

    def score(self, word: str) -> float:
        """Mean log-likelihood ratio per character; 0 for an empty string."""
        codes = _CODES[np.frombuffer(word.encode("ascii", "replace"), np.uint8) & 127]
        before = np.concatenate([[len(ALPHABET)], codes[:-1]])
        return float(self.ratios[before, codes].mean()) if len(codes) else 0.0


def _transitions(words: list[str]) -> np.ndarray:
    size = len(ALPHABET) + 1
    codes = _CODES[np.frombuffer(("\n" + "\n".join(words)).encode("ascii", "replace"), np.uint8) & 127]
    counts = np.bincount(codes[:-1] * size + codes[1:], minlength=size * size).reshape(size, size)
    alone = (counts.sum(0) + 0.1) / (counts.sum() + 0.1 * size)
    # where little is known of what follows a character, each character's own frequency counts
    return np.log((counts + 5 * alone) / (counts.sum(1, keepdims=True) + 5))


def random_strings(count: int, seed: int = 7) -> list[str]:
    """Labelled samples of the random class: keys as generators make them, in their usual alphabets."""
    rng = np.random.default_rng(seed)
    alphabets = [string.hexdigits[:16], string.ascii_lowercase + string.digits, string.ascii_letters + string.digits, ALPHABET]
    return ["".join(rng.choice(list(alphabets[i % 4]), int(rng.integers(20, 65)))) for i in range(count)]


def made_identifiers(words: list[str], count: int, seed: int = 7) -> list[str]:
    """Labelled samples of the ordinary class: names, paths and file names of 20 or more characters, of words and numbers."""
    rng = np.random.default_rng(seed)
    parts = sorted({word.lower() for word in words if word.isalpha() and len(word) < 20}) or ["name"]
    found = []
    for number in range(count):
        style = (str.lower, str.capitalize, str.upper)[int(rng.integers(3))]
        own = [str(rng.integers(10 ** int(rng.integers(1, 5))))]
        while sum(map(len, own)) < 20:
            own.append(style(parts[int(rng.integers(len(parts)))]))
        own.append(own.pop(0)) if rng.integers(2) else own.insert(1, own.pop(0))
        found.append(("_", "-", "/", "")[number % 4].join(own))
    return found


def train_secret_model(random: list[str], ordinary: list[str]) -> SecretModel:
    """Fit both Markov models from labelled samples.

    Of the ordinary words, only those too short to be judged count, as longer
    ones may be keys; identifiers made of them stand for the long ones.  The cut
    lies above 99.9 % of further made identifiers, and at half the random
    samples' mean ratio at least.
    """
    short = [word for word in ordinary if len(word) < 20]
    model = SecretModel(_transitions(random) - _transitions(short + made_identifiers(short, 4000)), 0.0)
    high = [model.score(word) for word in made_identifiers(short, 4000, seed=8)]
    cut = max(0.5 * float(np.mean([model.score(word) for word in random])), float(np.quantile(high, 0.999)))
    return SecretModel(model.ratios, cut)


def ordinary_words(texts: list[str]) -> list[str]:
    """Words of the texts without what the known shapes cover; long ones may still be keys of other shapes."""
    found: list[str] = []
    for text in texts:
        spans = known_secrets(text)
        found += [m[0] for m in re.finditer(r"[A-Za-z0-9+/_=-]{4,}", text) if not overlaps(spans, m.start(), m.end())]
    return found


def find_secrets(text: str, model: SecretModel) -> list[Span]:
    """Known shapes, and strings of 20 or more characters with letters and digits that look random."""
    spans = known_secrets(text)
    more: list[Span] = []
    for match in _CANDIDATE.finditer(text):
        word = match[0]
        if word.isalpha() or word.isdigit() or overlaps(spans, *match.span()):
            continue
        if any(c.isdigit() for c in word) and any(c.isalpha() for c in word) and model.score(word) >= model.cut:
            more.append(("random", match.start(), match.end()))
    return spans + more


def fit_on_documents(docs: DataFrame, sample_docs: int = 2000) -> SecretModel:
    """Train on made random strings and on the words of about `sample_docs` documents."""
    rows = hash_sample(docs.select("doc_id", "text"), "doc_id", sample_docs).select("text").collect()
    return train_secret_model(random_strings(4000), ordinary_words([row.text or "" for row in rows]))


def scan_documents(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add counts of known shapes, their digest, and all spans to each document.

    A missing text counts as empty: no spans, the digest of the empty string.
    Columns of the same names give way.
    """

    def start():
        def work(texts: list[str | None]) -> list[tuple]:
            rows = []
            for text in texts:
                spans = find_secrets(text or "", model)
                base = [span for span in spans if span[0] != "random"]
                counts = [sum(span[0] == kind for span in base) for kind in KINDS[:3]]
                rows.append((*counts, digest(join_spans(base, KINDS)), join_spans(spans, KINDS)))
            return rows

        return work

    return annotate(docs, "text", "n_assign long, n_access long, n_hex long, base_sha256 string, spans string", start)


def mask_secrets(docs: DataFrame, model: SecretModel, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in `text` by `mask`; overlapping secrets become one mask.  A missing text stays missing."""

    def start():
        def masked(text: str | None) -> str | None:
            parts, at = [], 0
            for _, begin, end in sorted(find_secrets(text or "", model), key=lambda span: span[1:]):
                if begin >= at:
                    parts += [text[at:begin], mask]
                at = max(at, end)
            return "".join([*parts, text[at:]]) if parts else text

        return lambda texts: [(masked(text),) for text in texts]

    return annotate(docs, "text", "text string", start)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of the `documents` table."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scan_documents(docs, fit_on_documents(docs)).drop("text")
