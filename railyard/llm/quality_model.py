"""Document quality by supervised subword embeddings.

Each hashed word, word pair and character n-gram has a learned vector.  A
document is the average of its vectors, and a softmax layer turns the average
into class probabilities.  Both layers are trained by numpy stochastic gradient
descent on a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.llm.tables import annotate, hash_sample, held_out, read_table
from railyard.llm.words import SPACED, buffers, mix, shingles, split_words

#: Number of vectors that n-grams are hashed to, and numbers kept for marks.
BUCKETS = 1 << 15
MARKS = 8
#: Characters whose n-grams are held at once; each takes about 200 bytes.
BUFFER = 1 << 18


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (MARKS + hashes % np.uint64(BUCKETS - MARKS)).astype(np.int32)


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of the texts: all buckets, and where each text's buckets begin.

    Words and word pairs, character n-grams of 3 and 4 bytes, and marks in place
    of n-grams whose only news is repetition: a word that repeats the one
    before, and a run of three words seen earlier in the text.
    """
    words = split_words(texts, SPACED, fold=False)
    owner = words.owner()
    data = np.frombuffer(words.buffer, np.uint8).astype(np.uint64)
    lengths = np.array([len((text or "").encode("utf-8", "replace")) + 1 for text in texts])
    byte_owner = np.repeat(np.arange(len(texts)), lengths)[: len(data)]
    again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])) + 1
    runs = shingles(words.hashes, 3) + owner[: max(0, len(owner) - 2)].astype(np.uint64)
    first = np.zeros(len(runs), bool)
    first[np.unique(runs, return_index=True)[1]] = True
    seen = np.flatnonzero(~first)
    pairs = shingles(words.hashes, 2)
    three = data[:-2] | data[1:-1] << np.uint64(8) | data[2:] << np.uint64(16)
    four = three[:-1] | data[3:] << np.uint64(24)
    parts = [
        (_buckets(words.hashes), owner),
        (_buckets(pairs), owner[: len(pairs)]),
        (_buckets(mix(three)), byte_owner[: len(three)]),
        (_buckets(mix(four)), byte_owner[: len(four)]),
        (np.ones(8 * len(again), np.int32), np.repeat(owner[again], 8)),
        (np.full(8 * len(seen), 2, np.int32), np.repeat(owner[seen], 8)),
        (np.zeros(len(texts), np.int32), np.arange(len(texts))),
    ]
    owners = np.concatenate([part[1] for part in parts])
    order = np.argsort(owners.astype(np.int32), kind="stable")
    return np.concatenate([part[0] for part in parts])[order], np.searchsorted(owners[order], np.arange(len(texts)))


@dataclass(frozen=True)
class QualityModel:
    """Vectors folded with the softmax layer: each bucket's pull towards class 1, and the bias."""

    pull: np.ndarray
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of class 1 for each text; an empty text has only the mark that every text has."""
        found = np.empty(len(texts))
        for at, part in buffers(texts, BUFFER):
            buckets, first = features(part)
            sums = np.add.reduceat(self.pull[buckets], first)
            found[at : at + len(part)] = sums / np.diff(np.append(first, len(buckets)))
        return 1 / (1 + np.exp(-(found + self.bias)))


def train(texts: list[str | None], labels: np.ndarray, size: int = 8, updates: int = 900, rate: float = 0.5, seed: int = 3) -> QualityModel:
    """Learn vectors and softmax weights by stochastic gradient descent, in about `updates` mini-batches of documents."""
    rng = np.random.default_rng(seed)
    rows: list[tuple[np.ndarray, np.ndarray]] = []
    for _, part in buffers(texts, BUFFER):
        buckets, first = features(part)
        for own in np.split(buckets, first[1:]):
            ids, counts = np.unique(own, return_counts=True)
            rows.append((ids, (counts / len(own)).astype(np.float32)))
    vectors = rng.normal(0, 0.1, (BUCKETS, size)).astype(np.float32)
    weights = rng.normal(0, 0.1, (size, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    targets = np.eye(2, dtype=np.float32)[labels]
    batch = 16
    epochs = -(-updates * batch // len(rows))
    steps = epochs * -(-len(rows) // batch)
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            ids = np.concatenate([rows[i][0] for i in chosen])
            shares = np.concatenate([rows[i][1] for i in chosen])
            first = np.cumsum([0, *(len(rows[i][0]) for i in chosen[:-1])])
            means = np.add.reduceat(vectors[ids] * shares[:, None], first)
            logits = means @ weights + bias
            chances = np.exp(logits - logits.max(1, keepdims=True))
            error = (chances / chances.sum(1, keepdims=True) - targets[chosen]) / len(chosen)
            now = rate * (1 - step / steps)
            pulls = np.repeat(error @ weights.T, np.diff(np.append(first, len(ids))), axis=0) * shares[:, None]
            weights -= now * means.T @ error
            bias -= now * error.sum(0)
            # a mean spreads a document's gradient over all its n-grams, so their vectors take larger steps
            np.add.at(vectors, ids, -now * 200 * pulls)
            step += 1
    return QualityModel((vectors @ (weights[:, 1] - weights[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def train_on_documents(docs: DataFrame, labels: DataFrame, sample_docs: int = 2500) -> QualityModel:
    """Train on about `sample_docs` documents that have a quality label of 0 or 1."""
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = hash_sample(known, "doc_id", sample_docs)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").orderBy("doc_id").collect()
    if not rows:
        raise ValueError("no labelled documents to learn from")
    return train([row.text for row in rows], np.array([row.quality for row in rows]))


def score_documents(docs: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """Add `score`, the chance of good quality, and `predicted`: 1 from `least` on, else 0.

    A missing text scores as an empty one.  Columns of the same names give way.
    """

    def start():
        return lambda texts: [(score, int(score >= least)) for score in model.score(texts).tolist()]

    return annotate(docs, "text", "score double, predicted int", start)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train_on_documents(docs.where(~held_out("doc_id")), read_table(spark, folder, "labels").where(~held_out("doc_id")))
    return score_documents(docs.withColumn("held_out", held_out("doc_id")), model).drop("text")
