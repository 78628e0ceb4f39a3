"""Mines hard negatives: for an anchor and a row of its label, the nearest rows of other labels that score a little lower.

Each search is a join by score threshold.  An anchor has windows of scores to
fill with its best rows.  Thresholds start where a sample of the rows suggests
that enough of them lie, and fall for the windows that stay open until these
are full or reach their lower end.

Within a join, a batch of rows forms an index by component that leaves out the
last components of a row if they cannot lift it over any threshold, whatever
the anchor.  Scores add up over the indexed components; a pair whose score
cannot reach the anchor's threshold, given the norms of what remains, is
dropped, and only the others are scored in full.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.llm.tables import stored
from railyard.llm.words import mix

#: Bytes of anchors that go to all executors at once; further anchors have their turn in further blocks.
BLOCK_BYTES = 1 << 25
#: Rows of the sample that sets the first thresholds.
SAMPLE_ROWS = 4096
#: Anchors and rows that are scored at once, and components that the index takes together.
ANCHORS_AT_ONCE, ROWS_AT_ONCE, STEP = 512, 8192, 8
#: Pairs that are scored in full at once.
PAIRS_AT_ONCE = 1 << 16
LOWEST, HIGHEST = -(1 << 62), 1 << 62

HITS = "anchor_id long, slot int, other_id long, score long"


@dataclass
class Block:
    """Some anchors with their windows: up to `highest`, down to `lowest`, one column per slot."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    highest: np.ndarray
    lowest: np.ndarray

    def take(self, rows: np.ndarray) -> Block:
        return Block(self.ids[rows], self.labels[rows], self.vectors[rows], self.highest[rows], self.lowest[rows])


def whole_vectors(vectors: DataFrame, column: str, scale: int = 256) -> Column:
    """The vectors as whole numbers, floor(scale * component); NULL if a component is missing or not finite."""
    sound = F.forall(column, lambda x: F.coalesce(~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < F.lit(float("inf"))), F.lit(False)))
    return F.when(sound, F.transform(column, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long")))


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(-1, width)
    matrix = np.zeros((len(sizes), width), np.int64)
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix


def best_hits(anchor: np.ndarray, slot: np.ndarray, other: np.ndarray, score: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the `count` best hits of each anchor and slot, and of the last one of each that has so many.

    Higher scores come first, then smaller ids.
    """
    order = np.lexsort((other, -score, slot, anchor))
    heads = np.flatnonzero((np.diff(anchor[order], prepend=-1) != 0) | (np.diff(slot[order], prepend=-1) != 0))
    place = np.arange(len(order)) - np.repeat(heads, np.diff(np.append(heads, len(order))))
    return order[place < count], order[place == count - 1]


def drop_copies(ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Numbers of the rows without those that have `count` equal ones with smaller ids; they can't be among the best."""
    weights = mix(np.arange(1, rows.shape[1] + 1, dtype=np.uint64))
    order = np.lexsort((ids, rows.astype(np.uint64) @ weights, labels))
    ahead, own = order[:-count], order[count:]
    return np.sort(np.concatenate([order[:count], own[(labels[own] != labels[ahead]) | (rows[own] != rows[ahead]).any(1)]]))


def pairs_above(anchors: np.ndarray, least: np.ndarray, rows: np.ndarray, allowed: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All allowed pairs (anchor number, row number, score) whose inner product is at least the anchor's `least`.

    Sums are first taken in floating point with room for rounding; the scores
    of the pairs that pass are exact.
    """
    order = np.argsort(-np.square(rows.astype(np.float64)).sum(0), kind="stable")  # heavy components first
    a, x = anchors[:, order].astype(np.float32), rows[:, order].astype(np.float32)
    cuts = np.append(np.arange(0, a.shape[1], STEP), a.shape[1])
    # Column k holds the norms of what follows the first k steps.
    rest_a, rest_x = (np.sqrt(np.stack([np.square(m[:, cut:], dtype=np.float64).sum(1) for cut in cuts], 1)) for m in (a, x))
    least_sum = least - 1 - 1e-5 * rest_a[:, 0] * rest_x[:, 0].max()
    # A row is indexed up to the step after which the rest alone can't lift it over any threshold.
    steps = np.minimum((rest_x * rest_a.max(0) >= least_sum.min()).sum(1), len(cuts) - 1)
    by_steps = np.argsort(-steps, kind="stable")
    x, rest_x, steps = x[by_steps], rest_x[by_steps], steps[by_steps]
    score = np.zeros((len(a), len(x)), np.float32)
    for number, (low, high) in enumerate(itertools.pairwise(cuts)):
        listed = np.searchsorted(-steps, -number)
        score[:, :listed] += a[:, low:high] @ x[:listed, low:high].T
    for number in np.unique(steps):
        own = slice(*np.searchsorted(-steps, [-number, 1 - number]))
        score[:, own] += np.outer(rest_a[:, number], rest_x[own, number])
    left, right = np.nonzero(score >= least_sum[:, None])
    right = by_steps[right]
    fit = allowed(left, right)
    left, right = left[fit], right[fit]
    exact = np.empty(len(left), np.int64)
    for start in range(0, len(left), PAIRS_AT_ONCE):
        part = slice(start, start + PAIRS_AT_ONCE)
        exact[part] = np.einsum("ij,ij->i", anchors[left[part]], rows[right[part]])
    passed = exact >= least[left]
    return left[passed], right[passed], exact[passed]


def search(block: Block, least: np.ndarray, below: np.ndarray, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, alike: bool, count: int) -> list[np.ndarray]:
    """The best rows for each window, of the anchor's label or (if not `alike`) of others, with least <= score < below.

    Returns columns: number of the anchor, slot, id and score.
    """
    found = [[np.empty(0, np.int64)] * 4]
    few = drop_copies(ids, labels, rows, count + 1)  # one more, as an anchor isn't its own partner
    ids, labels, rows = ids[few], labels[few], rows[few]
    for start in range(0, len(block.ids) if len(rows) else 0, ANCHORS_AT_ONCE):
        part = slice(start, start + ANCHORS_AT_ONCE)
        fit = lambda a, b, part=part: ((block.labels[part][a] == labels[b]) == alike) & (block.ids[part][a] != ids[b])
        left, right, score = pairs_above(block.vectors[part], least[part].min(1), rows, fit)
        left += start
        for slot in range(least.shape[1]):
            ok = (score >= least[left, slot]) & (score < below[left, slot]) & (score <= block.highest[left, slot])
            hits = [left[ok], np.full(ok.sum(), slot), ids[right[ok]], score[ok]]
            best, _ = best_hits(*hits, count)
            found.append([column[best] for column in hits])
    return [np.concatenate(columns) for columns in zip(*found, strict=True)]


def _join(rows: DataFrame, block: Block, least: np.ndarray, below: np.ndarray, alike: bool, count: int) -> DataFrame:
    """One threshold join of a block with all rows: the best `count` hits of each anchor and slot."""
    shared = rows.sparkSession.sparkContext.broadcast((block, least, below))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, least, below = shared.value
        least = least.copy()
        held = [np.empty(0, np.int64)] * 4
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids, labels = (part.column(n).to_numpy() for n in (0, 1))
                found = search(block, least, below, ids, labels, _matrix(part.column(2), block.vectors.shape[1]), alike, count)
                held = [np.concatenate(columns) for columns in zip(held, found, strict=True)]
                best, last = best_hits(*held, count)
                least[held[0][last], held[1][last]] = held[3][last]  # a full window takes only rows that are as good
                held = [column[best] for column in held]
        columns = [block.ids[held[0]], held[1].astype(np.int32), *held[2:]]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["anchor_id", "slot", "other_id", "score"])

    return _best(rows.mapInArrow(run, HITS), count)


def _best(hits: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _first_thresholds(block: Block, sample: tuple[np.ndarray, np.ndarray], share: float, alike: bool, count: int) -> np.ndarray:
    """For each window a score above which about three times the wanted rows lie, as far as a sample can tell."""
    labels, rows = sample
    least = block.lowest.copy()
    place = int(np.ceil(3 * count * share))
    for start in range(0, len(block.ids), ANCHORS_AT_ONCE):
        part = slice(start, start + ANCHORS_AT_ONCE)
        score = block.vectors[part].astype(np.float64) @ rows.astype(np.float64).T
        score[(labels == block.labels[part, None]) != alike] = -np.inf
        for slot in range(least.shape[1]):
            within = np.where(score <= block.highest[part, slot, None], score, -np.inf)
            if place < within.shape[1]:
                guess = -np.partition(-within, place, axis=1)[:, place]
                least[part, slot] = np.maximum(least[part, slot], np.where(np.isfinite(guess), guess, LOWEST).astype(np.int64))
    return least


def fill_windows(rows: DataFrame, block: Block, sample: tuple[np.ndarray, np.ndarray], share: float, alike: bool, count: int) -> DataFrame:
    """The `count` best rows of every window, or all if there are fewer, as (anchor_id, slot, other_id, score, rank)."""
    least = _first_thresholds(block, sample, share, alike, count)
    below = np.full(least.shape, HIGHEST)
    parts = []
    missing = np.full(least.shape, count)
    todo = np.arange(len(block.ids))
    at = {anchor: number for number, anchor in enumerate(block.ids.tolist())}
    while True:
        # A filled window is closed by a threshold that nothing reaches.
        wanted = np.where(missing[todo] > 0, least[todo], HIGHEST)
        parts.append(stored(_join(rows, block.take(todo), wanted, below[todo], alike, count)))
        for row in parts[-1].groupBy("anchor_id", "slot").count().toLocalIterator():
            missing[at[row.anchor_id], row.slot] -= row["count"]
        open_ones = (missing > 0) & (least > block.lowest)
        todo = np.flatnonzero(open_ones.any(1))
        if not len(todo):
            break
        missing[~open_ones] = 0
        below = least
        # Two steps at most lead from a first guess to the lower end.
        middle = least - 2 * np.abs(least) // 5
        least = np.where(open_ones, np.where(len(parts) == 1, np.maximum(middle, block.lowest), block.lowest), HIGHEST)
    hits = parts[0]
    for part in parts[1:]:
        hits = hits.unionByName(part)
    return _best(hits.drop("rank"), count)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """Hard negatives of each anchor and each of its positives.

    `vectors` has `vec_id`, `embedding` and `label`; `anchors` is a condition on
    `vec_id`.  Scores are inner products of the vectors as whole numbers.  An
    anchor's positives are its best `positives` other rows of the same label.
    The negatives of a positive are the best `negatives` rows of other labels
    that score at most as much as the positive and at least `percent` percent
    of it.  Ties go to the smaller id.  Returns `anchor_id`, `positive_id`,
    `rank` (from 1), `negative_id`, `positive_score` and `negative_score`.

    Rows with a missing id, label, vector or component, or one that is not
    finite, take no part.  Rows that share an id count as one, the least by
    label, then vector.  Shorter vectors are filled up with zeros.
    """
    spark = vectors.sparkSession
    sound = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), whole_vectors(vectors, "embedding").alias("vector")).alias("own"))
    rows = stored(sound.where("vec_id is not null and own.label is not null and own.vector is not null").groupBy("vec_id").agg(F.min("own").alias("own")).select("vec_id", "own.*"))
    total = rows.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width"), F.count_if(anchors).alias("anchors")).first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not total.anchors or not total.width:
        return spark.createDataFrame([], schema)
    share = min(1.0, SAMPLE_ROWS / total.rows)
    drawn = rows.select("label", "vector").sample(share, seed=7).toArrow()
    sample = (drawn["label"].to_numpy(), _matrix(drawn["vector"].combine_chunks(), total.width))
    blocks = -(-total.anchors * total.width * 8 // BLOCK_BYTES)
    results = []
    for number in range(blocks):
        own = rows.where(anchors & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number)).toArrow()
        if not len(own):
            continue
        ids, labels = own["vec_id"].to_numpy(), own["label"].to_numpy()
        matrix = _matrix(own["vector"].combine_chunks(), total.width)
        edge = np.full((len(ids), 1), HIGHEST)
        near = stored(fill_windows(rows, Block(ids, labels, matrix, edge, -edge), sample, share, True, positives))
        highest = np.full((len(ids), positives), LOWEST)
        at = {anchor: row for row, anchor in enumerate(ids.tolist())}
        for row in near.toLocalIterator():
            highest[at[row.anchor_id], row["rank"] - 1] = row.score
        # A positive with a score below zero has no window, as its lower end would be above the upper one.
        lowest = np.where(highest >= 0, -(-percent * np.maximum(highest, 0) // 100), HIGHEST)
        far = fill_windows(rows, Block(ids, labels, matrix, highest, lowest), sample, share, False, negatives)
        pairs = near.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
        results.append(far.join(pairs, ["anchor_id", "slot"]).select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    found = results[0]
    for part in results[1:]:
        found = found.unionByName(part)
    return found
