"""Hard negatives against scores of all pairs, on made-up vectors."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from railyard.llm import hard_negatives
from railyard.llm.hard_negatives import drop_copies, mine_hard_negatives, pairs_above

SCHEMA = "vec_id long, embedding array<float>, label int, other string"


def brute_force(rows, every):
    kept = {}
    for vec_id, vector, label, _ in rows:
        if None not in (vec_id, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            own = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
            kept[vec_id] = min(own, kept.get(vec_id, own))
    found = set()
    for anchor, (label, vector) in kept.items():
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, own[1])), other, own[0]) for other, own in kept.items() if other != anchor)
        for score, positive, _ in [row for row in scored if row[2] == label][:5]:
            fit = [row for row in scored if row[2] != label and 80 * -score <= 100 * -row[0] <= 100 * -score][:5]
            found |= {(anchor, positive, rank, row[1], -score, -row[0]) for rank, row in enumerate(fit, 1)}
    return found


def made_rows(chance, count, width, labels):
    centres = [[chance.gauss(0, 1) for _ in range(width)] for _ in range(4)]
    rows = []
    for vec_id in range(count):
        vector = [x + chance.gauss(0, 0.7) for x in chance.choice(centres)]
        rows.append((vec_id, [float(np.float32(x / 3)) for x in vector], chance.randrange(labels), "kept"))
    return rows


def test_negatives_equal_scores_of_all_pairs(spark, monkeypatch):
    chance = random.Random(6)
    rows = made_rows(chance, 300, 20, 3)
    rows += [(300 + n, rows[0][1], n % 2, None) for n in range(60)]  # many copies
    odd = [(None, [1.0], 1, None), (400, None, 1, None), (401, [1.0, None], 1, None), (402, [float("nan")], 1, None), (403, [1.0], None, None)]
    odd += [(410, [0.5, 0.5], 1, None), (420, [], 2, None), (7, [3.0] * 20, 0, None), rows[3], rows[3]]
    vectors = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    expected = brute_force(rows + odd, 10)
    find = lambda: [tuple(row) for row in mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()]
    found = find()
    assert set(found) == expected and len(found) == len(expected) > 300
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 20)  # poor first thresholds
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 3000)  # several blocks
    assert sorted(find()) == sorted(found)


def test_nothing_to_mine(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(1, [1.0], 1, ""), (10, [1.0], 1, "")], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_pairs_above_a_threshold():
    chance = np.random.default_rng(7)
    for least in (-500, 0, 300, 900):
        a, x = chance.integers(-20, 20, (30, 21)), chance.integers(-20, 20, (200, 21)) // np.arange(1, 22)
        left, right, score = pairs_above(a, np.full(30, least), x, lambda a, b: a != b)
        full = a @ x.T
        wanted = [(i, j, full[i, j]) for i, j in np.argwhere(full >= least) if i != j]
        assert sorted(zip(left, right, score)) == sorted(wanted)


def test_copies_beyond_the_first_are_dropped():
    rows = np.array([[1, 2], [1, 2], [3, 4], [1, 2], [1, 2]])
    assert drop_copies(np.array([5, 4, 3, 2, 1]), np.array([0, 0, 0, 0, 1]), rows, 2).tolist() == [1, 2, 3, 4]
