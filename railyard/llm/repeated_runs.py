"""Finds stretches of text that repeat a group of words over and over, and drops the repeats.

A run is a longest possible stretch of words in which words `period` apart are
identical, for its smallest such period.  The words of many texts are
compressed together into a grammar: the most frequent pair of neighbours
becomes a new symbol, again and again, until no pair repeats (Re-Pair).  Every
run then crosses the middle of some symbol, or a border between the symbols
that are left.  So only the surroundings of those places are searched, once for
each symbol, and what is found there holds wherever the symbol stands.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.llm.tables import add_columns, annotate
from railyard.llm.words import buffers, mix

#: Characters of text that are compressed together; a longer text is taken whole.
TOGETHER = 1 << 20
#: Shortest run in words, and how often it has to hold its period.
SHORTEST, TIMES = 24, 3
#: Longest period of the first search; each further search doubles it.
FIRST_PERIODS = SHORTEST // TIMES


@dataclass
class Places:
    """Where the symbols of a grammar stand: `rule` is the symbol, which joins words `start:middle` and `middle:end`."""

    rule: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def _chosen_pairs(rank: np.ndarray) -> np.ndarray:
    """Positions of the pairs to replace: those that outrank the pairs they overlap; of a row of equal ones, every other."""
    heads = np.concatenate([[0], np.flatnonzero(rank[1:] != rank[:-1]) + 1])
    own = np.concatenate([[0], rank[heads], [0]])
    best = np.flatnonzero((own[1:-1] > own[:-2]) & (own[1:-1] > own[2:]))
    size = (np.append(heads[1:], len(rank))[best] - heads[best] + 1) // 2
    return np.repeat(heads[best] - 2 * (np.cumsum(size) - size), size) + 2 * np.arange(size.sum())


def compress(words: np.ndarray, shortest: int = SHORTEST) -> tuple[np.ndarray, Places]:
    """Replace repeated pairs by new symbols until none is left.

    Returns where the remaining symbols start, and all places of the symbols
    that span at least `shortest` words.
    """
    symbols, starts = words.astype(np.int64), np.arange(len(words) + 1)
    fresh = np.ones(max(0, len(words) - 1), bool)
    next_symbol = int(words.max(initial=0)) + 1
    found = []
    while True:
        pairs = np.flatnonzero(fresh)
        _, kind, count = np.unique(symbols[pairs] * next_symbol + symbols[pairs + 1], return_inverse=True, return_counts=True)
        repeated = count[kind] > 1
        fresh[pairs[~repeated]] = False
        if not repeated.any():
            break
        # The more frequent pair wins; among equally frequent ones, the order is arbitrary but the same everywhere.
        ranks = (count.astype(np.uint64) << np.uint64(32)) | (mix(np.arange(len(count), dtype=np.uint64)) >> np.uint64(32))
        order = np.argsort(np.argsort(ranks)) + 1
        rank = np.zeros(len(fresh), np.int64)
        rank[pairs[repeated]] = order[kind[repeated]]
        left = _chosen_pairs(rank)
        symbols[left] = next_symbol + rank[left]
        next_symbol += len(count) + 1
        long = left[starts[left + 2] - starts[left] >= shortest]
        found.append((symbols[long], starts[long], starts[long + 1], starts[long + 2]))
        fresh[left] = True
        fresh[left[left > 0] - 1] = True
        if left[-1] == len(fresh) - 1:
            fresh = fresh[:-1]
            fresh = np.delete(fresh, left[:-1] + 1)
        else:
            fresh = np.delete(fresh, left + 1)
        symbols, starts = np.delete(symbols, left + 1), np.delete(starts, left + 1)
    columns = [np.concatenate(column) for column in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 4
    return starts[:-1], Places(*columns)


def _reach(words: np.ndarray, start: int, period: int, step: int) -> int:
    """How many words from `start` on, forwards or backwards, equal the word `period` further on."""
    total, size = 0, 64
    while True:
        if step > 0:
            a = words[start + total : start + total + size]
            b = words[start + total + period : start + total + size + period]
            same = a[: len(b)] == b
        else:
            low = max(0, start - total - size)
            same = (words[low : start - total] == words[low + period : start - total + period])[::-1]
        if len(same) < size or not same.all():
            return total + (len(same) if same.all() else int(np.argmin(same)))
        total, size = total + size, size * 2


def _smallest_period(words: np.ndarray, start: int, period: int) -> int:
    """The smallest period of a stretch that starts here and holds `period` at least twice."""
    rest, prime = period, 2
    while rest > 1:
        if rest % prime:
            prime = prime + 1 if prime * prime <= rest else rest
            continue
        rest //= prime
        shorter = period // prime
        if np.array_equal(words[start : start + period - shorter], words[start + shorter : start + period]):
            return _smallest_period(words, start, shorter)
    return period


def _repeated(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Those of the ascending positions `at` whose code stands at another one too, by code, then position."""
    order = np.argsort(codes[at])
    same = np.flatnonzero(np.diff(codes[at][order]) == 0)
    at = at[np.union1d(order[same], order[same + 1])]
    return at[np.argsort(codes[at], kind="stable")]


def _runs_near(words: np.ndarray, middles: np.ndarray, room: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs (start, end, period) that cross one of these places; `room` is the greatest length of a run there."""
    runs: set[tuple[int, int, int]] = set()
    codes, width, reach = words.astype(np.uint64), 1, FIRST_PERIODS
    middles = middles[room >= SHORTEST]
    room = room[room >= SHORTEST]
    while len(middles):
        while width < reach:  # codes[i] stands for the `width` words from i on
            codes = mix(codes[:-width] * np.uint64(3) + mix(codes[width:]))
            width *= 2
        opened = np.bincount(np.maximum(middles - TIMES * reach, 0), minlength=len(words) + 1)
        closed = np.bincount(np.minimum(middles + TIMES * reach, len(words)), minlength=len(words) + 1)
        order = _repeated(codes, np.flatnonzero(np.cumsum(opened - closed)[: len(codes)]))
        # A run's words come again after exactly one period, and not before.
        again = (codes[order[1:]] == codes[order[:-1]]) & (order[1:] - order[:-1] <= reach)
        first, period = order[:-1][again], (order[1:] - order[:-1])[again]
        back = np.lexsort((first, period))
        first, period = first[back], period[back]
        heads = np.ones(len(first), bool)
        heads[1:] = (first[1:] != first[:-1] + 1) | (period[1:] != period[:-1])
        done = (0, 0, 0)
        for start, step in zip(first[heads].tolist(), period[heads].tolist(), strict=True):
            if step == done[2] and start < done[1] - step:
                continue
            low = start - _reach(words, start, step, -1)
            high = start + _reach(words, start, step, 1) + step
            done = (low, high, step)
            if high - low >= TIMES * step:
                least = _smallest_period(words, low, step)
                if high - low >= max(SHORTEST, TIMES * least):
                    runs.add((low, high, least))
        wide = room > TIMES * reach
        middles, room, reach = middles[wide], room[wide], reach * 2
    return sorted(runs)


def _everywhere(runs: list[tuple[int, int, int]], places: Places) -> np.ndarray:
    """The runs, and what each symbol holds of them at all other places of the symbol, as rows (period, start, end)."""
    own = np.array(runs, np.int64).reshape(-1, 3)[:, [2, 0, 1]]
    if not len(own) or not len(places.rule):
        return own
    order = np.lexsort((places.start, places.rule))
    rule, start = places.rule[order], places.start[order]
    first = np.flatnonzero(np.diff(rule, prepend=-1))
    times = np.diff(np.append(first, len(rule)))
    by_middle = np.argsort(places.middle[order][first], kind="stable")
    first, times = first[by_middle], times[by_middle]
    middle, low, high = places.middle[order][first], start[first], places.end[order][first]
    found = [own]
    for period, begin, end in own.tolist():
        inside = slice(np.searchsorted(middle, begin, "right"), np.searchsorted(middle, end, "left"))
        a, b = np.maximum(low[inside], begin), np.minimum(high[inside], end)
        held = (b - a >= max(SHORTEST, TIMES * period)) & (times[inside] > 1)
        a, b, base, head, copies = a[held], b[held], low[inside][held], first[inside][held], times[inside][held]
        steps = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
        moved = start[np.repeat(head, copies) + steps] - np.repeat(base, copies)
        found.append(np.column_stack([np.full(len(moved), period), np.repeat(a, copies) + moved, np.repeat(b, copies) + moved]))
    return np.concatenate(found)


def _longest_only(runs: np.ndarray) -> np.ndarray:
    """Of the stretches (period, start, end) those that no other of the same period covers, each once."""
    runs = runs[np.lexsort((-runs[:, 2], runs[:, 1], runs[:, 0]))]
    kept, last, reach = [], -1, -1
    for number, (period, _, end) in enumerate(runs.tolist()):
        if period != last or end > reach:
            kept.append(number)
            last, reach = period, end
    return runs[kept]


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """All runs of several texts as rows (start, end, period), by start, then period.

    `words` holds the numbers of all texts' words, each text followed by a
    number that occurs nowhere else; text i starts at `first[i]`.
    """
    starts, places = compress(words)
    begins = np.zeros(len(words) + 1, bool)
    begins[first] = begins[first[1:] - 1] = True  # a text's start and its closing number aren't inside a run
    order = np.lexsort((places.start, places.rule))
    once = order[np.diff(places.rule[order], prepend=-1) != 0]  # the first place of each symbol
    starts = starts[~begins[starts]]
    middles = np.concatenate([starts, places.middle[once]])
    room = np.concatenate([np.diff(first)[np.searchsorted(first, starts, "right") - 1] - 1, places.end[once] - places.start[once]])
    runs = _longest_only(_everywhere(_runs_near(words, middles, room), places))
    return runs[np.lexsort((runs[:, 0], runs[:, 1]))][:, [1, 2, 0]]


def collapse_texts(texts: list[str | None]) -> list[tuple[list[dict[str, int]], str]]:
    """Per text its runs (start, length and period in words) and its words without the repeats, joined by spaces."""
    split = pc.ascii_split_whitespace(pa.array([text or "" for text in texts], pa.string()))
    flat = split.flatten()
    filled = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    counts = np.diff(np.concatenate([[0], np.cumsum(filled)])[split.offsets.to_numpy() - split.offsets[0].as_py()])
    flat = flat.filter(pa.array(filled))
    ends = np.cumsum(counts + 1)
    first = np.concatenate([[0], ends])
    words = np.empty(first[-1], np.int64)
    inside = np.ones(len(words), bool)
    inside[ends - 1] = False
    words[inside] = flat.dictionary_encode().indices.to_numpy()
    words[~inside] = len(flat) + np.arange(len(texts))
    runs = find_runs(words, first)
    opened, closed = (np.bincount(edge, minlength=len(words) + 1) for edge in (runs[:, 0] + runs[:, 2], runs[:, 1]))
    kept = np.cumsum(opened - closed)[:-1] == 0
    left = np.concatenate([[0], np.cumsum(kept & inside)])[first]
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), flat.filter(pa.array(kept[inside]))), " ").to_pylist()
    owner = np.searchsorted(first, runs[:, 0], "right") - 1
    own: list[list[dict[str, int]]] = [[] for _ in texts]
    for number, (start, end, period) in zip(owner.tolist(), runs.tolist(), strict=True):
        own[number].append({"start": start - int(first[number]), "length": end - start, "period": period})
    return list(zip(own, joined, strict=True))


def collapse_runs(documents: DataFrame, column: str = "text") -> DataFrame:
    """Add `runs`, an array of (start, length, period) in words, and `collapsed`, the text without the repeats.

    Words are runs of characters other than ASCII white space.  A run has at
    least 24 words and holds its period three times or more.  `collapsed` keeps
    a run's first period only and joins the words by single spaces.  A missing
    or blank text has no runs and an empty `collapsed`.  Repeated rows stay;
    columns of these names, in any case, give way.
    """

    def start():
        return lambda texts: [row for _, own in buffers(texts, TOGETHER) for row in collapse_texts(own)]

    return annotate(documents, column, "runs array<struct<start: long, length: long, period: long>>, collapsed string", start)


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document its number of runs, its most repetitive run, and digests of all runs and of the collapsed text.

    The most repetitive run has the greatest length for its period; of equal
    ones it is the first, then the one of the shortest period.
    """
    found = collapse_runs(documents.select("doc_id", "text"))
    # a/b > c/d is compared as a*d > c*b, so that no rounding decides.
    better = lambda x, y: (x["length"] * y["period"] > y["length"] * x["period"])
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda top, run: F.when(better(run, top), run).otherwise(top))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    digests = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return add_columns(
        digests,
        {
            "start": F.col("best.start"),
            "length": F.col("best.length"),
            "period": F.col("best.period"),
            "exponent_milli": F.expr("1000 * best.length div best.period"),
            "runs_sha256": F.col("runs_sha256"),
            "collapsed_sha256": F.col("collapsed_sha256"),
        },
    ).drop("best")
