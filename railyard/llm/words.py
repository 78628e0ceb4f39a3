"""Vectorised word splitting and hashing over many texts at once.

Texts are joined into one UTF-8 buffer, so that numpy finds all words and
their 64-bit hashes in a few passes instead of one Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

#: Bytes per buffer; a longer text gets a buffer of its own.
BUFFER_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def byte_class(separators: Iterable[int]) -> np.ndarray:
    """Table of 256 flags: whether a UTF-8 byte belongs to a word."""
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Words are runs without space, tab, line feed, vertical tab, form feed or carriage return.
SPACED = byte_class([0x20, *range(0x09, 0x0E)])
#: Words are runs of ASCII letters, ASCII digits and non-ASCII characters.
ALPHANUMERIC = byte_class([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(max(size, BUFFER_BYTES * 2), base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """Words of some texts: `first[i]:first[i + 1]` are the words of text i."""

    buffer: bytes
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def owner(self) -> np.ndarray:
        """Text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; equal spans have equal hashes wherever they stand."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def split_words(texts: list[str | None], table: np.ndarray, fold: bool = True) -> Words:
    """Words of the texts, with A-Z lower-cased if `fold`; a missing text has none."""
    parts = [(text or "").encode("utf-8", "replace") for text in texts]
    buffer = b"\n".join(parts)
    buffer = buffer.lower() if fold else buffer
    data = np.frombuffer(buffer, np.uint8)
    flags = np.zeros(len(data) + 2, np.int8)
    flags[1:-1] = table[data]
    edges = np.flatnonzero(np.diff(flags))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum([len(part) + 1 for part in parts])])
    return Words(buffer, np.searchsorted(starts, offsets), starts, ends, hash_spans(data, starts, ends))


def buffers(texts: Iterable[str | None], size: int = BUFFER_BYTES) -> Iterator[tuple[int, list[str | None]]]:
    """Consecutive texts in lists of about `size` characters, each with the number of its first text."""
    held: list[str | None] = []
    at = chars = 0
    for number, text in enumerate(texts):
        held.append(text)
        chars += len(text or "") + 1
        if chars >= size:
            yield at, held
            held, chars, at = [], 0, number + 1
    if held:
        yield at, held


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of `width` consecutive words, given the words' hashes."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = hashes[:count].copy()
    for step in range(1, width):
        total = total * _BASE + hashes[step : step + count]
    return mix(total)
