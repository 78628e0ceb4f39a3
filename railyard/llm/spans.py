"""Spans found in texts and the digests that sum them up."""

from __future__ import annotations

import hashlib

#: Kind, start and end of a span, in code points, end exclusive.
Span = tuple[str, int, int]


def join_spans(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """`kind:start:end` of each span by start, then in the order of `kinds`, comma-joined."""
    ordered = sorted(spans, key=lambda span: (span[1], kinds.index(span[0]), span[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def digest(text: str) -> str:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes."""
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def overlaps(spans: list[Span], start: int, end: int) -> bool:
    """Whether any span shares a character with start:end."""
    return any(a < end and start < b for _, a, b in spans)
