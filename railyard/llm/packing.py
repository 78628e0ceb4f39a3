"""Packs tokenized documents into as few training sequences as it can.

Only the lengths matter for packing, and there are no more lengths than a
sequence has tokens.  So the cluster counts the pieces of each length, the
counts are packed in one place, and every piece then looks up its sequence by
its length and its number among the pieces of that length.
"""

from __future__ import annotations

import json
import math
import os
import zlib
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railyard.llm.tables import annotate, read_table, stored
from railyard.llm.words import buffers, hash_spans

#: Token that ends every document.
END = 0
#: Characters encoded at once; new words are added to the known ones once for each such part.
BUFFER = 1 << 20
#: UTF-8 bytes that begin a character other than white space, whatever follows them.
_WORD_START = np.ones(256, bool)
_WORD_START[[*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = False
#: How byte-level vocabularies of this kind split a text before they merge bytes.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_encoders: dict[str, WordEncoder] = {}


def read_vocabulary(path: str) -> tuple[dict[bytes, int], list[str]]:
    """Tokens of a byte-level tokenizer file as bytes with their ids, and its special tokens.

    Such files write each byte as one visible character: printable Latin-1
    bytes as themselves, the others in order from code point 256 on.
    """
    with open(path, encoding="utf-8") as file:
        data = json.load(file)
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in visible]
    as_byte = {chr(byte): byte for byte in visible} | {chr(256 + n): byte for n, byte in enumerate(hidden)}
    special = [token["content"] for token in data["added_tokens"]]
    return {bytes(map(as_byte.__getitem__, token)): n for token, n in data["model"]["vocab"].items() if token not in special}, special


class WordEncoder:
    """Encodes texts word by word with a byte-level tokenizer and remembers the words' ids.

    Such a tokenizer never joins characters across the front of a space that
    precedes a word, so the words' ids in order are the text's ids.
    """

    def __init__(self, path: str, limit: int = 400_000):
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        ranks, self._special = read_vocabulary(path)
        self._fast = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._bytes[list(ranks.values())] = [len(token) for token in ranks]
        self._limit = limit
        self._forget()

    def _forget(self) -> None:
        self._keys = np.empty(0, np.uint64)  # hashes of the known words, sorted
        self._first, self._size = np.empty(0, np.int64), np.empty(0, np.int64)  # their ids in the pool
        self._pool = np.empty(0, "<u4")

    def _learn(self, keys: np.ndarray, words: list[bytes], plain: np.ndarray) -> None:
        """Encode new words: plain ones in one go by the faster library, the rest one by one."""
        together = [word for word, simple in zip(words, plain.tolist(), strict=True) if simple]
        ids = np.array(self._fast.encode_ordinary(b"".join(together).decode()), "<u4")
        ends = np.searchsorted(np.cumsum(self._bytes[ids]), np.cumsum([len(word) for word in together])) + 1
        rest = [word.decode() for word, simple in zip(words, plain.tolist(), strict=True) if not simple]
        others = [np.array(encoding.ids, "<u4") for encoding in self._tokenizer.encode_batch(rest, add_special_tokens=False)]
        size, first = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        size[plain] = np.diff(ends, prepend=0)
        size[~plain] = [len(own) for own in others]
        first[plain] = np.cumsum(size[plain]) - size[plain]
        first[~plain] = len(ids) + np.cumsum(size[~plain]) - size[~plain]
        first += len(self._pool)
        self._pool = np.concatenate([self._pool, ids, *others])
        at = np.searchsorted(self._keys, keys)
        self._keys, self._first, self._size = (np.insert(old, at, new) for old, new in ((self._keys, keys), (self._first, first), (self._size, size)))

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Little-endian unsigned 32-bit ids of each text."""
        parts = [(text or "").encode("utf-8", "replace") for text in texts]
        buffer = b"".join(parts)
        if not buffer:
            return [self._pool[:0]] * len(texts)
        data = np.frombuffer(buffer, np.uint8)
        offsets = np.concatenate([[0], np.cumsum([len(part) for part in parts])])
        starts = np.flatnonzero((data[:-1] == 0x20) & _WORD_START[data[1:]])
        starts = np.union1d(starts, offsets[:-1][offsets[:-1] < len(data)])
        ends = np.append(starts[1:], len(data))
        keys, example, word = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self._keys) > self._limit:
            self._forget()
        new = np.ones(len(keys), bool)
        if len(self._keys):
            new = self._keys[np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)] != keys
        example = example[new]
        # Latin, Greek and Cyrillic words after a space, and no special token anywhere near
        plain = (data[starts[example]] == 0x20) & (np.maximum.reduceat(data, starts)[example] < 0xD5)
        plain &= not any(token.encode() in buffer for token in self._special)
        self._learn(keys[new], [buffer[a:b] for a, b in zip(starts[example].tolist(), ends[example].tolist(), strict=True)], plain)
        known = np.searchsorted(self._keys, keys)[word]
        size = self._size[known]
        before = np.concatenate([[0], np.cumsum(size)])
        ids = self._pool[np.repeat(self._first[known] - before[:-1], size) + np.arange(before[-1])]
        bounds = before[np.searchsorted(starts, offsets)]
        return [ids[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]


def cut(ids: np.ndarray, capacity: int) -> list[tuple[int, int, int, int]]:
    """Number, start, length and CRC-32 of each piece of a document; all but the first have `capacity` ids."""
    total = len(ids)
    first = total % capacity or capacity
    bounds = [0, *range(first, total + 1, capacity)] if total else []
    return [(n, a, b - a, zlib.crc32(ids[a:b].tobytes())) for n, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]


def tokenize_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """One row per piece: doc_id, piece, start, length and ids_crc32.

    A document's ids end with END, so a missing or empty text has that one.
    `tokenizer` is the path of a tokenizer file that every executor can read.
    """

    def start():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, WordEncoder(tokenizer))
        end = np.array([END], "<u4")

        def work(texts: list[str | None]) -> list[tuple]:
            return [
                ([dict(zip(("piece", "start", "length", "ids_crc32"), piece, strict=True)) for piece in cut(np.append(ids, end), capacity)],)
                for _, part in buffers(texts, BUFFER)
                for ids in encoder.encode(part)
            ]

        return work

    schema = "pieces array<struct<piece: int, start: long, length: long, ids_crc32: long>>"
    # every text has a piece; a plain inline would first filter by the number of pieces, and tokenize twice for it
    return annotate(docs.select("doc_id", "text"), "text", schema, start).select("doc_id", F.inline_outer("pieces"))


@dataclass
class Plan:
    """Places for pieces: `count` pieces of a length, from number `rank` on, go to the sequences from `sequence` on."""

    capacity: int
    sequences: int = 0
    slots: list[tuple[int, int, int, int]] = field(default_factory=list)  # length, rank, sequence, offset


def reduce_lengths(left: np.ndarray, used: np.ndarray, plan: Plan) -> None:
    """Fix the sets of one or two pieces that dominate all others with the same longest piece.

    A set dominates another if the other's pieces fit into the places of its
    own.  For the longest piece that holds for the partner that fills the
    sequence exactly; for the largest partner, if no two pieces fit beside it or
    no two that do are longer together; and for the piece alone, if none fits.
    """

    def fix(lengths: list[int], count: int) -> None:
        offset = 0
        for place, length in enumerate(lengths):
            step = count if lengths[0] == lengths[-1] and len(lengths) == 2 else 0
            plan.slots.append((length, int(used[length]) + place * step, plan.sequences, offset))
            offset += length
        for length in lengths:
            used[length] += count
            left[length] -= count
        plan.sequences += count

    for longest in range(plan.capacity, 0, -1):
        while left[longest]:
            free = plan.capacity - longest
            left[longest] -= 1
            others = np.flatnonzero(left[: free + 1])
            least = 2 * others[0] if len(others) and left[others[0]] > 1 else others[:2].sum()
            largest = int(others[-1]) if len(others) else 0
            pair_fits = len(others) > 0 and (left[others].sum() > 1) and least <= free
            triple = 3 * others[0] <= free if len(others) else False
            best_pair = 0
            if pair_fits and largest != free and not triple:
                sums = others[:, None] + others
                best_pair = int(sums[sums <= free].max(initial=0))
            left[longest] += 1
            if not largest:
                fix([longest], int(left[longest]))
            elif largest == free or not pair_fits or (not triple and best_pair <= largest):
                count = left[longest] // 2 if largest == longest else min(left[longest], left[largest])
                # beyond an exact fit, every fixed set can change what fits beside the next
                fix([longest, largest], int(count) if largest == free else 1 if pair_fits else int(count))
            else:
                break


def best_fit(left: np.ndarray, used: np.ndarray, plan: Plan) -> None:
    """Place the remaining pieces, longest first, each into the fullest sequence that has room."""
    open_runs: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of sequences, as first and count
    mask = 0
    for length in range(plan.capacity, 0, -1):
        while left[length]:
            room = mask >> length
            if room:
                free = length + (room & -room).bit_length() - 1
                first, count = open_runs[free].pop()
                if not open_runs[free]:
                    mask &= ~(1 << free)
            else:
                free, first, count = plan.capacity, plan.sequences, -(-int(left[length]) // (plan.capacity // length))
                plan.sequences += count
            placed = min(count, int(left[length]))
            plan.slots.append((length, int(used[length]), first, plan.capacity - free))
            used[length] += placed
            left[length] -= placed
            for rest, start, size in ((free - length, first, placed), (free, first + placed, count - placed)):
                if rest and size:
                    open_runs.setdefault(rest, []).append((start, size))
                    mask |= 1 << rest


def plan_packing(counts: dict[int, int], capacity: int) -> Plan:
    """Pack `counts[length]` pieces of each length: dominance first, then best fit for the remainder."""
    left = np.zeros(capacity + 1, np.int64)
    left[list(counts)] = list(counts.values())
    used, plan = np.zeros(capacity + 1, np.int64), Plan(capacity)
    reduce_lengths(left, used, plan)
    best_fit(left, used, plan)
    return plan


def number_pieces(pieces: DataFrame, rows_per_bucket: int = 100_000) -> DataFrame:
    """Add `rank`, each piece's number among the pieces of its length, from 0.

    Pieces are numbered within hash buckets and the buckets' sizes added up, so
    that no task sees all pieces of a common length.
    """
    buckets = math.ceil(max(pieces.count(), 1) / rows_per_bucket)
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)).cast("int"))
    sizes = dealt.groupBy("length", "bucket").count()
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    numbered = dealt.withColumn("number", F.row_number().over(own))
    return numbered.join(sizes, ["length", "bucket"]).withColumn("rank", F.col("before") + F.col("number") - 1).drop("bucket", "before", "number")


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add `sequence_id` and `offset` to each piece of at most `capacity` tokens.

    Only the number of pieces per length comes to the driver: `capacity` rows at most.
    """
    plan = plan_packing({row.length: row["count"] for row in pieces.groupBy("length").count().collect()}, capacity)
    slots = np.array(sorted(plan.slots), np.int64).reshape(-1, 4)
    keys = (slots[:, 0] << 48) + slots[:, 1]

    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (lengths.to_numpy() << 48) + ranks.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": slots[at, 2] + ranks.to_numpy() - slots[at, 1], "offset": slots[at, 3]})

    placed = number_pieces(pieces).withColumn("place", F.pandas_udf(place, "sequence_id long, offset long")("length", "rank"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Tokenize the documents once and pack their pieces."""
    return pack_pieces(stored(tokenize_pieces(docs, tokenizer, capacity)), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The whole `documents` table packed into sequences of 2048 tokens, tokenized by a public vocabulary."""
    return pack_documents(read_table(spark, folder, "documents"), default_tokenizer())


def default_tokenizer() -> str:
    """Byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
