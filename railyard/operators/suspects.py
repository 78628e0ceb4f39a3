"""Finds the rows that may match a set of keys, without a shuffle.

The keys are hashed into a bitmap of fixed size.  It goes to every executor as
a small table of 64-bit words, so the cost doesn't grow with the keys.  A row
whose bit isn't set surely has none of the keys; only the others need a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of the bitmap: 16 million bits, 4 MB on each executor.
WORDS = 1 << 18


def _word(key: Column) -> Column:
    return F.pmod(F.shiftright(F.xxhash64(key), 6), F.lit(WORDS)).cast("int")


def _bit(key: Column) -> Column:
    return F.xxhash64(key).bitwiseAND(F.lit(63)).cast("int")


def mark_suspects(rows: DataFrame, key: Column, keys: DataFrame, column: str, flag: str) -> DataFrame:
    """Add ``flag``: false only if ``key`` surely isn't among the values of ``column`` in ``keys``."""
    bits = keys.groupBy(_word(F.col(column)).alias("_word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), _bit(F.col(column)))).alias("_bits"))
    marked = rows.join(F.broadcast(bits), _word(key) == F.col("_word"), "left")
    found = F.coalesce(F.call_function("getbit", F.col("_bits"), _bit(key)) == 1, F.lit(False))
    return marked.select(*[rows[c] for c in rows.columns], found.alias(flag))


def mark_members(rows: DataFrame, key: Column, keys: DataFrame, column: str, flag: str) -> DataFrame:
    """Add ``flag``: whether ``key`` is among the values of ``column`` in ``keys``, which are distinct.

    With few keys, the bitmap settles nearly all rows where they are; only the
    rows that it can't settle are joined."""
    marked = mark_suspects(rows.withColumn("_key", key), F.col("_key"), keys, column, flag)
    suspects = marked.filter(F.col(flag)).drop(flag)
    members = keys.select(F.col(column).alias("_member"))
    joined = suspects.join(members, F.col("_key") == F.col("_member"), "left").withColumn(flag, F.col("_member").isNotNull())
    return marked.filter(~F.col(flag)).unionByName(joined.drop("_member")).drop("_key")


def maybe_repeated(rows: DataFrame, keys: Sequence[Column], flag: str) -> DataFrame:
    """Add ``flag``: false only if surely no other row has the same ``keys``.

    Only the keys' hashes are shuffled, so where few rows repeat, the others need
    no shuffle of their own.  ``rows`` are read twice."""
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    repeated = hashed.groupBy(F.col("_hash").alias("_repeated")).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
    return mark_suspects(hashed, F.col("_hash"), repeated.select("_repeated"), "_repeated", flag).drop("_hash")
