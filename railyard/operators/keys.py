"""Dense surrogate keys 1..n over distinct rows, without a single-partition sort.

A global ``row_number()`` over an unpartitioned window moves every row to one
task.  Instead each distinct row is hashed into one of ``buckets`` numbering
buckets; rows are numbered inside their bucket in key order, and each bucket
gets an offset equal to the number of rows in the buckets before it.  The
offsets table has at most ``buckets`` rows, so broadcasting it is bounded.

Keys depend only on the data and ``buckets``: the same rows give the same keys
on every run and every cluster layout.  Hashing distinct rows spreads them
evenly, so no bucket is hot even when one value dominates the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Enough buckets that the numbering spreads over a large cluster; the offsets
# table has at most this many rows (a few hundred kilobytes).
DEFAULT_BUCKETS = 1 << 16


def dense_keys(
    df: DataFrame, key_columns: Sequence[str], key_name: str, buckets: int = DEFAULT_BUCKETS, repeated: bool = False
) -> DataFrame:
    """Add ``key_name`` (bigint 1..n) to ``df``, whose rows must be distinct on ``key_columns``.

    NULL is an ordinary value of a key column.  With ``repeated``, ``df`` has only
    the key columns and may repeat rows; they are dealt to their buckets first, so
    that one shuffle serves to drop repeats and to number the rest.
    """
    cols = [F.col(c) for c in key_columns]
    bucket = F.pmod(F.xxhash64(*[F.struct(c.isNull(), c) for c in cols]), F.lit(buckets)).cast("int")
    order = [c.asc_nulls_first() for c in cols]
    dealt = df.withColumn("_bucket", bucket)
    if repeated:
        dealt = dealt.repartition("_bucket").distinct()
    numbered = dealt.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    )
    sizes = dealt.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        numbered.join(F.broadcast(offsets), "_bucket")
        .withColumn(key_name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_bucket", "_local", "_offset")
    )
