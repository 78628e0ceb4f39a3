"""Discount rates per ticket type and railcard, supplied by the analyst."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_discount_rates(spark: SparkSession, path: str) -> DataFrame:
    """(label, kind, rate) with rate the share of the full fare taken off."""
    return spark.read.parquet(path).select(
        F.col("label").cast("string"), F.col("kind").cast("string"), F.col("rate").cast("decimal(5,4)")
    )
