"""Aggregation helpers: rates, shares, completed label lists, crosstabs, top-k.

Shares of a total use a window over already-aggregated rows (one per group),
never over ticket rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as a double; NULL for a zero or NULL denominator."""
    return F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))


def rate_pct(condition: Column) -> Column:
    """Percentage of rows where ``condition`` is true (NULL counts as false)."""
    return pct(F.count_if(F.coalesce(condition, F.lit(False))), F.count(F.lit(1)))


def mean_pct(flag: Column) -> Column:
    """100 times the mean of a 0/1 flag."""
    return (F.avg(flag.cast("double")) * F.lit(100.0)).cast("double")


def share_of_total(df: DataFrame, value: str, name: str, partition: Sequence[str] = ()) -> DataFrame:
    """Add ``name`` = 100 * value / total of value over aggregated rows (per ``partition``)."""
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return df.withColumn(name, pct(F.col(value), F.sum(value).over(w)))


def label_frame(spark: SparkSession, column: str, labels: Sequence[str]) -> DataFrame:
    """A small frame of fixed labels with their display order."""
    schema = StructType([StructField(column, StringType(), False), StructField(f"_{column}_order", IntegerType(), False)])
    return spark.createDataFrame([(label, i) for i, label in enumerate(labels)], schema)


def complete_labels(aggregated: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """All ``labels`` in order, each with its aggregated values or NULL when absent."""
    frame = label_frame(aggregated.sparkSession, column, labels)
    return (
        F.broadcast(frame)
        .join(aggregated, column, "left")
        .orderBy(f"_{column}_order")
        .drop(f"_{column}_order")
    )


def top_k(df: DataFrame, k: int, by: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in the given order (planned as a bounded top-k)."""
    return df.orderBy(*by).limit(k)


def count_by(df: DataFrame, *keys: str, name: str = "tickets") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
