"""Running gross sales per purchase date, kept current as ticket rows stream in.

Each streamed row is cleaned by the analysis rules (which look at one row at
a time) and its price added to its purchase date's total in Spark's state
store.  There is no watermark: rows that arrive weeks late still count.  The
state holds one entry per purchase date, so it stays small however many rows
arrive.  Every micro-batch rewrites the complete (small) totals table, so a
replayed batch after a restart leaves the same table; the checkpoint makes
each row count exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.plans.analysis import analysis_clean


def daily_sales_updates(raw_stream: DataFrame) -> DataFrame:
    clean = analysis_clean(raw_stream)
    return (
        clean.filter(F.col("date_of_purchase").isNotNull())
        .groupBy("date_of_purchase")
        .agg(F.sum("price").cast("decimal(24,2)").alias("sales"))
    )


def start_daily_sales(updates: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_path)

    writer = (
        updates.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_daily_sales(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select("date_of_purchase", "sales")
