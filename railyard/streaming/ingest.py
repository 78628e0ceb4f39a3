"""Continuous ingest of ticket sales files into bronze, exactly once.

Files arriving in a landing folder are read as a stream of raw rows.  Each
micro-batch is typed by the same rules as the batch bronze load; accepted
rows go to the bronze table and rejected lines to quarantine with their first
failing column.  Each batch writes into its own ``batch_id=<n>`` folder with
overwrite, so a batch replayed after a restart replaces its own output
instead of adding to it; the streaming checkpoint records which files and
batches are done.  Together they give exactly-once results across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railyard.sources.schemas import RAW_TICKET_SCHEMA, TICKET_COLUMNS
from railyard.sources.tickets import accepted_rows, rejected_rows, typed_for_storage


def raw_ticket_stream(
    spark: SparkSession,
    landing_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_batch: int = 100,
    recursive: bool = False,
) -> DataFrame:
    """Raw ticket rows from Parquet files as they land in ``landing_dir``
    (and its sub-folders when ``recursive``)."""
    return (
        spark.readStream.schema(RAW_TICKET_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", str(recursive).lower())
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(landing_dir)
        .select(*TICKET_COLUMNS)
    )


def _write_batch(bronze_path: str, quarantine_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # The batch is typed once and kept for its two outputs (a batch is bounded).
        typed = typed_for_storage(batch).persist()
        try:
            rejected_rows(typed).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
            accepted_rows(typed).write.mode("overwrite").parquet(f"{bronze_path}/batch_id={batch_id}")
        finally:
            typed.unpersist()

    return write


def start_ingest(
    raw_stream: DataFrame, bronze_path: str, quarantine_path: str, checkpoint_path: str, available_now: bool = True
):
    """Start the ingest query; ``available_now`` processes what has landed, then stops."""
    writer = raw_stream.writeStream.foreachBatch(_write_batch(bronze_path, quarantine_path)).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, bronze_path: str) -> DataFrame:
    """The bronze table written by the stream (all batches)."""
    return spark.read.parquet(bronze_path).select(*TICKET_COLUMNS)
