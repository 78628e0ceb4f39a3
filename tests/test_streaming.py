"""Streaming jobs give the batch results, exactly once across restarts."""

from railyard import jobs
from railyard.plans import reports
from railyard.sources.tickets import read_ticket_sales
from railyard.streaming import ingest
from tests.compare import compare


def test_ingest_matches_batch_and_survives_restart(spark, sf001, scratch_dir):
    raw = read_ticket_sales(spark, f"{sf001}/ticket_sales.parquet")
    landing = f"{scratch_dir}/landing"
    pieces = raw.randomSplit([1.0, 1.0, 1.0], seed=7)
    pieces[0].write.parquet(f"{landing}/batch-0")
    bronze_path, quarantine_path, checkpoint = f"{scratch_dir}/bronze", f"{scratch_dir}/q", f"{scratch_dir}/cp"
    stream = ingest.raw_ticket_stream(spark, landing, max_files_per_batch=1, recursive=True)
    ingest.start_ingest(stream, bronze_path, quarantine_path, checkpoint).awaitTermination()
    # Restart after more files arrive, and once more with nothing new.
    pieces[1].write.parquet(f"{landing}/batch-1")
    pieces[2].write.parquet(f"{landing}/batch-2")
    for _ in range(2):
        stream = ingest.raw_ticket_stream(spark, landing, max_files_per_batch=1, recursive=True)
        ingest.start_ingest(stream, bronze_path, quarantine_path, checkpoint).awaitTermination()
    streamed = ingest.read_ingested(spark, bronze_path)
    batch = jobs.bronze(spark, sf001)
    problems = compare(streamed.columns, streamed.collect(), batch.columns, [tuple(r) for r in batch.collect()])
    assert not problems, problems


def test_stream_daily_sales_matches_daily_sales(spark, sf001):
    streamed = jobs.stream_daily_sales(spark, sf001)
    again = jobs.stream_daily_sales(spark, sf001)
    batch = reports.daily_sales(jobs.enrich_tickets(spark, sf001)).select("date_of_purchase", "sales")
    expected = [tuple(r) for r in batch.collect()]
    assert not compare(streamed.columns, streamed.collect(), batch.columns, expected)
    assert not compare(again.columns, again.collect(), batch.columns, expected)


def test_stream_ticket_ingest_job(spark, sf001):
    streamed = jobs.stream_ticket_ingest(spark, sf001)
    batch = jobs.bronze(spark, sf001)
    assert not compare(streamed.columns, streamed.collect(), batch.columns, [tuple(r) for r in batch.collect()])
