"""Hand-made rows for cases that the generated tables do not hold."""

import datetime
import os
import shutil

from pyspark.sql import functions as F

from railyard import jobs
from railyard.functions.text import proper_case
from railyard.plans.insights import forecast_revenue
from railyard.plans.reports import disruption_heatmap
from railyard.sources.tickets import accepted_rows, rejected_rows, typed_for_storage


def test_typed_fields_with_a_line_end_go_to_quarantine(spark, sf001):
    one = spark.read.parquet(f"{sf001}/ticket_sales.parquet").where("price = '10.00' OR price RLIKE '^[0-9]+[.][0-9]{2}$'")
    good = accepted_rows(typed_for_storage(one)).select("transaction_id").limit(1).first()[0]
    row = one.where(F.col("transaction_id") == good).limit(1)
    for column in ("departure_time", "date_of_journey", "price"):
        for end in ("\r", "\n"):
            typed = typed_for_storage(row.withColumn(column, F.concat(column, F.lit(end))))
            assert (accepted_rows(typed).count(), rejected_rows(typed).count()) == (0, 1), (column, end)


def test_proper_case_is_stable(spark):
    once = spark.createDataFrame([("ßeta lane",)], "name string").select(proper_case(F.col("name")).alias("name"))
    assert once.first()[0] == once.select(proper_case(F.col("name"))).first()[0] == "ßeta Lane"


def test_proper_case_keeps_accents_with_their_letter(spark):
    # The lower case of İ is an i with a dot of its own.
    names = spark.createDataFrame([("XİA road",), ("e\u0301cole-nord",), ("OFF-peak 2nd",)], "name string")
    once = names.select(proper_case(F.col("name")).alias("name"))
    found = [row.name for row in once.collect()]
    assert found == [row.name for row in once.select(proper_case(F.col("name")).alias("name")).collect()]
    assert found == ["Xi\u0307a Road", "E\u0301cole-Nord", "Off-Peak 2Nd"]


def test_heatmap_counts_ids_of_a_cell_with_rows(spark):
    rows = [("Monday", "Morning", "Delayed", None), ("Friday", "Night", "Delayed", "TK1"), ("Friday", "Night", "Cancelled", None)]
    cells = disruption_heatmap(spark.createDataFrame(rows, "day_name string, time_of_day string, journey_status string, transaction_id string")).collect()
    found = {(row.day_name, row.time_of_day): row.tickets for row in cells}
    assert len(found) == 28
    assert (found["Monday", "Morning"], found["Friday", "Night"], found["Sunday", "Night"]) == (0, 1, None)


def test_forecast_starts_after_the_last_journey_of_any_route(spark):
    rows = [("A-B", datetime.date(2024, 3, 4), 10.0), (None, datetime.date(2024, 3, 10), 5.0)]
    result = forecast_revenue(spark.createDataFrame(rows, "route_name string, date_of_journey date, net_revenue double"), days=2).orderBy("forecast_date").collect()
    assert [(row.forecast_date, row.forecast) for row in result] == [(datetime.date(2024, 3, 11), 10.0), (datetime.date(2024, 3, 12), 10.0)]


def test_stream_reads_a_table_of_many_files(spark, sf001, scratch_dir):
    source = f"{scratch_dir}/tables"
    spark.read.parquet(f"{sf001}/ticket_sales.parquet").repartition(3).write.parquet(f"{source}/ticket_sales.parquet")
    shutil.copy(os.path.join(sf001, "station_codes.parquet"), source)
    assert jobs.stream_ticket_ingest(spark, source).count() == jobs.load_bronze_tickets(spark, source).count() > 0
