"""The final dataset and the load reconciliation, on made-up lines with outcomes worked out by hand."""

import datetime
import decimal

from pyspark.sql import functions as F

from railyard import jobs
from railyard.plans import normalize, outcomes, warehouse
from railyard.sources.schemas import TICKET_COLUMNS
from railyard.sources.stations import clean_station_lookup
from railyard.sources.tickets import accepted_rows, typed_for_storage

GOOD = {
    "transaction_id": "T1", "date_of_purchase": "2024-01-01", "time_of_purchase": "08:00:00", "purchase_type": "Online",
    "payment_method": "Credit Card", "railcard": "Adult", "ticket_class": "Standard", "ticket_type": "Advance", "price": "10.00",
    "departure_station": "York", "arrival_destination": "Swindon", "date_of_journey": "2024-01-02", "departure_time": "09:00:00",
    "arrival_time": "10:00:00", "actual_arrival_time": "10:20:00", "journey_status": "Delayed", "reason_for_delay": "Weather", "refund_request": "Y",
}


def _lines(spark, changes):
    rows = [GOOD | {"transaction_id": f"T{n}"} | change for n, change in enumerate(changes)]
    return spark.createDataFrame([tuple(row[c] for c in TICKET_COLUMNS) for row in rows], ", ".join(f"{c} string" for c in TICKET_COLUMNS))


def test_each_reason_for_rejection(spark):
    changes = [
        ({}, None),
        ({"transaction_id": " \t"}, "missing_id"),
        ({"transaction_id": "nan", "price": "-1"}, "missing_id"),
        ({"price": "0.00"}, "bad_price"),
        ({"price": "£5", "date_of_journey": None}, "bad_price"),
        ({"date_of_journey": "2023-12-31"}, "bad_dates"),
        ({"date_of_purchase": "01/01/2024"}, "bad_dates"),
        ({"departure_station": "swindon "}, "bad_stations"),
        ({"arrival_destination": "N/a"}, "bad_stations"),
        ({"departure_station": "EDINBURGH", "arrival_destination": "Edinburgh waverley"}, "bad_stations"),
        ({"journey_status": "Late", "actual_arrival_time": "10:30:00"}, "bad_status"),
        ({"actual_arrival_time": None}, "missing_arrival"),
        ({"actual_arrival_time": "24:10:00", "journey_status": "ON TIME"}, "missing_arrival"),
        ({"actual_arrival_time": None, "journey_status": "cancelled"}, None),
        ({"transaction_id": "same"}, "duplicate_id"),
        ({"transaction_id": "same", "price": "11.00"}, "duplicate_id"),
        ({"transaction_id": "Same"}, None),
        ({"transaction_id": "once"}, None),
        ({"transaction_id": "once", "price": "0"}, "bad_price"),
    ]
    lines = _lines(spark, [change for change, _ in changes])
    # The same lines again, written in another way.
    again = lines.withColumns({c: F.upper(c) for c in ("journey_status", "departure_station", "ticket_type", "refund_request")}).withColumn("railcard", F.lit("adult\r"))
    expected = sorted([reason for _, reason in changes], key=str)
    for frame in (lines, lines.union(again).union(lines)):
        found = outcomes.reject_shared_ids(outcomes.final_candidates(frame)).collect()
        assert sorted([row.reason for row in found], key=str) == expected
    first = next(row for row in found if row.transaction_id == "T0")
    assert (first.ticket_type, first.refund_request, first.route_name, first.price) == ("Pre-Booked", "Yes", "York to Swindon", decimal.Decimal("10.00"))
    assert (first.actual_arrival_time, first.date_of_journey) == (37200, datetime.date(2024, 1, 2))


def test_final_tickets_and_rejects_are_stored(spark, sf001):
    final = jobs.final_tickets(spark, sf001)
    store = jobs.TableStore(spark, sf001)
    assert final.count() == final.select("transaction_id").distinct().count() > 1000
    assert store.read("final_rejects").count() + final.count() == store.read("final_candidates").count()
    assert store.read("final_rejects").filter("reason is null").count() == 0


def test_each_outcome_of_the_load(spark):
    changes = [
        {},
        {"price": "-2.50"},
        {"price": None},
        {"price": "1,250.00"},
        {"time_of_purchase": "7:5", "date_of_journey": "2024-02-30"},
        {"transaction_id": "  "},
        {"departure_station": None},
        {"departure_station": "SWINDON "},
        {"transaction_id": "same"},
        {"transaction_id": "SAME "},
        {"arrival_destination": "Atlantis"},
        {"departure_station": "Leeds"},  # listed twice, so silver has two rows of it
        {"arrival_time": None},
        {"journey_status": None, "actual_arrival_time": None},
        {"date_of_journey": "2027-06-01"},
        {"reason_for_delay": "x" * 101},
    ]
    stations = [("YRK", "York"), ("SWI", "Swindon"), ("LDS", "Leeds"), ("LD2", "LEEDS")]
    lookup = clean_station_lookup(spark.createDataFrame([(code, None, None, name) for code, name in stations], "code string, lat string, long string, station_name string"))
    typed = typed_for_storage(_lines(spark, changes))
    silver = warehouse.build_silver(accepted_rows(typed), lookup)
    found = {(row.stage, row.reason): (row.rows, float(row.value)) for row in outcomes.load_reconciliation(typed, lookup, normalize.duplicate_ids(silver)).collect()}
    assert found == {
        ("loaded", "loaded"): (3, 7.5),
        ("bronze", "price"): (1, 0.0),
        ("bronze", "time_of_purchase"): (1, 10.0),
        ("silver", "missing_id"): (1, 10.0),
        ("silver", "missing_station"): (1, 10.0),
        ("silver", "same_station"): (1, 10.0),
        ("silver_3nf", "duplicate_id"): (3, 30.0),
        ("silver_3nf", "unknown_station"): (1, 10.0),
        ("silver_3nf", "missing_schedule"): (1, 10.0),
        ("silver_3nf", "missing_status"): (1, 10.0),
        ("silver_3nf", "missing_journey_date"): (1, 10.0),
        ("silver_3nf", "too_long"): (1, 10.0),
    }


def test_outcomes_agree_with_the_stored_tables(spark, sf001):
    found = jobs.load_reconciliation(spark, sf001).collect()
    rows = lambda stage: sum(row.rows for row in found if row.stage == stage)
    build = jobs.layer_build(spark, sf001)
    assert sum(row.rows for row in found) == jobs.raw_tickets(spark, sf001).count()
    assert rows("loaded") == build.table("nf_transactions").count()
    assert rows("bronze") == build.table("bronze_quarantine").count()
