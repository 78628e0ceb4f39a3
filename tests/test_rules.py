"""Boundary rows for both rule sets, derived by hand from the rules.

Each case departs and arrives at the given clock times with price 100.00 and
no refund request.  The rows are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row

from railyard.plans import analysis, warehouse
from railyard.sources.schemas import RAW_TICKET_SCHEMA
from railyard.sources.tickets import bronze_tickets, split_bronze
from railyard.sources.stations import clean_station_lookup

# case: (dep, arr, act, raw status)
CASES = {
    "E01": ("10:00:00", "11:00:00", "11:00:00", "Delayed"),
    "E02": ("10:00:00", "11:00:00", "11:14:00", "Delayed"),
    "E03": ("10:00:00", "11:00:00", "11:15:00", "Delayed"),
    "E04": ("10:00:00", "11:00:00", "11:30:00", "Delayed"),
    "E05": ("10:00:00", "11:00:00", "11:31:00", "Delayed"),
    "E06": ("10:00:00", "11:00:00", "12:00:00", "Delayed"),
    "E07": ("10:00:00", "11:00:00", "12:01:00", "Delayed"),
    "E08": ("10:00:00", "11:00:00", None, "Cancelled"),
    "E09": ("10:00:00", "11:00:00", None, "Delayed"),
    "E10": ("10:00:00", "11:00:00", "10:55:00", "Delayed"),
    "E11": ("22:50:00", "23:50:00", "00:10:00", "Delayed"),
    "E12": ("23:30:00", "00:30:00", "00:50:00", "Delayed"),
    "E13": ("08:00:00", "09:00:00", "09:20:00", "Delayed"),
    "E14": ("08:15:00", "09:15:00", "09:35:00", "Delayed"),
    "E15": ("10:00:00", "10:00:00", "10:00:00", "On Time"),
}

# case: (status, route min, actual min, delay, delay status, factor, score, net)
WAREHOUSE = {
    "E01": ("On Time", 60, 60, 0, "On Schedule", "0", "100", "100"),
    "E02": ("Delayed", 60, 74, 14, "Almost On Time", "0", "76.667", "100"),
    "E03": ("Delayed", 60, 75, 15, "Almost On Time", "0.25", "75", "75"),
    "E04": ("Delayed", 60, 90, 30, "Almost On Time", "0.5", "50", "50"),
    "E05": ("Delayed", 60, 91, 31, "Critical", "0.5", "48.333", "50"),
    "E06": ("Delayed", 60, 120, 60, "Critical", "1", "0", "0"),
    "E07": ("Delayed", 60, 121, 61, "Critical", "1", "0", "0"),
    "E08": ("Cancelled", 60, None, None, "Critical", "1", "100", "0"),
    "E09": ("Delayed", 60, None, None, "Critical", "1", "100", "0"),
    "E10": ("Delayed", 60, 55, -5, "Almost On Time", "0", "100", "100"),
    "E11": ("Delayed", 60, 1500, -1420, "Almost On Time", "0", "100", "100"),
    "E12": ("Delayed", 60, 60, 20, "Almost On Time", "0.25", "101.449", "75"),
    "E13": ("Delayed", 60, 80, 20, "Almost On Time", "0.25", "50", "75"),
    "E14": ("Delayed", 60, 80, 20, "Almost On Time", "0.25", "66.667", "75"),
    "E15": ("On Time", 1440, None, 0, "Critical", "0", None, "100"),
}

# case: (status, delay minutes, severity, factor, net, performance)
ANALYSIS = {
    "E01": ("On Time", 0, "On Schedule", "0", "100", "Good"),
    "E02": ("Delayed", 14, "Almost On Time", "0", "100", "Average"),
    "E03": ("Delayed", 15, "Almost On Time", "0.25", "75", "Average"),
    "E04": ("Delayed", 30, "Delayed", "0.5", "50", "Average"),
    "E05": ("Delayed", 31, "Heavily Delayed", "0.5", "50", "Poor"),
    "E06": ("Delayed", 60, "Heavily Delayed", "1", "0", "Poor"),
    "E07": ("Delayed", 61, "Critical Delay", "1", "0", "Poor"),
    "E08": ("Cancelled", 0, "On Schedule", "0", "100", "Poor"),
    "E09": ("On Time", 0, "On Schedule", "0", "100", "Good"),
    "E10": ("On Time", 0, "On Schedule", "0", "100", "Good"),
    "E11": ("On Time", 0, "On Schedule", "0", "100", "Good"),
    "E12": ("Delayed", 20, "Delayed", "0.25", "75", "Average"),
    "E13": ("Delayed", 20, "Delayed", "0.25", "75", "Average"),
    "E14": ("Delayed", 20, "Delayed", "0.25", "75", "Average"),
    "E15": ("On Time", 0, "On Schedule", "0", "100", "Good"),
}


def _raw(spark, cases):
    rows = []
    for case, (dep, arr, act, status) in cases.items():
        rows.append(
            Row(
                transaction_id=case,
                date_of_purchase="2024-03-01",
                time_of_purchase="09:00:00",
                purchase_type="Online",
                payment_method="Debit Card",
                railcard="None",
                ticket_class="Standard",
                ticket_type="Advance",
                price="100.00",
                departure_station="York",
                arrival_destination="Oxford",
                date_of_journey="2024-03-05",
                departure_time=dep,
                arrival_time=arr,
                actual_arrival_time=act,
                journey_status=status,
                reason_for_delay=None if status == "On Time" else "Signal Failure",
                refund_request="No",
            )
        )
    return spark.createDataFrame(rows, RAW_TICKET_SCHEMA)


def _lookup(spark):
    return clean_station_lookup(
        spark.createDataFrame(
            [("YRK", "1", "2", "York"), ("OXF", "1", "2", '"Oxford"')], "code string, lat string, long string, station_name string"
        )
    )


def _dec(v):
    return None if v is None else Decimal(v)


def test_warehouse_boundaries(spark):
    silver = {r.transaction_id: r for r in warehouse.build_silver(bronze_tickets(_raw(spark, CASES)), _lookup(spark)).collect()}
    assert set(silver) == set(CASES)
    for case, (status, route, actual, delay, dstatus, factor, score, net) in WAREHOUSE.items():
        r = silver[case]
        assert r.journey_status == status, case
        assert r.route_duration_minutes == route, case
        assert r.actual_duration_minutes == actual, case
        assert r.delay_duration_minutes == delay, case
        assert r.delay_status == dstatus, case
        assert r.compensation_factor == _dec(factor), case
        assert r.performance_score == _dec(score), case
        assert r.price_after_refund == _dec(net), case
        assert r.route_name == "From YRK To OXF"


def test_analysis_boundaries(spark):
    enriched = {r.transaction_id: r for r in analysis.enriched_from_raw(_raw(spark, CASES)).collect()}
    for case, (status, minutes, severity, factor, net, performance) in ANALYSIS.items():
        r = enriched[case]
        assert r.journey_status == status, case
        assert r.delay_minutes == pytest.approx(minutes), case
        assert r.delay_severity == severity, case
        assert r.compensation_factor == _dec(factor), case
        assert r.net_revenue == _dec(net), case
        assert r.journey_performance == performance, case


# case: (actual min, delay, delay status, factor, score, net) with wrap_midnight
WRAPPED = {
    "E01": (60, 0, "On Schedule", "0", "100", "100"),
    "E11": (80, 20, "Almost On Time", "0.25", "66.667", "75"),
    "E12": (80, 20, "Almost On Time", "0.25", "66.667", "75"),
    "E13": (80, 20, "Almost On Time", "0.25", "50", "75"),
    "E15": (None, 0, "On Schedule", "0", "100", "100"),
}


def test_wrap_midnight_option(spark):
    cases = {case: CASES[case] for case in WRAPPED}
    silver = {
        r.transaction_id: r
        for r in warehouse.build_silver(bronze_tickets(_raw(spark, cases)), _lookup(spark), wrap_midnight=True).collect()
    }
    for case, (actual, delay, dstatus, factor, score, net) in WRAPPED.items():
        r = silver[case]
        assert r.actual_duration_minutes == actual, case
        assert r.delay_duration_minutes == delay, case
        assert r.delay_status == dstatus, case
        assert r.compensation_factor == _dec(factor), case
        assert r.performance_score == _dec(score), case
        assert r.price_after_refund == _dec(net), case


def test_minute_boundaries_and_seconds(spark):
    # 11:00:59 -> 11:01:00 crosses one minute boundary but is 1/60 of an analysis minute.
    cases = {"S1": ("10:00:00", "11:00:59", "11:01:00", "Delayed")}
    silver = warehouse.build_silver(bronze_tickets(_raw(spark, cases)), _lookup(spark)).first()
    assert silver.delay_duration_minutes == 1
    enriched = analysis.enriched_from_raw(_raw(spark, cases)).first()
    assert enriched.delay_minutes == pytest.approx(1 / 60)


def test_bronze_quarantines_bad_fields(spark):
    # Made-up rows: a header line, an impossible date, a bad clock and a price with a currency sign.
    raw = _raw(spark, {"B1": ("10:00:00", "11:00:00", "11:00:00", "On Time")})
    bad = spark.createDataFrame(
        [
            tuple(["Transaction ID", "Date of Purchase", "Time of Purchase"] + ["x"] * 15),
            ("B2", "2024-02-30", "09:00", "Online", "Debit Card", "None", "Standard", "Advance", "5.00", "York",
             "Oxford", "2024-03-05", "10:00", "11:00", None, "Cancelled", None, "No"),
            ("B3", "2024-02-28", "7:5", "Online", "Debit Card", "None", "Standard", "Advance", "5.00", "York",
             "Oxford", "2024-03-05", "10:00", "11:00", None, "Cancelled", None, "No"),
            ("B4", "2024-02-28", " 7:05 ", "Online", "Debit Card", "None", "Standard", "Advance", "£5.00", "York",
             "Oxford", "2024-03-05", "10:00", "11:00", None, "Cancelled", None, "No"),
            ("B5", " 2024-02-28 ", "7:05", "Online", "Debit Card", "None", "Standard", "Advance", " -5.5 ", "York",
             "Oxford", "2024-03-05", "10:00", "11:00", "  ", "Cancelled", "", "No"),
        ],
        RAW_TICKET_SCHEMA,
    )
    accepted, rejected = split_bronze(raw.unionByName(bad))
    got = {r.transaction_id: r.rejected_column for r in rejected.collect()}
    assert got == {"Transaction ID": "date_of_purchase", "B2": "date_of_purchase", "B3": "time_of_purchase", "B4": "price"}
    ok = {r.transaction_id: r for r in accepted.collect()}
    assert set(ok) == {"B1", "B5"}
    assert ok["B5"].price == Decimal("-5.50")
    assert ok["B5"].time_of_purchase == 7 * 3600 + 5 * 60
    assert ok["B5"].date_of_purchase == dt.date(2024, 2, 28)
    assert ok["B5"].actual_arrival_time is None and ok["B5"].reason_for_delay is None
