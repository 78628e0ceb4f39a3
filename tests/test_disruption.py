"""Made-up tickets with results worked out by hand."""

import datetime as dt
from decimal import Decimal

from railyard import jobs
from railyard.plans import disruption, quality

DAY = dt.date(2024, 3, 4)


def test_refund_claims_count_from_fifteen_minutes(spark):
    rows = [("A-B", "Delayed", 15, "Almost On Time", "Yes"), ("A-B", "Delayed", 15, "Almost On Time", None), ("A-B", "Delayed", 14, "Almost On Time", "Yes"), (None, "Delayed", 50, "Delayed", "Yes")]
    found = disruption.refund_claim_lag(spark.createDataFrame(rows, "route_name string, journey_status string, delay_minutes int, delay_severity string, refund_request string"))
    assert [tuple(row) for row in found.collect()] == [("A-B", "Almost On Time", 2, 1, 50.0)]


def test_incidents_run_over_midnight_and_end_after_the_gap(spark):
    late, next_day = 23 * 3600 + 1800, dt.date(2024, 3, 5)
    rows = [("A", "B", "Delayed", DAY, late, Decimal(5)), ("A", "B", "Delayed", DAY, late, None), ("A", None, "Cancelled", next_day, 1800, Decimal(2)), ("A", "B", "Delayed", next_day, 5401, None), ("A", "B", "On Time", next_day, 5000, None)]
    frame = spark.createDataFrame([(*row, "Weather") for row in rows], "departure_station string, arrival_destination string, journey_status string, date_of_journey date, departure_time int, revenue_at_risk decimal(10,2), reason_for_delay string")
    found = sorted(tuple(row)[2:] for row in disruption.disruption_incidents(frame).collect())
    assert found == [(DAY, late, next_day, 1800, 2, 3, Decimal("7.00")), (next_day, 5401, next_day, 5401, 1, 1, Decimal("0.00"))]


def test_map_joins_spellings_and_checks_coordinates(spark):
    tickets = spark.createDataFrame([("Swindon", "Delayed"), ("SWINDON", "On Time"), ("Nowhere", None)], "departure_station string, journey_status string")
    stations = spark.createDataFrame([("SWI", '"51.5"', " -1.7 ", "Swindon (Wilts)"), ("NOW", "x", "1", "nowhere")], "code string, lat string, long string, station_name string")
    found = sorted(tuple(row) for row in disruption.disruption_map(tickets, stations).collect())
    assert found == [("Swindon", 51.5, -1.7, 2, 1, 50.0), ("nowhere", None, None, 1, 0, 0.0)]


def test_timetable_load_compares_with_the_route(spark):
    rows = [("A", "B", DAY, 60, "On Time")] * 3 + [("A", "B", DAY, 120, "Delayed")]
    found = disruption.timetable_load(spark.createDataFrame(rows, "departure_station string, arrival_destination string, date_of_journey date, departure_time int, journey_status string"))
    assert sorted(tuple(row)[2:] for row in found.collect()) == [(60, 1, 3.0, 3, 1.5, 0.0), (120, 1, 1.0, 1, 0.5, 100.0)]


def test_savings_of_trains_just_beyond_a_threshold(spark):
    rows = [(15, Decimal("10.00"), Decimal("0.25")), (20, Decimal("10.00"), Decimal("0.25")), (60, Decimal("10.00"), Decimal("1.00")), (0, Decimal("10.00"), Decimal("0.00"))]
    frame = spark.createDataFrame(rows, "delay_minutes int, price decimal(10,2), compensation_factor decimal(3,2)")
    found = [tuple(row) for row in disruption.delay_threshold_savings(frame).orderBy("threshold").collect()]
    assert found == [(15, 2, Decimal(5), 1, Decimal("2.5"), 100 * 2.5 / 15), (30, 0, Decimal(0), 0, Decimal(0), 0.0), (60, 1, Decimal(10), 1, Decimal(5), 100 * 5 / 15)]
    assert [row.saving_pct for row in disruption.delay_threshold_savings(frame.limit(0)).collect()] == [None] * 3


def test_peak_windows_overlap(spark):
    rows = [("Weekday", 5 * 3600, "Off-Peak", Decimal(30)), ("Weekday", 9 * 3600, "Advance", Decimal(10)), ("Weekend", 5 * 3600, "Off-Peak", Decimal(30))]
    tickets = spark.createDataFrame(rows, "day_type string, departure_time int, ticket_type string, price decimal(10,2)")
    rates = spark.createDataFrame([("Off-Peak", "ticket_type", Decimal("0.25"))], "label string, kind string, rate decimal(5,4)")
    found = {row.start_hour: tuple(row)[1:] for row in disruption.peak_window_options(tickets, rates).collect()}
    assert len(found) == 21
    assert [round(value, 6) for value in found[5]] == [1, 50.0, 1, 10.0, 25.0]
    assert (found[6][0], found[6][2], found[10]) == (1, 0, (0, 0.0, 0, 0.0, 0.0))


def test_backtest_of_constant_revenue_has_no_error(spark):
    rows = [("A-B", DAY + dt.timedelta(days=day), Decimal("10.0000")) for day in range(40)] + [("A-B", dt.date(2027, 1, 1), Decimal("900.0000"))]
    found = disruption.forecast_backtest(spark.createDataFrame(rows, "route_name string, date_of_journey date, net_revenue decimal(14,4)"), days=7).collect()
    assert [(row.route_name, row.actual, round(row.forecast, 6), round(row.mean_abs_error, 6), row.naive_abs_error) for row in found] == [("A-B", Decimal(70), 70.0, 0.0, 0.0)]


def test_evidence_has_a_row_for_each_flagged_check(spark, sf001):
    silver = jobs.silver(spark, sf001)
    counts = {row.check_name: row["count"] for row in quality.dq_check_evidence(silver).groupBy("check_name").count().collect()}
    flagged = [quality.check_group(silver, group).groupBy("check_name").count() for group in quality.CHECK_GROUPS]
    assert counts == {row.check_name: row["count"] for group in flagged for row in group.collect()}
