"""Steps that must not sort, expand or shuffle whole tables, with small results worked out by hand."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from railyard.operators.keys import dense_keys
from railyard.plans import insights, normalize, outcomes, quality
from railyard.plans.analysis import ARRIVED, CLEAN_COLUMNS
from railyard.sources.schemas import TICKET_COLUMNS

TIMES = ["departure_time", "arrival_time", "actual_arrival_time", "time_of_purchase"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def first_aggregate(df) -> str:
    """The aggregation next to the input."""
    return [line for line in plan(df).splitlines() if "Aggregate(" in line][-1]


def texts(spark, columns, *rows):
    return spark.createDataFrame(list(rows), ", ".join(f"{c} string" for c in columns))


def test_stored_candidates_group_only_lines_that_may_repeat(spark):
    schema = ", ".join(f"{c} {'decimal(10,2)' if c == 'price' else 'date' if c.startswith('date') else 'int' if c in TIMES else 'string'}" for c in CLEAN_COLUMNS)
    empty = (None,) * (len(CLEAN_COLUMNS) - 1)
    lines = [("T1", *empty, False), ("T1", *empty, True), ("T2", *empty, False)]
    found = outcomes.stored_candidates(spark.createDataFrame(lines, f"{schema}, {ARRIVED} boolean"))
    assert sorted((r.transaction_id, r.reason) for r in found.collect()) == [("T1", "bad_price"), ("T2", "bad_price")]
    assert "_hash" in plan(found)


def test_service_conflicts_keep_one_row_per_ticket(spark):
    schema = "departure_station string, arrival_destination string, date_of_journey date, departure_time int, journey_status string, actual_arrival_time int, reason_for_delay string"
    rows = [("A", "B", None, 1, "Delayed", 5, None), ("a ", "B", None, 1, "DELAYED", 6, None), ("A", "C", None, 1, "On Time", 5, None)]
    found = quality.dq_service_conflicts(spark.createDataFrame(rows, schema))
    assert [tuple(r) for r in found.collect()] == [("A", "B", None, 1, 2, 1, 2, 0)]
    assert "Expand" not in plan(found)


def test_rule_sets_are_reconciled_without_a_sort(spark):
    columns = ["transaction_id", *insights.RECONCILED_COLUMNS]
    row = lambda key, last: (key, *["x"] * (len(columns) - 2), last)
    silver = texts(spark, columns, row("1", "Yes"), row("2", None), row("3", "No"), row("4", "No"), row("4", "No"))
    enriched = texts(spark, columns, row("1", "Yes"), row("2", "No"), row("4", "No"), row("5", "No"))
    # One table has purchase times in seconds, the other as text.
    silver, enriched = silver.withColumn("time_of_purchase", F.lit(60)), enriched.withColumn("time_of_purchase", F.lit("00:01:00"))
    found = insights.reconcile_rule_sets(silver, enriched)
    counts = {(r.measure, r.column_name): r.ids for r in found.collect() if r.ids}
    assert counts == {("only_warehouse", None): 1, ("only_analysis", None): 2, ("differs", "refund_request"): 1}
    assert "SortAggregate" not in plan(found)


def test_keys_of_repeated_rows_take_one_shuffle_of_the_rows(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None), (3, "c")], "a int, b string")
    once = dense_keys(rows.distinct(), ["a", "b"], "k", buckets=4)
    found = dense_keys(rows, ["a", "b"], "k", buckets=4, repeated=True)
    assert {tuple(r) for r in found.collect()} == {tuple(r) for r in once.collect()}
    assert not re.search(r"hashpartitioning\(a#", plan(found))


def test_journey_kinds_need_no_sort_of_the_tickets(spark):
    columns = [*normalize.KIND_TEXTS.values(), "journey_time_day_part"]
    rows = texts(spark, columns, ("A", "B", "Delayed", None, "Night"), ("a", "B", "Delayed", None, "Night"))
    kinds = normalize.journey_kinds(rows.withColumns({c: F.lit(1) for c in [*normalize.KIND_TIMES, "route_duration_minutes"]}))
    assert [(r.departure_station, r.tickets) for r in kinds.collect()] == [("A", 2)]
    assert "HashAggregate(" in first_aggregate(kinds)


def test_repeated_rows_are_found_by_hash(spark):
    row = tuple(f"v{i}" for i in range(len(TICKET_COLUMNS)))
    found = quality.dq_duplicate_rows(texts(spark, TICKET_COLUMNS, row, row, row[:-1] + (None,), row[:-2] + (None, "x")))
    assert [tuple(r) for r in found.collect()] == [row + (2,)]
    assert "_hash" in plan(found)


def test_duplicate_ids_fold_case_and_report_missing_ones(spark):
    silver = texts(spark, ["transaction_id"], ("a1",), ("A1 ",), ("b",), (None,))
    found = quality.dq_duplicate_id(silver)
    assert {tuple(r) for r in found.collect()} == {("A1 ", 2), (None, 1)}
    assert "_hash" in plan(found)


def test_ids_that_tickets_share_are_found_by_hash(spark):
    found = normalize.duplicate_ids(texts(spark, ["transaction_id"], ("a1",), ("A1 ",), ("b",), (None,)))
    assert [r.dup_id for r in found.collect()] == ["A1"]
    assert "_hash" in plan(found)


def test_label_domains_count_spellings_without_a_sort(spark):
    columns = quality.LABEL_DOMAIN_COLUMNS
    found = quality.dq_label_domains(texts(spark, columns, ("Online",) * len(columns), ("ONLINE ",) * len(columns), (None,) * len(columns)))
    assert {tuple(r) for r in found.collect()} == {(c, *v) for c in columns for v in (("ONLINE ", 2), (None, 1))}
    assert "HashAggregate(" in first_aggregate(found)


def test_standard_text_is_one_expression(spark):
    found = quality.standardize_text(texts(spark, TICKET_COLUMNS, tuple("oFF-peak day" for _ in TICKET_COLUMNS)))
    assert {found.first()[c] for c in quality.STANDARDIZED_COLUMNS} == {"Off-Peak Day"}
    assert plan(found).count("regexp_replace") < len(quality.STANDARDIZED_COLUMNS)
