"""Plan shape: no Python evaluation in the report plans, pruned scans, and no
full-table single-partition exchanges over ticket rows."""

import pytest

from railyard import jobs

REPORTS = ["bottleneck_routes", "revenue_breakdown", "route_scorecard", "dq_summary", "silver_quality_audit"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, name


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.ticket_volume(spark, sf001))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema
    for column in ("refund_request", "reason_for_delay", "time_of_purchase", "payment_method"):
        assert all(column not in line.split("ReadSchema")[1] for line in read_schema), column


@pytest.mark.parametrize("name", ["bottleneck_routes", "station_revenue", "dq_summary", "dq_duplicate_rows"])
def test_aggregation_is_partial_before_the_shuffle(spark, sf001, name):
    # Map-side partial aggregation collapses a hot key before any exchange.
    df = getattr(jobs, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_" in plan, name
    first_exchange = plan.find("Exchange hashpartitioning")
    assert first_exchange != -1
    assert plan.rfind("partial_") > first_exchange, name
