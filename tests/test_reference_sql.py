"""Every job with reference SQL returns what the SQL states, on the smallest
tables and on the odd tables (nulls, repeated rows, repeated keys)."""

import pytest

from railyard import jobs
from railyard.plans.sql import available, reference_sql
from tests.compare import compare, duckdb_connection, run_reference

CORE_ON_ODD = [
    "analysis_clean",
    "enrich_tickets",
    "load_bronze_tickets",
    "build_silver_tickets",
    "dq_summary",
    "silver_quality_audit",
    "enforce_3nf_constraints",
    "reconcile_rule_sets",
    "dq_duplicate_rows",
    "dq_status_conflicts",
    "revenue_breakdown",
    "route_scorecard",
]


def _check(spark, data_dir, name):
    df = getattr(jobs, name)(spark, data_dir)
    rows = df.collect()
    names, ref = run_reference(duckdb_connection(data_dir), reference_sql(name))
    problems = compare(df.columns, rows, names, ref)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", ["analysis_clean", "enrich_tickets"] + available())
def test_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", CORE_ON_ODD)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)
