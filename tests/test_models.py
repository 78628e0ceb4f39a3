"""Invariants of the keyed models: dense keys, star schema, normalised tables
and the layered load."""

import pytest
from pyspark.sql import functions as F

from railyard import jobs
from railyard.operators.keys import dense_keys
from railyard.plans import star
from railyard.plans.layers import LOAD_STEPS, LayerBuild, LoadFailed, load_all_layers
from railyard.sources.store import TableStore


def _dense(df, key):
    n = df.count()
    keys = sorted(r[0] for r in df.select(key).collect())
    return keys == list(range(1, n + 1))


def test_dense_keys_do_not_depend_on_partitioning(spark):
    # Made-up keys with NULLs and a dominant value.
    base = spark.createDataFrame(
        [(i % 7 if i % 11 else None, f"v{i % 5}") for i in range(200)], "a int, b string"
    ).distinct()
    one = dense_keys(base.coalesce(1), ["a", "b"], "k", buckets=4)
    many = dense_keys(base.repartition(13), ["a", "b"], "k", buckets=4)
    assert _dense(one, "k")
    left = {(r.a, r.b): r.k for r in one.collect()}
    right = {(r.a, r.b): r.k for r in many.collect()}
    assert left == right


def test_star_schema(spark, sf001):
    fact = jobs.fact_tickets(spark, sf001)
    enriched = jobs.enrich_tickets(spark, sf001)
    assert fact.count() == enriched.count()
    store = TableStore(spark, sf001)
    for name, (attributes, key) in star.DIMENSIONS.items():
        dim = store.read(name)
        assert _dense(dim, key), name
        assert dim.select(*attributes).distinct().count() == dim.count(), name
        assert fact.filter(F.col(key).isNull()).count() == 0, name
    # Measures are the ticket's own: totals agree.
    totals = fact.agg(F.sum("net_revenue"), F.sum("price")).first()
    expected = enriched.agg(F.sum("net_revenue"), F.sum("price")).first()
    assert tuple(totals) == tuple(expected)


def test_normalised_tables(spark, sf001):
    audit = jobs.load_all_layers(spark, sf001)
    rows = {r.table_name: r for r in audit.collect()}
    assert [r[2] for r in LOAD_STEPS] == [r.table_name for r in audit.orderBy("step").collect()]
    assert all(r.status == "ok" for r in rows.values())
    store = TableStore(spark, sf001)
    silver = store.read("build_silver_tickets")
    valid = store.read("enforce_3nf_constraints")
    rejected = store.read("silver_rejected")
    assert valid.count() + rejected.count() == silver.count()
    routes, schedule = store.read("nf_routes"), store.read("nf_route_schedule")
    statuses, instances = store.read("nf_journey_status"), store.read("nf_journey_instance")
    transactions = store.read("nf_transactions")
    for df, key in [(routes, "route_id"), (schedule, "trip_id"), (statuses, "journey_status_id"), (instances, "journey_instance_id")]:
        assert _dense(df, key), key
    assert transactions.count() == valid.count()
    assert transactions.select("transaction_id").distinct().count() == transactions.count()
    used = transactions.select("journey_instance_id").distinct().count()
    assert used == instances.count()
    assert schedule.join(routes, "route_id", "left_anti").count() == 0
    assert rows["nf_transactions"].rows == transactions.count()


def test_rerun_gives_identical_tables(spark, sf001):
    first = {r[0]: r for r in jobs.nf_transactions(spark, sf001).collect()}
    instances_first = sorted(tuple(r) for r in jobs.nf_journey_instance(spark, sf001).collect())
    second = {r[0]: r for r in jobs.nf_transactions(spark, sf001).collect()}
    instances_second = sorted(tuple(r) for r in jobs.nf_journey_instance(spark, sf001).collect())
    assert first == second
    assert instances_first == instances_second


def test_sample_is_repeatable(spark, sf001):
    a = [tuple(r) for r in jobs.sample_silver(spark, sf001).collect()]
    b = [tuple(r) for r in jobs.sample_silver(spark, sf001).collect()]
    assert len(a) == 20 and a == b


def test_failed_step_stops_the_load_after_writing_the_audit(spark, sf001, scratch_dir):
    # A made-up station file without a station_name column makes step 2 fail.
    broken_stations = spark.createDataFrame([("YRK", "1", "2")], "code string, lat string, long string")
    store = TableStore(spark, sf001, root=scratch_dir)
    build = LayerBuild(store, jobs.typed_tickets(spark, sf001), broken_stations)
    with pytest.raises(LoadFailed):
        load_all_layers(spark, build)
    audit = {r.step: r.status for r in store.read("load_audit").collect()}
    assert audit[1] == "ok" and audit[2] == "failed"
    assert all(audit[step] == "skipped" for step in range(3, 10))
