"""Stored tables: writes that fail, loads that stop, and what a job rebuilds."""

import os

import pytest
from pyspark.sql import functions as F

from railyard import jobs
from railyard.operators.suspects import mark_suspects
from railyard.plans import layers, normalize
from railyard.plans.layers import LOAD_STEPS, LayerBuild, LoadFailed, load_all_layers
from railyard.sources.store import TableStore, input_version


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_a_write_that_stops_half_way_leaves_the_last_table(spark, scratch_dir):
    store = TableStore(spark, "made-up", root=scratch_dir)
    before = store.write(spark.range(10), "numbers")
    broken = spark.range(0, 1000, 1, 4).withColumn("x", F.when(F.col("id") == 999, F.raise_error(F.lit("stopped"))).otherwise(F.lit(1)))
    with pytest.raises(Exception, match="stopped"):
        store.write(broken, "numbers")
    # As if the job was killed after its last file, but before it named the version.
    spark.range(5).write.parquet(f"{store.path('numbers')}/version=killed")
    assert store.read("numbers").count() == 10
    store.write(spark.range(20), "numbers")
    assert (before.count(), store.read("numbers").count()) == (10, 20)  # earlier readers keep their version
    with pytest.raises(LookupError):
        store.read("letters")


def test_version_follows_files_in_folders(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "sales", "part")
    os.makedirs(folder)
    file = os.path.join(folder, "a.csv")
    found = []
    for text, time in (("ab", 1_000_000_000), ("cd", 1_000_000_060)):
        with open(file, "w") as out:
            out.write(text)
        os.utime(file, (time, time))
        os.utime(folder, (1, 1))
        found += [input_version(spark, os.path.join(scratch_dir, "sales")) for _ in range(2)]
    assert found[0] == found[1] != found[2] == found[3]


def _build(spark, data_dir, root):
    parts = [input_version(spark, path(data_dir)) for path in (jobs.ticket_sales_path, jobs.station_codes_path)]
    return LayerBuild(TableStore(spark, data_dir, root=root), jobs.typed_tickets(spark, data_dir), jobs.raw_stations(spark, data_dir), "2025-01-01", *parts)


def test_a_stopped_load_goes_on_where_it_stopped(spark, sf001, scratch_dir, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    tables = [table for _, _, table in LOAD_STEPS]
    build = _build(spark, sf001, scratch_dir + "/stopped")
    with monkeypatch.context() as patch:
        patch.setattr(normalize, "nf_route_schedule", stop)
        with pytest.raises(LoadFailed):
            load_all_layers(spark, build)
    audit = load_all_layers(spark, _build(spark, sf001, scratch_dir + "/stopped"))
    assert [row.status for row in audit.orderBy("step").collect()] == ["ok"] * 9
    assert [len(build.store.entries(table)) for table in tables] == [1] * 9
    clean = _build(spark, sf001, scratch_dir + "/clean")
    load_all_layers(spark, clean)
    for table in tables:
        assert _rows(build.store.read(table)) == _rows(clean.store.read(table)), table
    load_all_layers(spark, clean)  # a finished load starts over
    assert [len(clean.store.entries(table)) for table in tables] == [2] * 9


def test_a_table_is_rebuilt_alone(spark, sf001, scratch_dir):
    build = _build(spark, sf001, scratch_dir)
    build.refresh("nf_transactions")
    count = lambda: {table: len(build.store.entries(table)) for table in layers.BUILDERS}
    before = count()
    assert set(before.values()) == {0, 1}
    build.refresh("nf_transactions")
    assert count() == before | {"nf_transactions": 2}


def test_only_rows_that_may_share_an_id_are_joined(spark):
    keys = spark.range(0, 1000, 10).select(F.col("id").cast("string").alias("key"))
    rows = spark.range(1000).select(F.col("id").cast("string").alias("own")).unionByName(spark.createDataFrame([(None,)], "own string"))
    marked = mark_suspects(rows, F.col("own"), keys, "key", "maybe")
    found = {row.own for row in marked.filter("maybe").collect()}
    assert marked.count() == 1001 and found >= {str(n) for n in range(0, 1000, 10)} and len(found) < 110


def test_shared_ids_ignore_case_and_trailing_spaces(spark, sf001):
    ids = ["A1", "a1  ", " A1", "B2", None, None]
    # Made-up ids on rows that are valid otherwise.
    row = jobs.layer_build(spark, sf001).table("enforce_3nf_constraints").first().asDict()
    silver = spark.createDataFrame([row | {"transaction_id": own} for own in ids], jobs.silver(spark, sf001).schema)
    lookup = jobs.layer_build(spark, sf001).table("load_station_lookup")
    found = [(r.transaction_id, r.reject_reason) for r in normalize.constraint_reasons(silver, lookup).collect()]
    assert sorted(found, key=str) == sorted([("A1", "duplicate_id"), ("a1  ", "duplicate_id"), (" A1", None), ("B2", None)] + [(None, "duplicate_id")] * 2, key=str)
