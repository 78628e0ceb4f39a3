"""Building the stored layers: bronze, station lookup, silver, the constraint
split and the five normalised tables.

``LayerBuild`` knows how each table is made from the stored ones above it, so
lineage stays short, each table is written once, and a rerun replaces it with
identical rows.  ``load_all_layers`` runs the nine steps in order and records
one audit row per written table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from railyard.plans import normalize, warehouse
from railyard.sources.stations import clean_station_lookup
from railyard.sources.store import TableStore
from railyard.sources.tickets import accepted_rows, rejected_rows

AUDIT_SCHEMA = StructType(
    [
        StructField("step", IntegerType(), False),
        StructField("layer", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("rows", LongType(), True),
        StructField("status", StringType(), False),
        StructField("elapsed_ms", LongType(), True),
    ]
)

# (step, layer, table) in load order.
LOAD_STEPS = [
    (1, "bronze", "load_bronze_tickets"),
    (2, "silver", "load_station_lookup"),
    (3, "silver", "build_silver_tickets"),
    (4, "silver", "enforce_3nf_constraints"),
    (5, "silver_3nf", "nf_routes"),
    (6, "silver_3nf", "nf_route_schedule"),
    (7, "silver_3nf", "nf_journey_status"),
    (8, "silver_3nf", "nf_journey_instance"),
    (9, "silver_3nf", "nf_transactions"),
]


class LayerBuild:
    """The stored warehouse tables of one input.

    Each table is built from the stored tables above it, so ``refresh`` writes
    one table and reads the rest.  What isn't stored yet for these inputs is
    built and stored on the way, once."""

    def __init__(
        self,
        store: TableStore,
        typed_tickets: DataFrame | Callable[[], DataFrame],
        raw_stations: DataFrame,
        as_of: dt.date | str = warehouse.DEFAULT_AS_OF,
        tickets_version: str | None = None,
        stations_version: str | None = None,
    ):
        """``typed_tickets`` are ticket rows typed with their first failing column
        (see ``sources.tickets.typed_for_storage``), or a function returning them
        when first needed.  The versions tell what state of the input files the
        rows come from (see ``sources.store.input_version``); without them, the
        build reuses no stored table but its own."""
        self.store = store
        self._typed_source = typed_tickets
        self.raw_stations = raw_stations
        self.as_of = as_of
        self.tickets_version = tickets_version or uuid.uuid4().hex
        self.stations_version = stations_version or uuid.uuid4().hex
        both = f"{self.tickets_version} {self.stations_version} {as_of}"
        self.version = hashlib.sha1(both.encode("utf-8")).hexdigest()[:16]

    def _typed(self) -> DataFrame:
        return self._typed_source() if callable(self._typed_source) else self._typed_source

    def _version_of(self, name: str) -> str:
        return {"load_bronze_tickets": self.tickets_version, "load_station_lookup": self.stations_version}.get(name, self.version)

    def table(self, name: str) -> DataFrame:
        """The stored table of these inputs, built first if there is none."""
        return self.store.derived(name, lambda: BUILDERS[name](self), self._version_of(name))

    def refresh(self, name: str) -> DataFrame:
        """Build this table anew, store it and return it."""
        return self.store.write(BUILDERS[name](self), name, self._version_of(name))

    def bronze(self) -> DataFrame:
        """Accepted bronze rows.  The bronze table itself also holds the rejected lines, with their first failing column."""
        return accepted_rows(self.table("load_bronze_tickets"))

    def keyed_kinds(self) -> DataFrame:
        """The journey kinds with the ids of their trip and status."""
        routes, schedule, statuses = (self.table(name) for name in ("nf_routes", "nf_route_schedule", "nf_journey_status"))
        return normalize.with_outcome_keys(self.table("journey_kinds"), routes, schedule, statuses)

    def tagged(self) -> DataFrame:
        """Silver rows with the first rule of the normalised tables that they break."""
        lookup = self.table("load_station_lookup")
        return normalize.constraint_reasons(self.table("build_silver_tickets"), lookup, self.table("duplicate_ids"))


#: How each table is made from the stored ones above it.
BUILDERS: dict[str, Callable[[LayerBuild], DataFrame]] = {
    "load_bronze_tickets": lambda b: b._typed(),
    "bronze_quarantine": lambda b: rejected_rows(b.table("load_bronze_tickets")),
    "load_station_lookup": lambda b: clean_station_lookup(b.raw_stations),
    "build_silver_tickets": lambda b: warehouse.build_silver(b.bronze(), b.table("load_station_lookup"), b.as_of),
    "duplicate_ids": lambda b: normalize.duplicate_ids(b.table("build_silver_tickets")),
    "enforce_3nf_constraints": lambda b: normalize.valid_rows(b.tagged()),
    "silver_rejected": lambda b: normalize.rejected_rows(b.tagged()),
    "journey_kinds": lambda b: normalize.journey_kinds(b.table("enforce_3nf_constraints")),
    "nf_routes": lambda b: normalize.nf_routes(b.table("journey_kinds"), b.table("load_station_lookup")),
    "nf_route_schedule": lambda b: normalize.nf_route_schedule(b.table("journey_kinds"), b.table("nf_routes")),
    "nf_journey_status": lambda b: normalize.nf_journey_status(b.table("journey_kinds")),
    "keyed_tickets": lambda b: normalize.keyed_tickets(b.table("enforce_3nf_constraints"), b.keyed_kinds()),
    "nf_journey_instance": lambda b: normalize.nf_journey_instance(b.table("keyed_tickets")),
    "nf_transactions": lambda b: normalize.nf_transactions(b.table("keyed_tickets"), b.table("nf_journey_instance")),
}
#: Tables that a step writes beside its own.
BESIDE = {"load_bronze_tickets": "bronze_quarantine", "enforce_3nf_constraints": "silver_rejected"}


class LoadFailed(RuntimeError):
    """A load step failed; the audit rows were written before this was raised."""


def _finished_steps(build: LayerBuild) -> dict[int, tuple[int, int]]:
    """Rows and milliseconds of the steps that an unfinished load of the same inputs completed."""
    steps: dict[int, tuple[int, int]] = {}
    for entry in build.store.entries("load_steps"):
        version, step, *figures = entry.split("-")
        if version == build.version:
            steps = {} if step == "end" else steps | {int(step): (int(figures[0]), int(figures[1]))}
    return steps


def run_step(build: LayerBuild, table: str) -> int:
    """Build one table anew, with the table of its rejected rows if it has one; returns the number of its rows."""
    written = build.refresh(table)
    if table in BESIDE:
        build.refresh(BESIDE[table])
    return (accepted_rows(written) if table == "load_bronze_tickets" else written).count()


def load_all_layers(spark: SparkSession, build: LayerBuild) -> DataFrame:
    """Run the nine load steps in order and return the stored audit.

    A failed step stops the run: later steps are marked skipped, the audit is
    written, and ``LoadFailed`` is raised.  Each finished step is noted in a
    log, so a load that was stopped goes on with the first step that it didn't
    finish, as long as the inputs are the same."""
    audit = []
    failure: BaseException | None = None
    finished = _finished_steps(build)
    for step, layer, table in LOAD_STEPS:
        if failure is not None:
            audit.append((step, layer, table, None, "skipped", None))
            continue
        if step in finished:
            audit.append((step, layer, table, finished[step][0], "ok", finished[step][1]))
            continue
        start = time.monotonic()
        try:
            rows = run_step(build, table)
            elapsed = int((time.monotonic() - start) * 1000)
            build.store.log("load_steps", f"{build.version}-{step}-{rows}-{elapsed}")
            audit.append((step, layer, table, rows, "ok", elapsed))
        except Exception as exc:  # recorded in the audit, then re-raised below
            failure = exc
            audit.append((step, layer, table, None, "failed", int((time.monotonic() - start) * 1000)))
    stored = build.store.write(spark.createDataFrame(audit, AUDIT_SCHEMA).coalesce(1), "load_audit")
    if failure is not None:
        raise LoadFailed(f"load stopped: {failure}") from failure
    build.store.log("load_steps", f"{build.version}-end")
    return stored
