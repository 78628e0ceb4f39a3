"""The normalised (3NF) model built from silver.

Silver rows that the normalised tables cannot hold (duplicate or missing ids,
unknown stations, missing schedule, status or date, over-long text) are split
off with the first rule they break, instead of aborting the load.  From the
valid rows:

* routes          - one row per (origin, destination), folded, with a code name
* route schedule  - one row per (route, departure, arrival)
* journey status  - one row per (status, reason), folded
* journey instance- one row per (trip, status, date, outcome measures)
* transactions    - one row per valid sale, pointing at its instance

Surrogate keys are dense 1..n from ``dense_keys``.  The first three tables come
from the *journey kinds*, the distinct combinations of route, timetable and
status in the valid rows, which are few.  Valid rows are joined to the kinds
once, for both of the last two tables.  The instance table grows with the data,
so transactions join it by shuffle on the whole outcome (NULL-safe), and
adaptive execution splits a skewed hot instance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.functions.text import fold
from railyard.operators.keys import dense_keys
from railyard.operators.suspects import mark_members, maybe_repeated

# Longest text each normalised column holds.
TEXT_LIMITS = {
    "transaction_id": 50,
    "departure_station": 100,
    "arrival_destination": 100,
    "purchase_type": 50,
    "payment_method": 50,
    "railcard": 50,
    "ticket_class": 50,
    "ticket_type": 50,
    "journey_status": 50,
    "reason_for_delay": 100,
    "refund_request": 10,
}

INSTANCE_OUTCOME = [
    "actual_arrival_time",
    "actual_duration_minutes",
    "delay_duration_minutes",
    "delay_status",
    "performance_score",
    "compensation_factor",
]
INSTANCE_KEY = ["trip_id", "journey_status_id", "date_of_journey"] + INSTANCE_OUTCOME

TRANSACTION_COLUMNS = [
    "transaction_id",
    "date_of_purchase",
    "time_of_purchase",
    "purchase_time_day_part",
    "purchase_type",
    "payment_method",
    "railcard",
    "ticket_class",
    "ticket_type",
    "ticket_segment",
    "price",
    "journey_instance_id",
    "refund_request",
    "price_after_refund",
]


def _c(name: str) -> Column:
    return F.col(name)


def duplicate_ids(silver: DataFrame) -> DataFrame:
    """Folded ids that several silver rows share, as ``dup_id``."""
    ids = silver.select("transaction_id").filter(_c("transaction_id").isNotNull())
    return (
        maybe_repeated(ids, [fold(_c("transaction_id"))], "_again")
        .filter("_again")
        .groupBy(fold(_c("transaction_id")).alias("dup_id"))
        .agg(F.count(F.lit(1)).alias("_id_rows"))
        .filter(F.col("_id_rows") > 1)
        .select("dup_id")
    )


def constraint_reasons(silver: DataFrame, lookup: DataFrame, duplicates: DataFrame | None = None) -> DataFrame:
    """Silver rows with ``reject_reason``: the first broken rule, NULL for valid rows.

    ``duplicates`` are the ``duplicate_ids`` of silver, if they are stored already."""
    names = lookup.select(fold(_c("station_name")).alias("_name")).distinct()
    names = (names.select("_name", F.lit(True).alias("_known")))
    origin = names.select(F.col("_name").alias("_o_name"), F.col("_known").alias("_o_known"))
    dest = names.select(F.col("_name").alias("_d_name"), F.col("_known").alias("_d_known"))
    duplicates = duplicate_ids(silver) if duplicates is None else duplicates
    rows = mark_members(silver, fold(_c("transaction_id")), duplicates, "dup_id", "_dup")
    flagged = rows.join(origin, fold(rows["departure_station"]) == origin["_o_name"], "left").join(
        dest, fold(rows["arrival_destination"]) == dest["_d_name"], "left"
    )
    too_long = None
    for column, limit in TEXT_LIMITS.items():
        cond = F.coalesce(F.length(_c(column)) > limit, F.lit(False))
        too_long = cond if too_long is None else too_long | cond
    reason = (
        F.when(_c("transaction_id").isNull() | _c("_dup"), F.lit("duplicate_id"))
        .when(_c("_o_known").isNull() | _c("_d_known").isNull(), F.lit("unknown_station"))
        .when(_c("departure_time").isNull() | _c("arrival_time").isNull(), F.lit("missing_schedule"))
        .when(_c("journey_status").isNull(), F.lit("missing_status"))
        .when(_c("date_of_journey").isNull(), F.lit("missing_journey_date"))
        .when(too_long, F.lit("too_long"))
    )
    return flagged.select(*silver.columns, reason.alias("reject_reason"))


def valid_rows(tagged: DataFrame) -> DataFrame:
    """Rows of ``constraint_reasons`` that break no rule, as silver rows."""
    return tagged.filter(_c("reject_reason").isNull()).drop("reject_reason")


def rejected_rows(tagged: DataFrame) -> DataFrame:
    """Rows of ``constraint_reasons`` that break a rule: (transaction_id, reason)."""
    return tagged.filter(_c("reject_reason").isNotNull()).select("transaction_id", F.col("reject_reason").alias("reason"))


def split_constraints(silver: DataFrame, lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid silver rows, rejected rows as (transaction_id, reason))."""
    tagged = constraint_reasons(silver, lookup)
    return valid_rows(tagged), rejected_rows(tagged)


# What tells journey kinds apart, and the folded text that stands for it.
KIND_TEXTS = {"_o": "departure_station", "_d": "arrival_destination", "_s": "journey_status", "_r": "reason_for_delay"}
KIND_TIMES = ["departure_time", "arrival_time"]


def journey_kinds(valid: DataFrame) -> DataFrame:
    """Distinct route, timetable and status combinations of the valid rows, with their tickets.

    Each text has its smallest spelling, chosen among the few distinct ones, so
    that the valid rows need no sort.  Routes, schedule and statuses are the
    same, whether they are built from the valid rows or from their kinds."""
    shown = [*KIND_TEXTS.values(), "journey_time_day_part", "route_duration_minutes"]
    keys = [fold(_c(text)).alias(key) for key, text in KIND_TEXTS.items()]
    spellings = valid.groupBy(*shown, *KIND_TIMES).agg(F.count(F.lit(1)).alias("tickets"))
    return spellings.groupBy(*keys, *KIND_TIMES).agg(*[F.min(c).alias(c) for c in shown], F.sum("tickets").alias("tickets"))


def _route_keys(df: DataFrame) -> list[Column]:
    return [fold(_c("departure_station")).alias("_o"), fold(_c("arrival_destination")).alias("_d")]


def nf_routes(valid: DataFrame, lookup: DataFrame) -> DataFrame:
    """Routes of the valid rows, or of their journey kinds."""
    pairs = valid.groupBy(*_route_keys(valid)).agg(
        F.min("departure_station").alias("departure_station"), F.min("arrival_destination").alias("arrival_destination")
    )
    codes = (lookup.select(fold(_c("station_name")).alias("_k"), _c("code")))
    o = codes.select(F.col("_k").alias("_ok"), F.col("code").alias("_ocode"))
    d = codes.select(F.col("_k").alias("_dk"), F.col("code").alias("_dcode"))
    named = (
        pairs.join(o, pairs["_o"] == o["_ok"], "left")
        .join(d, pairs["_d"] == d["_dk"], "left")
        .select(
            "_o",
            "_d",
            "departure_station",
            "arrival_destination",
            F.concat(F.lit("From "), F.col("_ocode"), F.lit(" To "), F.col("_dcode")).alias("route_name"),
        )
    )
    # A station listed twice in the lookup keeps one code name per route.
    named = named.groupBy("_o", "_d").agg(
        F.min("departure_station").alias("departure_station"),
        F.min("arrival_destination").alias("arrival_destination"),
        F.min("route_name").alias("route_name"),
    )
    keyed = dense_keys(named, ["_o", "_d"], "route_id")
    return keyed.select("route_id", "departure_station", "arrival_destination", "route_name")


def with_route_id(valid: DataFrame, routes: DataFrame) -> DataFrame:
    r = (
        routes.select(
            fold(_c("departure_station")).alias("_ro"), fold(_c("arrival_destination")).alias("_rd"), "route_id"
        )
    )
    return valid.join(
        r, (fold(valid["departure_station"]) == r["_ro"]) & (fold(valid["arrival_destination"]) == r["_rd"]), "inner"
    ).drop("_ro", "_rd")


def nf_route_schedule(valid: DataFrame, routes: DataFrame) -> DataFrame:
    trips = (
        with_route_id(valid, routes)
        .groupBy("route_id", "departure_time", "arrival_time")
        .agg(
            F.min("journey_time_day_part").alias("journey_time_day_part"),
            F.min("route_duration_minutes").alias("route_duration_minutes"),
        )
    )
    keyed = dense_keys(trips, ["route_id", "departure_time", "arrival_time"], "trip_id")
    return keyed.select(
        "trip_id", "route_id", "journey_time_day_part", "departure_time", "arrival_time", "route_duration_minutes"
    )


def nf_journey_status(valid: DataFrame) -> DataFrame:
    pairs = valid.groupBy(fold(_c("journey_status")).alias("_s"), fold(_c("reason_for_delay")).alias("_r")).agg(
        F.min("journey_status").alias("status"), F.min("reason_for_delay").alias("reason_for_delay")
    )
    keyed = dense_keys(pairs, ["_s", "_r"], "journey_status_id")
    return keyed.select("journey_status_id", "status", "reason_for_delay")


def with_outcome_keys(valid: DataFrame, routes: DataFrame, schedule: DataFrame, statuses: DataFrame) -> DataFrame:
    """Valid silver rows, or their journey kinds, with their trip and status ids."""
    routed = with_route_id(valid, routes)
    trips = (
        schedule.select(
            F.col("route_id").alias("_tr"),
            F.col("departure_time").alias("_tdep"),
            F.col("arrival_time").alias("_tarr"),
            "trip_id",
        )
    )
    tripped = routed.join(
        trips,
        (routed["route_id"] == trips["_tr"])
        & (routed["departure_time"] == trips["_tdep"])
        & (routed["arrival_time"] == trips["_tarr"]),
        "inner",
    ).drop("_tr", "_tdep", "_tarr")
    st = (
        statuses.select(
            fold(_c("status")).alias("_ss"), fold(_c("reason_for_delay")).alias("_sr"), "journey_status_id"
        )
    )
    return tripped.join(
        st,
        (fold(tripped["journey_status"]) == st["_ss"]) & fold(tripped["reason_for_delay"]).eqNullSafe(st["_sr"]),
        "inner",
    ).drop("_ss", "_sr")


def keyed_tickets(valid: DataFrame, keyed_kinds: DataFrame) -> DataFrame:
    """What the last two tables need of each valid row, with the ids of its journey kind.

    One join finds both ids, as ``keyed_kinds`` are the few journey kinds with their ids."""
    ids = keyed_kinds.select(*[_c(c).alias(f"_k{c}") for c in [*KIND_TEXTS, *KIND_TIMES]], "trip_id", "journey_status_id")
    cond = None
    for key, text in KIND_TEXTS.items():
        test = fold(valid[text]).eqNullSafe(ids[f"_k{key}"]) if text == "reason_for_delay" else fold(valid[text]) == ids[f"_k{key}"]
        cond = test if cond is None else cond & test
    for c in KIND_TIMES:
        cond = cond & (valid[c] == ids[f"_k{c}"])
    own = [c for c in TRANSACTION_COLUMNS if c != "journey_instance_id"]
    return valid.join(ids, cond, "inner").select(*own, *INSTANCE_KEY)


def nf_journey_instance(keyed_rows: DataFrame) -> DataFrame:
    keyed = dense_keys(keyed_rows.select(*INSTANCE_KEY), INSTANCE_KEY, "journey_instance_id", repeated=True)
    return keyed.select("journey_instance_id", *INSTANCE_KEY)


def nf_transactions(keyed_rows: DataFrame, instances: DataFrame) -> DataFrame:
    """Each valid sale with the id of the instance equal on all nine outcome columns."""
    inst = instances.select(*[F.col(c).alias(f"_i_{c}") for c in INSTANCE_KEY], "journey_instance_id")
    cond = None
    for c in INSTANCE_KEY:
        test = keyed_rows[c].eqNullSafe(inst[f"_i_{c}"])
        cond = test if cond is None else cond & test
    joined = keyed_rows.join(inst, cond, "inner")
    return joined.select(*TRANSACTION_COLUMNS)
