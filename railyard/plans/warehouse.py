"""Warehouse rules: bronze tickets + station lookup -> the 29-column silver table.

Every silver column reads *raw* bronze values, as one projection would.  The
rule groups are written as column-expression builders so that each can be
queried on its own and silver is still a single ``select`` over bronze with
two lookups of station codes.  The station lookup is small and broadcast
after a size check, so silver needs no shuffle of ticket rows.

Comparisons follow a case-insensitive collation: *same* means equal ignoring
case and trailing spaces (``fold``); ``U(x)`` is ``upper(trim(x))``.
Minute differences count minute boundaries crossed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.functions.clock import clock_between, minute_boundaries
from railyard.functions.labels import map_labels
from railyard.functions.text import fold, upper_trim
from railyard.sources.schemas import MONEY

DEFAULT_AS_OF = dt.date(2025, 1, 1)

# Label maps of the warehouse rules: U(x) -> label.
PURCHASE_TYPES = {"ONLINE": "Online", "STATION": "Station"}
PAYMENT_METHODS = {"CONTACTLESS": "Contactless", "CREDIT CARD": "Credit Card", "DEBIT CARD": "Debit Card"}
TICKET_CLASSES = {"STANDARD": "Standard", "FIRST CLASS": "First Class"}
TICKET_TYPES = {"ADVANCE": "Pre-Booked", "OFF-PEAK": "Off-Peak", "ANYTIME": "Anytime"}
RAILCARDS = {"ADULT": "Adult", "SENIOR": "Senior", "DISABLED": "Disabled"}
STATUSES = {"ON TIME": "On Time", "DELAYED": "Delayed", "CANCELLED": "Cancelled"}
# Delay reason spellings -> reason label.
REASON_GROUPS = {
    "Traffic": ["TRAFFIC"],
    "Technical Issue": ["TECHNICAL ISSUE", "TECHNICAL", "MECHANICAL FAILURE"],
    "Signal Failure": ["SIGNAL FAILURE", "SIGNAL ISSUE"],
    "Staff Problem": ["STAFFING", "STAFF SHORTAGE"],
    "Weather": ["WEATHER", "WEATHER CONDITIONS"],
}

SILVER_COLUMNS = [
    "transaction_id",
    "date_of_purchase",
    "time_of_purchase",
    "purchase_type",
    "payment_method",
    "railcard",
    "ticket_class",
    "ticket_type",
    "price",
    "departure_station",
    "arrival_destination",
    "date_of_journey",
    "departure_time",
    "arrival_time",
    "actual_arrival_time",
    "journey_status",
    "reason_for_delay",
    "refund_request",
    "route_name",
    "purchase_time_day_part",
    "journey_time_day_part",
    "route_duration_minutes",
    "actual_duration_minutes",
    "delay_duration_minutes",
    "delay_status",
    "compensation_factor",
    "ticket_segment",
    "performance_score",
    "price_after_refund",
]

STANDARD_FIELDS = SILVER_COLUMNS[:15]
OUTCOME_LABELS = ["journey_status", "reason_for_delay", "refund_request"]
ROUTE_AND_REVENUE = [
    "route_name",
    "purchase_time_day_part",
    "journey_time_day_part",
    "ticket_segment",
    "price_after_refund",
]
PUNCTUALITY = [
    "route_duration_minutes",
    "actual_duration_minutes",
    "delay_duration_minutes",
    "delay_status",
    "compensation_factor",
    "performance_score",
]


def _c(name: str) -> Column:
    return F.col(name)


def _date(value: dt.date | str) -> Column:
    return F.lit(str(value)).cast("date")


def kept_bronze(bronze: DataFrame) -> DataFrame:
    """Rows with a non-blank id and two known, different stations (duplicates kept)."""
    return bronze.filter(
        (F.trim(_c("transaction_id")) != "")
        & _c("departure_station").isNotNull()
        & _c("arrival_destination").isNotNull()
        & (fold(_c("departure_station")) != fold(_c("arrival_destination")))
    )


def _is_cancelled() -> Column:
    return upper_trim(_c("journey_status")) == F.lit("CANCELLED")


def _arrival_minutes(wrap_midnight: bool = False) -> Column:
    """m(arrival, actual): minutes late by boundary count; NULL if either is NULL.

    With ``wrap_midnight`` a difference is read as the nearest clock distance
    (-720..719), so 23:50 -> 00:10 is 20 minutes late rather than 1420 early."""
    late = minute_boundaries(_c("arrival_time"), _c("actual_arrival_time"))
    return (F.pmod(late + 720, F.lit(1440)) - 720).cast("int") if wrap_midnight else late


# -------------------------------------------------------- standard fields

def standard_field_columns(as_of: dt.date | str = DEFAULT_AS_OF) -> dict[str, Column]:
    as_of_date = _date(as_of)
    railcard_key = upper_trim(_c("railcard"))
    station = {}
    for side in ("departure_station", "arrival_destination"):
        station[side] = F.when(upper_trim(_c(side)) == F.lit("EDINBURGH"), F.lit("Edinburgh Waverley")).otherwise(
            F.trim(_c(side))
        )
    return {
        "transaction_id": F.trim(_c("transaction_id")),
        "date_of_purchase": F.when(
            (_c("date_of_purchase") > as_of_date) | (_c("date_of_purchase") > _c("date_of_journey")), F.lit(None)
        ).otherwise(_c("date_of_purchase")),
        "time_of_purchase": F.when(
            (_c("date_of_purchase") == _c("date_of_journey")) & (_c("time_of_purchase") >= _c("departure_time")),
            F.lit(None),
        ).otherwise(_c("time_of_purchase")),
        "purchase_type": map_labels(upper_trim(_c("purchase_type")), PURCHASE_TYPES, F.trim(_c("purchase_type"))),
        "payment_method": map_labels(upper_trim(_c("payment_method")), PAYMENT_METHODS, F.trim(_c("payment_method"))),
        "railcard": F.when(_c("railcard").isNull() | (railcard_key == F.lit("NONE")), F.lit("No Railcard"))
        .when(railcard_key.isin(list(RAILCARDS)), map_labels(railcard_key, RAILCARDS))
        .when((railcard_key == F.lit("")) | (railcard_key == F.lit("N/A")), F.lit("None"))
        .otherwise(F.trim(_c("railcard"))),
        "ticket_class": map_labels(upper_trim(_c("ticket_class")), TICKET_CLASSES, F.trim(_c("ticket_class"))),
        "ticket_type": map_labels(upper_trim(_c("ticket_type")), TICKET_TYPES, F.trim(_c("ticket_type"))),
        "price": F.when(_c("price").isNull() | (_c("price") < 0), F.lit(0)).otherwise(_c("price")).cast(MONEY),
        "departure_station": station["departure_station"],
        "arrival_destination": station["arrival_destination"],
        "date_of_journey": F.when(_c("date_of_journey") > F.add_months(as_of_date, 24), F.lit(None)).otherwise(
            _c("date_of_journey")
        ),
        "departure_time": _c("departure_time"),
        "arrival_time": _c("arrival_time"),
        "actual_arrival_time": F.when(_is_cancelled(), F.lit(None)).otherwise(_c("actual_arrival_time")),
    }


# --------------------------------------------------------- outcome labels

def outcome_label_columns() -> dict[str, Column]:
    m = _arrival_minutes()
    status_key = upper_trim(_c("journey_status"))
    reason_key = upper_trim(_c("reason_for_delay"))
    reason_blank = _c("reason_for_delay").isNull() | (F.trim(_c("reason_for_delay")) == "")
    reason = F.when((status_key == F.lit("ON TIME")) | (m == 0), F.lit("No Delay")).when(
        status_key.isin("DELAYED", "CANCELLED") & reason_blank, F.lit("Unknown")
    )
    for label, spellings in REASON_GROUPS.items():
        reason = reason.when(reason_key.isin(spellings), F.lit(label))
    reason = reason.when(~reason_blank, F.trim(_c("reason_for_delay"))).otherwise(F.lit("Unknown"))
    refund_key = F.regexp_replace(upper_trim(_c("refund_request")), "\r", "")
    refund = (
        F.when((fold(_c("journey_status")) == F.lit("ON TIME")) | (m == 0), F.lit("No"))
        .when(refund_key.isin("YES", "Y"), F.lit("Yes"))
        .otherwise(F.lit("No"))
    )
    return {
        "journey_status": F.when(m == 0, F.lit("On Time")).otherwise(
            map_labels(status_key, STATUSES, F.trim(_c("journey_status")))
        ),
        "reason_for_delay": reason,
        "refund_request": refund,
    }


# ------------------------------------------------------ route and revenue

def day_part(seconds: Column) -> Column:
    """Morning 05:00-11:59, Afternoon 12:00-16:59, Evening 17:00-20:59, else or NULL Night."""
    return (
        F.when(clock_between(seconds, "05:00:00", "11:59:59"), F.lit("Morning"))
        .when(clock_between(seconds, "12:00:00", "16:59:59"), F.lit("Afternoon"))
        .when(clock_between(seconds, "17:00:00", "20:59:59"), F.lit("Evening"))
        .otherwise(F.lit("Night"))
    )


def warehouse_factor(minutes_late: Column) -> Column:
    """Compensation share by minutes late: <15 none, 15-29 a quarter, 30-59 half, else all (NULL too)."""
    return (
        F.when(minutes_late < 15, F.lit("0.000"))
        .when(minutes_late < 30, F.lit("0.250"))
        .when(minutes_late < 60, F.lit("0.500"))
        .otherwise(F.lit("1.000"))
        .cast("decimal(6,3)")
    )


def route_revenue_columns(
    origin_code: Column, destination_code: Column, wrap_midnight: bool = False
) -> dict[str, Column]:
    cls = fold(_c("ticket_class"))
    typ = fold(_c("ticket_type"))
    segment = (
        F.when((cls == "STANDARD") & (typ == "ADVANCE"), F.lit("Budget"))
        .when((cls == "STANDARD") & (typ == "OFF-PEAK"), F.lit("Standard"))
        .when((cls == "STANDARD") & (typ == "ANYTIME"), F.lit("Premium"))
        .when((cls == "FIRST CLASS") & (typ == "ADVANCE"), F.lit("Premium"))
        .when((cls == "FIRST CLASS") & typ.isin("OFF-PEAK", "ANYTIME"), F.lit("Luxury"))
    )
    refund_key = F.regexp_replace(upper_trim(_c("refund_request")), "\r", "")
    zero = (
        _c("price").isNull()
        | (_c("price") < 0)
        | (_is_cancelled() & refund_key.isin("YES", "Y"))
        | _c("arrival_time").isNull()
        | _c("actual_arrival_time").isNull()
    )
    kept_share = F.lit(1).cast("decimal(1,0)") - warehouse_factor(_arrival_minutes(wrap_midnight))
    price_after = F.when(zero, F.lit(0)).otherwise(F.round(_c("price") * kept_share, 2)).cast(MONEY)
    return {
        "route_name": F.concat(F.lit("From "), origin_code, F.lit(" To "), destination_code),
        "purchase_time_day_part": day_part(_c("time_of_purchase")),
        "journey_time_day_part": day_part(_c("departure_time")),
        "ticket_segment": segment,
        "price_after_refund": price_after,
    }


# ---------------------------------------------------- punctuality measures

def punctuality_columns(wrap_midnight: bool = False) -> dict[str, Column]:
    """The punctuality measures.

    The standard rules keep three overnight quirks: a delay across midnight is
    a large negative delay, an overnight actual duration is taken from the
    scheduled arrival, and scores divide by the raw (possibly negative)
    minute difference of the timetable.  ``wrap_midnight`` reads delays as the
    nearest clock distance, takes overnight actual durations from the actual
    arrival, and divides by the scheduled route duration instead."""
    dep, arr, act = _c("departure_time"), _c("arrival_time"), _c("actual_arrival_time")
    scheduled = minute_boundaries(dep, arr)
    late = _arrival_minutes(wrap_midnight)
    status = _c("journey_status")
    route_minutes = F.when(arr > dep, scheduled).otherwise(scheduled + 1440)
    overnight_actual = minute_boundaries(dep, act) + 1440 if wrap_midnight else scheduled + 1440
    actual_minutes = F.when(
        status.isNotNull() & ~_is_cancelled(),
        F.when(act > dep, minute_boundaries(dep, act)).when(act < dep, overnight_actual),
    )
    divisor = route_minutes if wrap_midnight else scheduled
    ratio = F.try_divide(late.cast("decimal(10,0)"), divisor.cast("decimal(10,0)"))
    delay_status = F.when(ratio == 0, F.lit("On Schedule")).when(ratio <= 0.5, F.lit("Almost On Time")).otherwise(
        F.lit("Critical")
    )
    weight = F.when(
        clock_between(dep, "06:00:00", "08:00:00") | clock_between(dep, "16:00:00", "19:00:00"), F.lit("1.5")
    ).otherwise(F.lit("1.0")).cast("decimal(2,1)")
    late_only = F.when((late > 0) if wrap_midnight else (act > arr), late).otherwise(F.lit(0))
    penalty = F.try_divide((late_only * 100).cast("decimal(12,0)") * weight, divisor.cast("decimal(10,0)"))
    score = F.lit(100).cast("decimal(3,0)") - penalty
    score = F.when(score < 0, F.lit(0)).otherwise(score)
    return {
        "route_duration_minutes": route_minutes.cast("int"),
        "actual_duration_minutes": actual_minutes.cast("int"),
        "delay_duration_minutes": F.when(status.isNotNull() & ~_is_cancelled(), late).cast("int"),
        "delay_status": delay_status,
        "compensation_factor": warehouse_factor(late),
        "performance_score": F.round(score, 3).cast("decimal(12,3)"),
    }


# ----------------------------------------------------------------- silver

def _code_lookup(lookup: DataFrame, prefix: str) -> DataFrame:
    return (
        lookup.select(fold(F.col("station_name")).alias(f"{prefix}_key"), F.col("code").alias(f"{prefix}_code"))
    )


def with_station_codes(kept: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join origin and destination codes by folded raw station name.

    A station matching several lookup rows yields several rows."""
    origin = _code_lookup(lookup, "_origin")
    destination = _code_lookup(lookup, "_dest")
    return kept.join(origin, fold(kept["departure_station"]) == origin["_origin_key"], "left").join(
        destination, fold(kept["arrival_destination"]) == destination["_dest_key"], "left"
    )


def _silver_id() -> Column:
    """The silver transaction id: the bronze id with spaces trimmed."""
    return F.trim(_c("transaction_id")).alias("transaction_id")


def silver_standard_fields(bronze: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    cols = standard_field_columns(as_of)
    return kept_bronze(bronze).select(*[cols[c].alias(c) for c in STANDARD_FIELDS])


def silver_outcome_labels(bronze: DataFrame) -> DataFrame:
    cols = outcome_label_columns()
    return kept_bronze(bronze).select(_silver_id(), *[cols[c].alias(c) for c in OUTCOME_LABELS])


def silver_route_and_revenue(bronze: DataFrame, lookup: DataFrame, wrap_midnight: bool = False) -> DataFrame:
    coded = with_station_codes(kept_bronze(bronze), lookup)
    cols = route_revenue_columns(F.col("_origin_code"), F.col("_dest_code"), wrap_midnight)
    return coded.select(_silver_id(), *[cols[c].alias(c) for c in ROUTE_AND_REVENUE])


def silver_punctuality_measures(bronze: DataFrame, wrap_midnight: bool = False) -> DataFrame:
    cols = punctuality_columns(wrap_midnight)
    return kept_bronze(bronze).select(_silver_id(), *[cols[c].alias(c) for c in PUNCTUALITY])


def build_silver(
    bronze: DataFrame, lookup: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, wrap_midnight: bool = False
) -> DataFrame:
    """The silver table: kept bronze rows with their station codes, measures and standard labels.

    ``wrap_midnight`` switches the punctuality measures and the revenue after
    refund to clock-distance delays (see ``punctuality_columns``).  Listeners
    get the number of rows as ``silver_tickets``; counting them half-way also
    keeps the generated methods short enough for the JVM to compile."""
    coded = with_station_codes(kept_bronze(bronze), lookup)
    measures = {**route_revenue_columns(F.col("_origin_code"), F.col("_dest_code"), wrap_midnight), **punctuality_columns(wrap_midnight)}
    measured = coded.select(*bronze.columns, *[column.alias(name) for name, column in measures.items()])
    labels = {**standard_field_columns(as_of), **outcome_label_columns()}
    counted = measured.observe("silver_tickets", F.count(F.lit(1)).alias("rows"))
    return counted.select(*[labels.get(c, F.col(c)).alias(c) for c in SILVER_COLUMNS])
