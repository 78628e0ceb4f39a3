"""Data-quality checks.

Silver checks are named row predicates.  Each check query returns the
offending rows lazily; the audit counts every check in one aggregation over a
single scan of silver.  Labels compare without regard to case or trailing
spaces; a test with a NULL operand does not flag unless it says so.

Raw checks read the bronze or raw ticket tables: repeated rows, short-notice
advance tickets, missing arrivals and contradictory statuses.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.functions.text import fold, is_blank, proper_case, strip_whitespace, upper_trim
from railyard.operators.suspects import maybe_repeated
from railyard.plans.warehouse import DEFAULT_AS_OF
from railyard.sources.schemas import TICKET_COLUMNS


def _c(name: str) -> Column:
    return F.col(name)


def _status_is(label: str) -> Column:
    return fold(_c("journey_status")) == F.lit(label.upper())


def _flag(cond: Column) -> Column:
    """NULL never flags."""
    return F.coalesce(cond, F.lit(False))


# ---------------------------------------------------------- silver checks

def _purchase_checks(as_of) -> dict[str, Column]:
    return {
        "bad_price": _c("price").isNull() | (_c("price") <= 0),
        "bought_after_journey": _c("date_of_purchase") > _c("date_of_journey"),
        "bought_after_departure": (_c("date_of_purchase") == _c("date_of_journey"))
        & (_c("time_of_purchase") >= _c("departure_time")),
    }


def _status_checks(as_of) -> dict[str, Column]:
    reason_blank = is_blank(_c("reason_for_delay"))
    return {
        "overnight": (_c("departure_time") >= _c("arrival_time")) & ~_status_is("Cancelled"),
        "delayed_no_reason": _status_is("Delayed") & reason_blank,
        "on_time_with_reason": _status_is("On Time")
        & ~reason_blank
        & (fold(_c("reason_for_delay")) != F.lit("NO DELAY")),
        "cancelled_no_reason": _status_is("Cancelled") & reason_blank,
        "cancelled_arrived": _status_is("Cancelled") & _c("actual_arrival_time").isNotNull(),
        "arrived_bad_status": (_c("actual_arrival_time") >= _c("arrival_time"))
        & ~fold(_c("journey_status")).isin("ON TIME", "DELAYED"),
        "same_station": fold(_c("departure_station")) == fold(_c("arrival_destination")),
    }


def _missing_future_checks(as_of) -> dict[str, Column]:
    as_of_date = F.lit(str(as_of)).cast("date")
    return {
        "null_critical": _c("date_of_purchase").isNull()
        | _c("date_of_journey").isNull()
        | _c("departure_station").isNull()
        | _c("arrival_destination").isNull()
        | _c("journey_status").isNull(),
        "far_future": _c("date_of_journey") > F.add_months(as_of_date, 12),
        "null_route_duration": _c("departure_time").isNotNull()
        & _c("arrival_time").isNotNull()
        & _c("route_duration_minutes").isNull(),
    }


def _duration_checks(as_of) -> dict[str, Column]:
    not_cancelled = ~_status_is("Cancelled")
    return {
        "negative_duration": _c("route_duration_minutes") < 0,
        "long_duration": _c("route_duration_minutes") > 720,
        "null_actual_duration": _c("departure_time").isNotNull()
        & _c("actual_arrival_time").isNotNull()
        & not_cancelled
        & _c("actual_duration_minutes").isNull(),
        "cancelled_duration": _status_is("Cancelled") & _c("actual_duration_minutes").isNotNull(),
        "null_delay": _c("arrival_time").isNotNull()
        & _c("actual_arrival_time").isNotNull()
        & not_cancelled
        & _c("delay_duration_minutes").isNull(),
        "delayed_without_delay": _status_is("Delayed")
        & (_c("delay_duration_minutes").isNull() | (_c("delay_duration_minutes") <= 0)),
    }


def _revenue_checks(as_of) -> dict[str, Column]:
    net = _c("price_after_refund")
    factor = _c("compensation_factor")
    expected = _c("price") * (F.lit(1).cast("decimal(1,0)") - factor)
    return {
        "factor_domain": factor.isNotNull() & ~factor.isin(0, 0.25, 0.5, 1),
        "cancelled_factor": _status_is("Cancelled") & factor.isNotNull() & (factor != 1),
        "null_revenue": net.isNull(),
        "negative_revenue": net < 0,
        "revenue_mismatch": F.abs(net - expected) > F.lit("0.01").cast("decimal(3,2)"),
        "refunded_revenue": _status_is("Cancelled") & (fold(_c("refund_request")) == F.lit("YES")) & (net != 0),
    }


CHECK_GROUPS: dict[str, Callable] = {
    "dq_purchase_checks": _purchase_checks,
    "dq_status_checks": _status_checks,
    "dq_missing_and_future": _missing_future_checks,
    "dq_duration_checks": _duration_checks,
    "dq_revenue_checks": _revenue_checks,
}

# Checks whose rows a person reviews; all others should flag nothing.
REVIEW_CHECKS = {"overnight", "negative_duration", "long_duration", "delayed_without_delay", "refunded_revenue"}


def flagged_rows(silver: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One (check_name, transaction_id) row per failing (check, row) pair.

    The failing check names of a row are gathered into an array in one pass
    and exploded, so silver is scanned once for the whole group."""
    names = F.array(*[F.when(_flag(cond), F.lit(name)) for name, cond in checks.items()])
    return (
        silver.select(F.explode(F.array_compact(names)).alias("check_name"), "transaction_id")
    )


def check_group(silver: DataFrame, group: str, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    return flagged_rows(silver, CHECK_GROUPS[group](as_of))


# Silver columns that an analyst needs to judge a failed check.
EVIDENCE_COLUMNS = [
    "transaction_id",
    "date_of_purchase",
    "time_of_purchase",
    "date_of_journey",
    "departure_station",
    "arrival_destination",
    "departure_time",
    "arrival_time",
    "actual_arrival_time",
    "journey_status",
    "reason_for_delay",
    "refund_request",
    "price",
    "route_duration_minutes",
    "route_duration_hours",
    "actual_duration_minutes",
    "delay_duration_minutes",
    "compensation_factor",
    "price_after_refund",
    "expected_revenue",
    "difference",
]


def dq_check_evidence(silver: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Every failed row check with the row's tested values, its duration in hours and its expected revenue."""
    checks = {name: cond for group in CHECK_GROUPS.values() for name, cond in group(as_of).items()}
    failed = F.array_compact(F.array(*[F.when(_flag(cond), F.lit(name)) for name, cond in checks.items()]))
    expected = _c("price") * (F.lit(1).cast("decimal(1,0)") - _c("compensation_factor"))
    computed = {
        "route_duration_hours": _c("route_duration_minutes") / 60,
        "expected_revenue": F.round(expected, 2).cast("decimal(12,2)"),
        "difference": F.round(F.abs(_c("price_after_refund") - expected), 2).cast("decimal(12,2)"),
    }
    return silver.select("*", F.explode(failed).alias("check_name")).withColumns(computed).select("check_name", *EVIDENCE_COLUMNS)


def untrimmed_columns() -> list[str]:
    return [
        "transaction_id",
        "purchase_type",
        "payment_method",
        "railcard",
        "ticket_class",
        "ticket_type",
        "departure_station",
        "arrival_destination",
        "journey_status",
    ]


def _untrimmed() -> Column:
    cond = None
    for c in untrimmed_columns():
        test = _flag(_c(c) != F.trim(_c(c)))
        cond = test if cond is None else cond | test
    return cond


def dq_untrimmed(silver: DataFrame) -> DataFrame:
    return silver.filter(_untrimmed()).select("transaction_id")


def dq_duplicate_id(silver: DataFrame) -> DataFrame:
    """Ids on more than one silver row (folded, smallest spelling shown), plus one
    row for NULL ids if any."""
    marked = maybe_repeated(silver.select("transaction_id"), [fold(_c("transaction_id"))], "_again")
    candidates = marked.filter(_c("_again") | _c("transaction_id").isNull())
    grouped = candidates.groupBy(fold(_c("transaction_id")).alias("_key")).agg(
        F.min("transaction_id").alias("transaction_id"), F.count(F.lit(1)).cast("bigint").alias("rows")
    )
    return grouped.filter(
        (F.col("_key").isNull() & (F.col("rows") > 0)) | (F.col("_key").isNotNull() & (F.col("rows") > 1))
    ).select("transaction_id", "rows")


LABEL_DOMAIN_COLUMNS = [
    "purchase_type",
    "payment_method",
    "railcard",
    "ticket_class",
    "ticket_type",
    "journey_status",
    "refund_request",
]


def dq_label_domains(silver: DataFrame) -> DataFrame:
    """Distinct folded values of the seven label columns with row counts.

    Rows are counted per spelling first, which needs no sort; the few spellings
    are then folded."""
    cells = silver.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), _c(c).alias("value")) for c in LABEL_DOMAIN_COLUMNS])
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    spellings = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return (
        spellings.groupBy("column_name", fold(F.col("value")).alias("_key"))
        .agg(F.min("value").alias("value"), F.sum("rows").cast("bigint").alias("rows"))
        .select("column_name", "value", "rows")
    )


def dq_refund_pattern(silver: DataFrame) -> DataFrame:
    rows = silver.filter(fold(_c("journey_status")).isin("ON TIME", "DELAYED", "CANCELLED"))
    return (
        rows.groupBy(fold(_c("journey_status")).alias("_s"), fold(_c("refund_request")).alias("_r"))
        .agg(
            F.min("journey_status").alias("journey_status"),
            F.min("refund_request").alias("refund_request"),
            F.count(F.lit(1)).cast("bigint").alias("rows"),
        )
        .select("journey_status", "refund_request", "rows")
    )


def silver_quality_audit(silver: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Every silver check with its flagged count, expectation and verdict.

    All row checks are counted in one aggregation; duplicate ids need a group-by
    of their own."""
    checks: dict[str, Column] = {"untrimmed": _untrimmed()}
    for group in CHECK_GROUPS.values():
        checks.update(group(as_of))
    counts = silver.agg(*[F.count_if(_flag(cond)).cast("bigint").alias(name) for name, cond in checks.items()])
    dup = dq_duplicate_id(silver).agg(F.count(F.lit(1)).cast("bigint").alias("duplicate_id"))
    names = ["duplicate_id"] + list(checks)
    wide = dup.unionByName(counts, allowMissingColumns=True).agg(
        *[F.max(n).alias(n) for n in names]
    )
    long = wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("check_name"), F.coalesce(F.col(n), F.lit(0)).alias("flagged")) for n in names])
        ).alias("r")
    ).select("r.*")
    expect = F.when(F.col("check_name").isin(list(REVIEW_CHECKS)), F.lit("review")).otherwise(F.lit("empty"))
    return long.select(
        "check_name",
        F.col("flagged").cast("bigint").alias("flagged"),
        expect.alias("expect"),
        ((expect == "review") | (F.col("flagged") == 0)).alias("passed"),
    )


SUMMARY_METRICS = [
    "Total Records",
    "Records with NULL Transaction_ID",
    "Records with Negative Price",
    "Number_of_journeys",
    "Delayed Journeys",
    "Cancelled Journeys",
    "Refund Requests",
    "NULL Route Duration",
    "NULL Delay Duration",
    "Journeys with Compensation",
    "Total Original Revenue",
    "Total Revenue After Refund",
    "Total Compensation Paid",
]


def dq_summary(silver: DataFrame) -> DataFrame:
    """Thirteen named metrics over silver.

    Services are distinct (origin, destination, journey date, departure) with
    folded labels.  Silver is pre-aggregated to one row per (service,
    compensation factor), which carries the service-level facts; a second
    aggregation counts services.  Row-level metrics come from the first pass."""
    service = [
        fold(_c("departure_station")).alias("_o"),
        fold(_c("arrival_destination")).alias("_d"),
        _c("date_of_journey").alias("_j"),
        _c("departure_time").alias("_t"),
    ]
    per_factor = silver.groupBy(*service, _c("compensation_factor").alias("_f")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_c("transaction_id").isNull()).alias("null_id"),
        F.count_if(_c("price") < 0).alias("neg_price"),
        F.count_if(_status_is("Delayed")).alias("delayed"),
        F.count_if(_status_is("Cancelled")).alias("cancelled"),
        F.count_if(fold(_c("refund_request")) == F.lit("YES")).alias("refunds"),
        F.count_if(_c("route_duration_minutes").isNull()).alias("null_route"),
        F.count_if(_c("delay_duration_minutes").isNull()).alias("null_delay"),
        F.sum("price").alias("price"),
        F.sum("price_after_refund").alias("net"),
        F.sum(_c("price") - _c("price_after_refund")).alias("paid"),
    )
    per_service = per_factor.groupBy("_o", "_d", "_j", "_t").agg(
        F.sum("rows").alias("rows"),
        F.sum("null_id").alias("null_id"),
        F.sum("neg_price").alias("neg_price"),
        F.max((F.col("delayed") > 0).cast("int")).alias("delayed"),
        F.max((F.col("cancelled") > 0).cast("int")).alias("cancelled"),
        F.sum("refunds").alias("refunds"),
        F.sum("null_route").alias("null_route"),
        F.max((F.col("null_delay") > 0).cast("int")).alias("null_delay"),
        F.count_if(F.col("_f") > 0).alias("compensated"),
        F.sum("price").alias("price"),
        F.sum("net").alias("net"),
        F.sum("paid").alias("paid"),
    )
    totals = per_service.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("Total Records"),
        F.coalesce(F.sum("null_id"), F.lit(0)).alias("Records with NULL Transaction_ID"),
        F.coalesce(F.sum("neg_price"), F.lit(0)).alias("Records with Negative Price"),
        F.count(F.lit(1)).alias("Number_of_journeys"),
        F.coalesce(F.sum("delayed"), F.lit(0)).alias("Delayed Journeys"),
        F.coalesce(F.sum("cancelled"), F.lit(0)).alias("Cancelled Journeys"),
        F.coalesce(F.sum("refunds"), F.lit(0)).alias("Refund Requests"),
        F.coalesce(F.sum("null_route"), F.lit(0)).alias("NULL Route Duration"),
        F.coalesce(F.sum("null_delay"), F.lit(0)).alias("NULL Delay Duration"),
        F.coalesce(F.sum("compensated"), F.lit(0)).alias("Journeys with Compensation"),
        F.sum("price").cast("decimal(38,2)").cast("bigint").alias("Total Original Revenue"),
        F.sum("net").cast("decimal(38,2)").cast("bigint").alias("Total Revenue After Refund"),
        F.sum("paid").cast("decimal(38,2)").cast("bigint").alias("Total Compensation Paid"),
    )
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(f"`{m}`").cast("bigint").alias("value"))
                    for m in SUMMARY_METRICS
                ]
            )
        ).alias("r")
    ).select("r.*")


# ------------------------------------------------------------- raw checks

def dq_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Raw rows occurring more than once, identical in all 18 columns, with copies.

    Only rows whose hash occurs more than once are grouped."""
    return (
        maybe_repeated(raw, [_c(c) for c in TICKET_COLUMNS], "_again")
        .filter("_again")
        .groupBy(*TICKET_COLUMNS)
        .agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .filter(F.col("copies") > 1)
    )


def dq_prebooked_notice(bronze: DataFrame) -> DataFrame:
    """Advance tickets bought less than 24 hours before departure."""
    notice = (
        F.datediff(_c("date_of_journey"), _c("date_of_purchase")) * 86400
        + _c("departure_time")
        - _c("time_of_purchase")
    ).cast("double") / F.lit(3600.0)
    return (
        bronze.filter(upper_trim(_c("ticket_type")) == F.lit("ADVANCE"))
        .select("transaction_id", notice.alias("notice_hours"))
        .filter(F.col("notice_hours") < 24)
    )


def dq_missing_arrival(bronze: DataFrame) -> DataFrame:
    not_cancelled = F.coalesce(upper_trim(_c("journey_status")) != F.lit("CANCELLED"), F.lit(True))
    return bronze.filter(_c("actual_arrival_time").isNull() & not_cancelled).select("transaction_id", "journey_status")


def _label(c: Column) -> Column:
    """Upper-cased label with surrounding whitespace (CR included) removed."""
    return F.upper(strip_whitespace(c))


def dq_status_conflicts(bronze: DataFrame) -> DataFrame:
    status = _label(_c("journey_status"))
    refund_yes = _label(_c("refund_request")).isin("YES", "Y")
    reason_present = _c("reason_for_delay").isNotNull() & (_label(_c("reason_for_delay")) != "")
    rules = {
        "delayed_not_late": (status == "DELAYED") & (_c("actual_arrival_time") <= _c("arrival_time")),
        "on_time_refund": (status == "ON TIME") & refund_yes,
        "on_time_reason": (status == "ON TIME") & reason_present,
    }
    names = F.array(*[F.when(_flag(cond), F.lit(name)) for name, cond in rules.items()])
    return bronze.select(F.explode(F.array_compact(names)).alias("rule"), "transaction_id")


STANDARDIZED_COLUMNS = [
    "purchase_type",
    "payment_method",
    "railcard",
    "ticket_class",
    "ticket_type",
    "departure_station",
    "arrival_destination",
    "journey_status",
    "reason_for_delay",
    "refund_request",
]


def standardize_text(raw: DataFrame) -> DataFrame:
    """Proper-case the label and station columns of raw rows; other columns unchanged.

    The columns go through one expression as an array: an expression for each
    would make the generated methods too long for the JVM to compile."""
    texts = F.transform(F.array(*[_c(c) for c in STANDARDIZED_COLUMNS]), proper_case)
    changed = {c: _c("_texts")[i] for i, c in enumerate(STANDARDIZED_COLUMNS)}
    return raw.select("*", texts.alias("_texts")).select(*[changed.get(c, _c(c)).alias(c) for c in TICKET_COLUMNS])


def dq_service_conflicts(silver: DataFrame) -> DataFrame:
    """Services whose tickets disagree on status, actual arrival or delay reason.

    A service is one train: (origin, destination, journey date, departure time),
    stations folded.  Tickets of one train should share its outcome, so more
    than one distinct non-NULL status (folded), actual arrival time or reason
    (folded) flags the service.  Most services have few tickets, so each one's
    tickets are brought together first and its distinct values gathered there; a
    service has no more of them than tickets on one train."""
    service = [
        fold(_c("departure_station")).alias("_o"),
        fold(_c("arrival_destination")).alias("_d"),
        _c("date_of_journey"),
        _c("departure_time"),
    ]
    distinct = lambda value: F.size(F.collect_set(value)).cast("bigint")
    tickets = silver.select(*service, "departure_station", "arrival_destination", "journey_status", "actual_arrival_time", "reason_for_delay")
    keys = ["_o", "_d", "date_of_journey", "departure_time"]
    grouped = tickets.repartition(*keys).groupBy(*keys).agg(
        F.min("departure_station").alias("departure_station"),
        F.min("arrival_destination").alias("arrival_destination"),
        F.count(F.lit(1)).cast("bigint").alias("tickets"),
        distinct(fold(_c("journey_status"))).alias("statuses"),
        distinct(_c("actual_arrival_time")).alias("arrival_times"),
        distinct(fold(_c("reason_for_delay"))).alias("reasons"),
    )
    return grouped.filter((F.col("statuses") > 1) | (F.col("arrival_times") > 1) | (F.col("reasons") > 1)).select(
        "departure_station",
        "arrival_destination",
        "date_of_journey",
        "departure_time",
        "tickets",
        "statuses",
        "arrival_times",
        "reasons",
    )
