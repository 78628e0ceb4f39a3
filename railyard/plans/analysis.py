"""Analysis rules: clean raw ticket rows, then add the reporting features.

Cleaning runs in order; each step sees the previous step's output:

1. whole-value missing tokens become NULL;
2. surrounding whitespace (CR, tabs, no-break spaces included) is stripped;
3. railcard, ticket type and delay reason are relabelled;
4. dates, journey times and price are typed, failures NULL, and a missing
   actual arrival becomes midnight;
5. rows with a negative or unknown price, or a journey before the purchase,
   are dropped;
6. a non-cancelled journey that arrived on time or early is relabelled On Time,
   and every On Time row gets reason No Delay and refund No;
7. Edinburgh becomes Edinburgh Waverley and the route label is built.

Labels compare exactly (case-sensitive); repeated rows stay.  Everything is
one chain of projections and one filter, so it runs in a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.functions.clock import clock_hour, parse_clock_strict, parse_iso_date
from railyard.functions.labels import band, map_labels
from railyard.functions.text import strip_whitespace
from railyard.sources.schemas import MONEY, TICKET_COLUMNS

# Whole values read as missing.
MISSING_TOKENS = ["", "None", "N/A", "n/a", "NA", "nan", "NaN", "NULL", "null", "<NA>"]

# Relabelling of the analysis rules.
RAILCARD_NO_RAILCARD = ["None", "nan"]
TICKET_TYPE_LABELS = {"Advance": "Pre-Booked", "Anytime": "Instant-Booked"}
REASON_LABELS = {
    "Staffing": "Staff Shortage",
    "Weather Conditions": "Weather",
    "Signal failure": "Signal Failure",
    "nan": "No Delay",
}
EDINBURGH = {"Edinburgh": "Edinburgh Waverley"}

ON_TIME = "On Time"
DELAYED = "Delayed"
CANCELLED = "Cancelled"

CLEAN_COLUMNS = TICKET_COLUMNS + ["route_name"]


_LONGEST_TOKEN = max(len(t.encode("utf-8")) for t in MISSING_TOKENS)


def _null_tokens(c: Column, any_case: bool = False) -> Column:
    """NULL for a missing-value token; longer values skip the comparison."""
    token = F.lower(c).isin(sorted({t.lower() for t in MISSING_TOKENS})) if any_case else c.isin(MISSING_TOKENS)
    return F.when((F.octet_length(c) > _LONGEST_TOKEN) | ~token, c)


def _relabel(c: Column, labels: dict[str, str], any_case: bool) -> Column:
    """Replace retired labels, which match exactly or in any case."""
    return map_labels(F.lower(c), {old.lower(): new for old, new in labels.items()}, c) if any_case else map_labels(c, labels, c)


#: Flags of ``clean_candidates``: the row is valid; its actual arrival is a time.
KEEP, ARRIVED = "_keep", "_arrived"


def analysis_clean(raw: DataFrame) -> DataFrame:
    """Cleaned ticket rows under the analysis rules (19 columns)."""
    return keep_valid(clean_candidates(raw)).select(*CLEAN_COLUMNS)


def keep_valid(candidates: DataFrame) -> DataFrame:
    """The rows that pass step 5, without the validity flag."""
    return candidates.filter(F.col(KEEP)).drop(KEEP)


def clean_candidates(raw: DataFrame, any_case: bool = False, flags: Sequence[str] = (KEEP,)) -> DataFrame:
    """Every raw row after steps 1-7, with ``_keep`` marking the rows step 5 keeps.

    With ``any_case``, missing tokens and retired labels match in any case, and
    the refund answers Y and N are written out.  ``flags`` names the flags to add.

    Storing candidates with the flag, rather than filtering while building,
    keeps the whole cleaning in one parallel projection; readers filter on the
    stored flag."""
    # 1 and 2: missing tokens, then whitespace.
    step = raw.select(*[strip_whitespace(_null_tokens(F.col(c), any_case)).alias(c) for c in TICKET_COLUMNS])

    # 3: relabel.
    status = F.col("journey_status")
    reason = F.col("reason_for_delay")
    step = step.withColumns(
        {
            "railcard": F.when(
                F.col("railcard").isNull() | F.col("railcard").isin(RAILCARD_NO_RAILCARD), F.lit("No Railcard")
            ).otherwise(F.col("railcard")),
            "ticket_type": _relabel(F.col("ticket_type"), TICKET_TYPE_LABELS, any_case),
            "reason_for_delay": F.when(
                reason.isNull(), F.when(status == F.lit(ON_TIME), F.lit("No Delay")).otherwise(F.lit("Unknown"))
            ).otherwise(_relabel(reason, REASON_LABELS, any_case)),
        }
    )
    if any_case:
        step = step.withColumn("refund_request", _relabel(F.col("refund_request"), {"Y": "Yes", "N": "No"}, any_case))

    # 4: typing.
    step = step.withColumns(
        {
            "date_of_purchase": parse_iso_date(F.col("date_of_purchase")),
            "date_of_journey": parse_iso_date(F.col("date_of_journey")),
            "departure_time": parse_clock_strict(F.col("departure_time")),
            "arrival_time": parse_clock_strict(F.col("arrival_time")),
            "actual_arrival_time": parse_clock_strict(F.col("actual_arrival_time")),
            "price": F.col("price").try_cast(MONEY),
        }
    )
    if ARRIVED in flags:
        step = step.withColumn(ARRIVED, F.col("actual_arrival_time").isNotNull())
    step = step.withColumn("actual_arrival_time", F.coalesce("actual_arrival_time", F.lit(0)))

    # 5: mark invalid rows; NULL fails.
    step = step.withColumn(
        KEEP, F.coalesce((F.col("price") >= 0) & (F.col("date_of_journey") >= F.col("date_of_purchase")), F.lit(False))
    )

    # 6: on-time repair, then on-time rows carry no reason and no refund.
    repaired = F.when(
        (F.col("actual_arrival_time") <= F.col("arrival_time")) & ~F.col("journey_status").eqNullSafe(F.lit(CANCELLED)),
        F.lit(ON_TIME),
    ).otherwise(F.col("journey_status"))
    step = step.withColumn("journey_status", repaired)
    on_time = F.col("journey_status") == F.lit(ON_TIME)
    step = step.withColumns(
        {
            "reason_for_delay": F.when(on_time, F.lit("No Delay")).otherwise(F.col("reason_for_delay")),
            "refund_request": F.when(on_time, F.lit("No")).otherwise(F.col("refund_request")),
        }
    )

    # 7: station spelling and route label.
    step = step.withColumns(
        {
            "departure_station": _relabel(F.col("departure_station"), EDINBURGH, any_case),
            "arrival_destination": _relabel(F.col("arrival_destination"), EDINBURGH, any_case),
        }
    )
    return step.withColumn(
        "route_name", F.concat(F.col("departure_station"), F.lit(" to "), F.col("arrival_destination"))
    ).select(*CLEAN_COLUMNS, *flags)


# ---------------------------------------------------------------- features

ENRICHED_COLUMNS = CLEAN_COLUMNS + [
    "time_of_day",
    "is_weekend",
    "day_type",
    "day_name",
    "delay_minutes",
    "delay_severity",
    "peak_hour_flag",
    "revenue_at_risk",
    "revenue_tier",
    "compensation_factor",
    "net_revenue",
    "loss_amount",
    "journey_performance",
    "is_on_time_flag",
    "is_delayed_flag",
    "is_cancelled_flag",
    "lead_time_days",
]

TIMES_OF_DAY = ["Morning", "Afternoon", "Evening", "Night"]
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
SEVERITIES = ["On Schedule", "Almost On Time", "Delayed", "Heavily Delayed", "Critical Delay"]
REVENUE_TIERS = ["Budget", "Standard", "Premium", "Luxury"]
PERFORMANCE_RATINGS = ["Good", "Average", "Poor"]


def time_of_day(departure: Column) -> Column:
    """Morning 6-11, Afternoon 12-16, Evening 17-21 by departure hour; else or NULL Night."""
    hour = clock_hour(departure)
    return band(
        hour,
        [(hour.between(6, 11), "Morning"), (hour.between(12, 16), "Afternoon"), (hour.between(17, 21), "Evening")],
        "Night",
    )


def is_weekend(day: Column) -> Column:
    return F.coalesce((F.weekday(day) >= 5).cast("int"), F.lit(0))


def peak_hour_flag(day: Column, departure: Column) -> Column:
    """Peak on Monday-Friday departures in hours 6-8 or 16-18; else or NULL Off-Peak."""
    hour = clock_hour(departure)
    peak = (F.weekday(day) < 5) & (hour.between(6, 8) | hour.between(16, 18))
    return F.when(peak, F.lit("Peak")).otherwise(F.lit("Off-Peak"))


def delay_minutes(status: Column, arrival: Column, actual: Column) -> Column:
    """Minutes late for Delayed journeys, floored at 0; 0 otherwise or when unknown."""
    late = (actual - arrival).cast("double") / F.lit(60.0)
    return F.when(status == F.lit(DELAYED), F.coalesce(F.greatest(late, F.lit(0.0)), F.lit(0.0))).otherwise(F.lit(0.0))


def compensation_factor(minutes: Column) -> Column:
    """1 from 60 minutes, 0.5 from 30, 0.25 from 15, else 0."""
    return (
        F.when(minutes >= 60, F.lit(1.0))
        .when(minutes >= 30, F.lit(0.5))
        .when(minutes >= 15, F.lit(0.25))
        .otherwise(F.lit(0.0))
        .cast("decimal(3,2)")
    )


def enrich_tickets(clean: DataFrame) -> DataFrame:
    """Cleaned rows plus the analysis features (36 columns; a ``_keep`` flag is carried along)."""
    status = F.col("journey_status")
    minutes = F.col("delay_minutes")
    step = clean.withColumns(
        {
            "time_of_day": time_of_day(F.col("departure_time")),
            "is_weekend": is_weekend(F.col("date_of_journey")),
            "day_name": F.date_format(F.col("date_of_journey"), "EEEE"),
            "delay_minutes": delay_minutes(status, F.col("arrival_time"), F.col("actual_arrival_time")),
            "peak_hour_flag": peak_hour_flag(F.col("date_of_journey"), F.col("departure_time")),
            "revenue_at_risk": F.when(F.col("refund_request") == F.lit("Yes"), F.col("price"))
            .otherwise(F.lit(0))
            .cast(MONEY),
            "revenue_tier": band(
                F.col("price"),
                [(F.col("price") < 20, "Budget"), (F.col("price") < 50, "Standard"), (F.col("price") < 100, "Premium")],
                "Luxury",
            ),
            "lead_time_days": F.datediff(F.col("date_of_journey"), F.col("date_of_purchase")),
        }
    )
    step = step.withColumns(
        {
            "day_type": F.when(F.col("is_weekend") == 1, F.lit("Weekend")).otherwise(F.lit("Weekday")),
            "delay_severity": F.when(status.isNull() | (status != F.lit(DELAYED)), F.lit("On Schedule"))
            .when(minutes <= 15, F.lit("Almost On Time"))
            .when(minutes <= 30, F.lit("Delayed"))
            .when(minutes <= 60, F.lit("Heavily Delayed"))
            .otherwise(F.lit("Critical Delay")),
            "compensation_factor": compensation_factor(minutes),
            "journey_performance": F.when((status == F.lit(CANCELLED)) | (minutes > 30), F.lit("Poor"))
            .when(status == F.lit(DELAYED), F.lit("Average"))
            .otherwise(F.lit("Good")),
            "is_on_time_flag": status.eqNullSafe(F.lit(ON_TIME)).cast("int"),
            "is_delayed_flag": status.eqNullSafe(F.lit(DELAYED)).cast("int"),
            "is_cancelled_flag": status.eqNullSafe(F.lit(CANCELLED)).cast("int"),
        }
    )
    net = (F.col("price") * (F.lit(1).cast("decimal(1,0)") - F.col("compensation_factor"))).cast("decimal(14,4)")
    step = step.withColumn("net_revenue", net)
    step = step.withColumn("loss_amount", (F.col("price") - F.col("net_revenue")).cast("decimal(14,4)"))
    return step.select(*ENRICHED_COLUMNS, *([KEEP] if KEEP in clean.columns else []))


def enriched_candidates(raw: DataFrame) -> DataFrame:
    """Enriched features for every raw row, with the ``_keep`` flag.

    Listeners get the numbers of all and of valid rows as ``cleaned_tickets``.
    Counting them here also keeps cleaning and features in two generated
    methods; a single one would be too long for the JVM to compile."""
    counts = F.count(F.lit(1)).alias("rows"), F.count_if(F.col(KEEP)).alias("valid_rows")
    return enrich_tickets(clean_candidates(raw).observe("cleaned_tickets", *counts))


def enriched_from_raw(raw: DataFrame) -> DataFrame:
    return enrich_tickets(analysis_clean(raw))


# ---------------------------------------------------------------- reviews

def label_variants(clean: DataFrame) -> DataFrame:
    """Label variants for review, each with its row count: (status, reason) pairs,
    origins spelled like Edinburgh, and route labels with their stations."""
    pairs = clean.groupBy("journey_status", "reason_for_delay").agg(F.count(F.lit(1)).alias("rows"))
    edin = (
        clean.filter(F.col("departure_station").contains("Edin"))
        .groupBy("departure_station")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    routes = clean.groupBy("route_name", "departure_station", "arrival_destination").agg(
        F.count(F.lit(1)).alias("rows")
    )
    none = F.lit(None).cast("string")
    return (
        pairs.select(
            F.lit("status_reason").alias("kind"),
            F.col("journey_status").alias("first_value"),
            F.col("reason_for_delay").alias("second_value"),
            none.alias("third_value"),
            "rows",
        )
        .unionByName(
            edin.select(
                F.lit("edin_origin").alias("kind"),
                F.col("departure_station").alias("first_value"),
                none.alias("second_value"),
                none.alias("third_value"),
                "rows",
            )
        )
        .unionByName(
            routes.select(
                F.lit("route").alias("kind"),
                F.col("route_name").alias("first_value"),
                F.col("departure_station").alias("second_value"),
                F.col("arrival_destination").alias("third_value"),
                "rows",
            )
        )
    )


# Labels the analysis cleaning retires, per column.
LEGACY_LABELS = [
    ("railcard", "None"),
    ("railcard", "nan"),
    ("ticket_type", "Advance"),
    ("ticket_type", "Anytime"),
    ("reason_for_delay", "Staffing"),
    ("reason_for_delay", "Weather Conditions"),
    ("reason_for_delay", "Signal failure"),
    ("reason_for_delay", "nan"),
    ("departure_station", "Edinburgh"),
    ("arrival_destination", "Edinburgh"),
]


def dq_legacy_labels(clean: DataFrame) -> DataFrame:
    """Retired labels that survive cleaning: (column_name, legacy_label, value, rows).

    A value matches a retired label when equal ignoring case.  The columns are
    unpivoted into (column, value) pairs, then matched against the small list
    of retired labels.
    """
    columns = sorted({c for c, _ in LEGACY_LABELS})
    long = clean.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    match = None
    for column, label in LEGACY_LABELS:
        cond = (F.col("column_name") == F.lit(column)) & (F.lower(F.col("value")) == F.lit(label.lower()))
        match = F.when(cond, F.lit(label)) if match is None else match.when(cond, F.lit(label))
    return (
        long.withColumn("legacy_label", match)
        .filter(F.col("legacy_label").isNotNull())
        .groupBy("column_name", "legacy_label", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def off_peak_compliance(enriched: DataFrame) -> DataFrame:
    """Off-Peak tickets used at Peak times (Violation) against all other tickets."""
    violation = (F.col("ticket_type") == F.lit("Off-Peak")) & (F.col("peak_hour_flag") == F.lit("Peak"))
    counts = enriched.agg(
        F.count_if(F.coalesce(violation, F.lit(False))).alias("violation"),
        F.count_if(~F.coalesce(violation, F.lit(False))).alias("compliant"),
    )
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("Violation").alias("compliance"), F.col("violation").cast("bigint").alias("tickets")),
                F.struct(F.lit("Compliant").alias("compliance"), F.col("compliant").cast("bigint").alias("tickets")),
            )
        ).alias("r")
    ).select("r.*")
