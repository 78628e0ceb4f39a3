"""Star schema over enriched tickets: four dimensions and one fact table.

Dimensions are distinct attribute tuples (NULL equal to NULL) with dense keys.
The fact keeps one row per enriched ticket, repeated rows included, and finds
each key by a NULL-safe equality join to its dimension; dimensions are
broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.operators.joins import attach_key
from railyard.operators.keys import dense_keys

DATE_ATTRIBUTES = ["date_of_journey"]
ROUTE_ATTRIBUTES = ["departure_station", "arrival_destination", "route_name"]
JOURNEY_ATTRIBUTES = ["journey_status", "reason_for_delay", "delay_severity", "journey_performance"]
TICKET_ATTRIBUTES = ["ticket_class", "ticket_type", "railcard", "revenue_tier"]

DIMENSIONS = {
    "dim_date": (DATE_ATTRIBUTES, "date_key"),
    "dim_route": (ROUTE_ATTRIBUTES, "route_key"),
    "dim_journey": (JOURNEY_ATTRIBUTES, "journey_key"),
    "dim_ticket": (TICKET_ATTRIBUTES, "ticket_key"),
}

FACT_COLUMNS = [
    "transaction_id",
    "date_key",
    "route_key",
    "journey_key",
    "ticket_key",
    "price",
    "net_revenue",
    "revenue_at_risk",
    "delay_minutes",
    "lead_time_days",
    "compensation_factor",
    "time_of_day",
    "peak_hour_flag",
    "is_on_time_flag",
    "is_delayed_flag",
    "is_cancelled_flag",
]


def dim_date(enriched: DataFrame) -> DataFrame:
    dates = enriched.select("date_of_journey").distinct()
    keyed = dense_keys(dates, DATE_ATTRIBUTES, "date_key")
    d = F.col("date_of_journey")
    weekend = F.coalesce((F.weekday(d) >= 5).cast("int"), F.lit(0))
    return keyed.select(
        "date_of_journey",
        weekend.alias("is_weekend"),
        F.when(weekend == 1, F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("day_type"),
        "date_key",
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.year(d).alias("year"),
    )


def _dimension(enriched: DataFrame, name: str) -> DataFrame:
    attributes, key = DIMENSIONS[name]
    return dense_keys(enriched.select(*attributes).distinct(), attributes, key).select(*attributes, key)


def dim_route(enriched: DataFrame) -> DataFrame:
    return _dimension(enriched, "dim_route")


def dim_journey(enriched: DataFrame) -> DataFrame:
    return _dimension(enriched, "dim_journey")


def dim_ticket(enriched: DataFrame) -> DataFrame:
    return _dimension(enriched, "dim_ticket")


BUILDERS = {"dim_date": dim_date, "dim_route": dim_route, "dim_journey": dim_journey, "dim_ticket": dim_ticket}


def fact_tickets(enriched: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    fact = enriched
    for name, (attributes, key) in DIMENSIONS.items():
        fact = attach_key(fact, dimensions[name], attributes, key)
    return fact.select(*FACT_COLUMNS)
