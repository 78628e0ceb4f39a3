"""Business views beyond the chart tables: discount leakage, railcard and route
scorecards, weekly service, a revenue forecast, rule-set reconciliation,
approximate sketches for very large volumes, and table profiling/sampling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.clock import format_clock
from railyard.operators.aggregates import mean_pct, pct
from railyard.plans.analysis import CANCELLED, DELAYED
from railyard.plans.warehouse import DEFAULT_AS_OF

NET = "decimal(24,4)"
GROSS = "decimal(24,2)"

# Analysis labels that read as a discount-rate label.
TYPE_RATE_LABELS = {"Pre-Booked": "Advance", "Instant-Booked": "Anytime"}
RAILCARD_RATE_LABELS = {"No Railcard": "None"}


def _relabel(c: Column, mapping: dict[str, str]) -> Column:
    out = c
    for source, target in mapping.items():
        out = F.when(c == F.lit(source), F.lit(target)).otherwise(out)
    return out


def discount_leakage(enriched: DataFrame, rates: DataFrame) -> DataFrame:
    """Potential full-fare gross, discount loss, refund exposure and net revenue
    per (ticket type, railcard); a label without a rate has rate 0."""
    small = (rates.select("kind", "label", F.col("rate").cast("double").alias("rate")))
    type_rates = small.filter(F.col("kind") == "ticket_type").select(
        F.col("label").alias("_type_label"), F.col("rate").alias("_type_rate")
    )
    card_rates = small.filter(F.col("kind") == "railcard").select(
        F.col("label").alias("_card_label"), F.col("rate").alias("_card_rate")
    )
    rows = enriched.withColumns(
        {
            "_type_key": _relabel(F.col("ticket_type"), TYPE_RATE_LABELS),
            "_card_key": _relabel(F.col("railcard"), RAILCARD_RATE_LABELS),
        }
    )
    rows = rows.join(type_rates, rows["_type_key"] == type_rates["_type_label"], "left").join(
        card_rates, rows["_card_key"] == card_rates["_card_label"], "left"
    )
    price = F.col("price").cast("double")
    potential = price / ((1 - F.coalesce(F.col("_type_rate"), F.lit(0.0))) * (1 - F.coalesce(F.col("_card_rate"), F.lit(0.0))))
    return rows.groupBy("ticket_type", "railcard").agg(
        F.count(F.lit(1)).cast("bigint").alias("tickets"),
        F.sum(potential).alias("potential_gross"),
        F.coalesce(F.sum(potential - price), F.lit(0.0)).alias("discount_loss"),
        F.sum("revenue_at_risk").cast(GROSS).alias("refund_exposure"),
        F.sum("net_revenue").cast(NET).alias("net_revenue"),
    )


def railcard_profile(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("railcard").agg(
        F.count(F.lit(1)).cast("bigint").alias("tickets"),
        F.sum("price").cast(GROSS).alias("gross_revenue"),
        F.sum("net_revenue").cast(NET).alias("net_revenue"),
        pct(F.count_if(F.col("peak_hour_flag") == F.lit("Peak")), F.count(F.lit(1))).alias("peak_share_pct"),
    )


def weekly_service(enriched: DataFrame, target: float = 90.0) -> DataFrame:
    """Tickets and on-time rate per Monday-to-Sunday week, flagged below ``target`` percent."""
    d = F.col("date_of_journey")
    week_start = F.date_sub(d, F.weekday(d))
    weekly = (
        enriched.filter(d.isNotNull())
        .groupBy(week_start.alias("week_start"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("tickets"), mean_pct(F.col("is_on_time_flag")).alias("on_time_pct"))
    )
    return weekly.withColumn("below_target", F.col("on_time_pct") < F.lit(float(target)))


def route_scorecard(enriched: DataFrame) -> DataFrame:
    """Per route: volume, net revenue, delayed and cancelled rates, and the main
    cause of disruption with its share (ties by reason ascending)."""
    routes = enriched.filter(F.col("route_name").isNotNull())
    base = routes.groupBy("route_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("tickets"),
        F.sum("net_revenue").cast(NET).alias("net_revenue"),
        mean_pct(F.col("is_delayed_flag")).alias("delayed_pct"),
        mean_pct(F.col("is_cancelled_flag")).alias("cancelled_pct"),
    )
    causes = (
        routes.filter(F.col("journey_status").isin(DELAYED, CANCELLED) & F.col("reason_for_delay").isNotNull())
        .groupBy("route_name", "reason_for_delay")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ranked = causes.withColumns(
        {
            "_rank": F.row_number().over(
                Window.partitionBy("route_name").orderBy(F.col("_n").desc(), F.col("reason_for_delay").asc())
            ),
            "_total": F.sum("_n").over(Window.partitionBy("route_name")),
        }
    )
    main = ranked.filter(F.col("_rank") == 1).select(
        "route_name",
        F.col("reason_for_delay").alias("main_cause"),
        pct(F.col("_n"), F.col("_total")).alias("main_cause_share_pct"),
    )
    return base.join(main, "route_name", "left")


def last_journey_date(enriched: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> dt.date | None:
    """The latest journey date up to ``as_of``, of rows with or without a route."""
    return enriched.filter(F.col("date_of_journey") <= F.lit(str(as_of)).cast("date")).agg(F.max("date_of_journey")).first()[0]


#: Day from which the forecast counts days before it knows a route's first one.
_DAY_ZERO = "2000-01-01"


def forecast_revenue(enriched: DataFrame, days: int = 28, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Daily net revenue per route for ``days`` days after the last journey date,
    from a least-squares trend over days since the route's first date plus the
    mean residual of the forecast day's weekday.  Journeys after ``as_of``, such
    as mistyped years, influence nothing.

    Trend and weekday effects follow from the same sums per route and weekday,
    so tickets are read once and daily totals are made once.  Only these sums,
    seven rows a route, are compared across routes to find the last date."""
    c = F.col
    known = enriched.filter(c("date_of_journey") <= F.lit(str(as_of)).cast("date"))
    daily = known.groupBy("route_name", "date_of_journey").agg(F.sum("net_revenue").cast("double").alias("y"))
    t = F.datediff("date_of_journey", F.lit(_DAY_ZERO).cast("date")).cast("double")
    sums = {"n": F.count(F.lit(1)).cast("double"), "st": F.sum(t), "sy": F.sum("y"), "stt": F.sum(t * t), "sty": F.sum(t * c("y"))}
    weekly = daily.groupBy("route_name", F.weekday("date_of_journey").alias("weekday")).agg(
        *[total.alias(name) for name, total in sums.items()], F.min(t).alias("first"), F.max("date_of_journey").alias("last")
    )
    own = F.map_from_entries(F.collect_list(F.struct("weekday", F.struct("n", "st", "sy"))))
    routes = weekly.groupBy("route_name").agg(
        *[F.sum(name).alias(name) for name in sums], F.min("first").alias("first"), F.max("last").alias("last"), own.alias("weekdays")
    )
    routes = routes.withColumn("last", F.max("last").over(Window.partitionBy())).filter(c("route_name").isNotNull())
    # From here on, days count from the route's first one.
    routes = routes.withColumns(
        {
            "st": c("st") - c("n") * c("first"),
            "stt": c("stt") - 2 * c("first") * c("st") + c("n") * c("first") * c("first"),
            "sty": c("sty") - c("first") * c("sy"),
        }
    )
    spread = c("n") * c("stt") - c("st") * c("st")
    routes = routes.withColumn("b", F.when(spread > 0, (c("n") * c("sty") - c("st") * c("sy")) / spread).otherwise(0.0))
    routes = routes.withColumn("a", (c("sy") - c("b") * c("st")) / c("n"))
    ahead = routes.select("*", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("ahead")).withColumn("forecast_date", F.date_add("last", c("ahead")))
    ahead = ahead.withColumn("day", F.try_element_at("weekdays", F.weekday("forecast_date")))
    effect = (c("day.sy") - c("b") * (c("day.st") - c("day.n") * c("first"))) / c("day.n") - c("a")
    trend = c("a") + c("b") * (F.datediff("forecast_date", F.lit(_DAY_ZERO).cast("date")) - c("first"))
    return ahead.select("route_name", "forecast_date", (trend + F.coalesce(effect, F.lit(0.0))).alias("forecast"))


# ------------------------------------------------------------ reconcile

RECONCILED_COLUMNS = [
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
]


def _as_text(df: DataFrame, column: str) -> Column:
    """A column as comparison text: dates yyyy-MM-dd, times HH:mm:ss, money 0.00."""
    dtype = dict(df.dtypes)[column]
    c = F.col(column)
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    if dtype == "int":
        return format_clock(c)
    if dtype.startswith("decimal"):
        return c.cast("decimal(20,2)").cast("string")
    return c


def _hashed_values(df: DataFrame, other: DataFrame, side: str) -> DataFrame:
    """Ids with the side that has them and a 64-bit hash of every shared column's value.

    Columns whose type differs in the other table are compared as text."""
    own, others = dict(df.dtypes), dict(other.dtypes)
    hashes = [F.xxhash64(F.col(c) if own[c] == others[c] else _as_text(df, c)).alias(f"_{c}") for c in RECONCILED_COLUMNS]
    return df.filter(F.col("transaction_id").isNotNull()).select("transaction_id", F.lit(side).alias("_side"), *hashes)


def reconcile_rule_sets(silver: DataFrame, enriched: DataFrame) -> DataFrame:
    """Ids on one side only, and per shared column the ids whose values differ.

    Only ids that a side has once count for it.  Both sides meet in one shuffle by
    id, with a hash for each value: the two hashes of an id cancel out if its
    values are equal.  Ids hardly repeat within a side, so they are not
    aggregated before the shuffle."""
    both_sides = _hashed_values(silver, enriched, "w").unionByName(_hashed_values(enriched, silver, "a")).repartition("transaction_id")
    ids = both_sides.groupBy("transaction_id").agg(
        (F.count_if(F.col("_side") == "w") == 1).alias("in_w"),
        (F.count_if(F.col("_side") == "a") == 1).alias("in_a"),
        *[F.bit_xor(f"_{c}").alias(f"x_{c}") for c in RECONCILED_COLUMNS],
    )
    in_w, in_a = F.col("in_w"), F.col("in_a")
    counts = ids.agg(
        F.count_if(in_w & ~in_a).alias("only_warehouse"),
        F.count_if(in_a & ~in_w).alias("only_analysis"),
        *[F.count_if(in_w & in_a & (F.col(f"x_{c}") != 0)).alias(f"d_{c}") for c in RECONCILED_COLUMNS],
    )
    none = F.lit(None).cast("string")
    rows = [
        F.struct(F.lit("only_warehouse").alias("measure"), none.alias("column_name"), F.col("only_warehouse").alias("ids")),
        F.struct(F.lit("only_analysis").alias("measure"), none.alias("column_name"), F.col("only_analysis").alias("ids")),
    ] + [
        F.struct(F.lit("differs").alias("measure"), F.lit(c).alias("column_name"), F.col(f"d_{c}").alias("ids"))
        for c in RECONCILED_COLUMNS
    ]
    out = counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.withColumn("ids", F.col("ids").cast("bigint"))


# ---------------------------------------------------------- sketches

def approx_price_quartiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of price per rating with rank error at most about n / ``accuracy``."""
    q = F.percentile_approx(F.col("price").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return (
        enriched.filter(F.col("price").isNotNull() & F.col("journey_performance").isNotNull())
        .groupBy("journey_performance")
        .agg(q.alias("_q"))
        .select("journey_performance", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    )


def approx_distinct_services(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct services (origin, destination, date, departure) per origin."""
    service = F.struct("departure_station", "arrival_destination", "date_of_journey", "departure_time")
    return (
        silver.filter(F.col("departure_station").isNotNull())
        .groupBy("departure_station")
        .agg(F.approx_count_distinct(service, rsd).cast("bigint").alias("services"))
    )


# ------------------------------------------------------ profile and sample

def profile_table(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, total rows and non-NULL values, in one scan."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f"`{c}`")).alias(f"_nn_{i}") for i, c in enumerate(df.columns)])
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(t).alias("data_type"),
            F.col("_rows").cast("bigint").alias("rows"),
            F.col(f"_nn_{i}").cast("bigint").alias("non_null"),
        )
        for i, (c, t) in enumerate(df.dtypes)
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def sample_rows(df: DataFrame, n: int = 20) -> DataFrame:
    """A repeatable sample of ``n`` rows: the rows with the smallest hash of their
    values (ties broken by the values), independent of file layout."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    order = [F.xxhash64(*cols).asc()] + [c.asc_nulls_first() for c in cols]
    return df.orderBy(*order).limit(n)


def monthly_route_punctuality(enriched: DataFrame) -> DataFrame:
    """On-time, delayed and cancelled rates and mean delay per route and journey
    month, to show seasonal patterns per route."""
    month = F.trunc(F.col("date_of_journey"), "month")
    return (
        enriched.filter(F.col("route_name").isNotNull() & F.col("date_of_journey").isNotNull())
        .groupBy("route_name", month.alias("journey_month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("tickets"),
            mean_pct(F.col("is_on_time_flag")).alias("on_time_pct"),
            mean_pct(F.col("is_delayed_flag")).alias("delayed_pct"),
            mean_pct(F.col("is_cancelled_flag")).alias("cancelled_pct"),
            F.avg(F.col("delay_minutes")).alias("mean_delay"),
        )
    )
