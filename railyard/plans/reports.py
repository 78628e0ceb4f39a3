"""Reports over enriched tickets: the tables behind the analysis charts.

Each report is a pure function of the enriched ticket DataFrame.  Plans are
scan -> partial aggregate -> small shuffle -> final aggregate, with top-k
limits, label completion and shares computed on the aggregated rows only.
Money sums are exact decimals; rates and shares are percentages.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.clock import clock_hour
from railyard.operators.aggregates import complete_labels, label_frame, mean_pct, pct, rate_pct, top_k
from railyard.plans.analysis import (
    CANCELLED,
    DELAYED,
    ON_TIME,
    PERFORMANCE_RATINGS,
    REVENUE_TIERS,
    SEVERITIES,
    TIMES_OF_DAY,
    WEEKDAYS,
)

NET = "decimal(24,4)"
GROSS = "decimal(24,2)"


def _disrupted() -> Column:
    return F.col("journey_status").isin(DELAYED, CANCELLED)


def _not_on_time() -> Column:
    return ~F.col("journey_status").eqNullSafe(F.lit(ON_TIME))


def _count() -> Column:
    return F.count(F.lit(1))


def _sum_net(name: str = "net_revenue") -> Column:
    return F.sum("net_revenue").cast(NET).alias(name)


def _mean(col: str, name: str) -> Column:
    return F.avg(F.col(col).cast("double")).alias(name)


def _exact_mean_price(name: str = "avg_price") -> Column:
    # Exact decimal mean of the non-NULL prices, given as a double.
    return (F.sum("price") / F.count("price")).cast("double").alias(name)


def overview(enriched: DataFrame) -> DataFrame:
    return enriched.agg(
        _count().cast("bigint").alias("tickets"),
        F.count_distinct("route_name").cast("bigint").alias("routes"),
        F.count_distinct("departure_station").cast("bigint").alias("origins"),
    )


def status_share(enriched: DataFrame) -> DataFrame:
    counts = (
        enriched.filter(F.col("journey_status").isNotNull())
        .groupBy("journey_status")
        .agg(_count().cast("bigint").alias("tickets"))
    )
    return counts.withColumn("share_pct", pct(F.col("tickets"), F.sum("tickets").over(Window.partitionBy())))


def _positive_delays(enriched: DataFrame) -> DataFrame:
    return enriched.filter(F.col("delay_minutes") > 0).select("delay_minutes")


def delay_histogram(enriched: DataFrame, bins: int = 30) -> DataFrame:
    """Positive delays in ``bins`` equal-width bins over [min, max]; the mean delay
    of Delayed rows on every row.  No rows when there are no positive delays."""
    stats = enriched.agg(
        F.min(F.when(F.col("delay_minutes") > 0, F.col("delay_minutes"))).alias("lo"),
        F.max(F.when(F.col("delay_minutes") > 0, F.col("delay_minutes"))).alias("hi"),
        F.avg(F.when(F.col("journey_status") == F.lit(DELAYED), F.col("delay_minutes"))).alias("mean_delay"),
    ).first()
    spark = enriched.sparkSession
    schema = "bin int, bin_start double, bin_end double, tickets bigint, mean_delay double"
    if stats is None or stats["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    d = F.col("delay_minutes")
    index = F.least(F.floor((d - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = _positive_delays(enriched).groupBy(index.alias("bin")).agg(_count().cast("bigint").alias("tickets"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        F.broadcast(grid)
        .join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_start"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_end"),
            F.coalesce(F.col("tickets"), F.lit(0)).cast("bigint").alias("tickets"),
            F.lit(stats["mean_delay"]).cast("double").alias("mean_delay"),
        )
        .orderBy("bin")
    )


def _disruption_rate(enriched: DataFrame, key: str, min_tickets: int, top: int) -> DataFrame:
    grouped = (
        enriched.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count("transaction_id").cast("bigint").alias("tickets"),
            F.count_if(F.coalesce(_disrupted(), F.lit(False))).cast("bigint").alias("disrupted"),
        )
        .filter(F.col("tickets") > min_tickets)
        .withColumn("disruption_rate_pct", pct(F.col("disrupted"), F.col("tickets")))
    )
    return top_k(grouped, top, [F.col("disruption_rate_pct").desc(), F.col(key).asc()])


def disrupted_stations(enriched: DataFrame, min_tickets: int = 100, top: int = 10) -> DataFrame:
    return _disruption_rate(enriched, "departure_station", min_tickets, top)


def bottleneck_routes(enriched: DataFrame, min_tickets: int = 50, top: int = 10) -> DataFrame:
    return _disruption_rate(enriched, "route_name", min_tickets, top)


def delay_after_4pm(enriched: DataFrame) -> DataFrame:
    period = F.when(clock_hour(F.col("departure_time")) >= 16, F.lit("After 4 PM")).otherwise(F.lit("Before 4 PM"))
    return enriched.groupBy(period.alias("period")).agg(_mean("delay_minutes", "mean_delay"))


def reasons_by_time_of_day(enriched: DataFrame) -> DataFrame:
    """Disrupted rows: reason mix within each time of day; unseen pairs 0."""
    rows = enriched.filter(
        _disrupted() & F.col("time_of_day").isNotNull() & F.col("reason_for_delay").isNotNull()
    )
    counts = rows.groupBy("time_of_day", "reason_for_delay").agg(_count().alias("n"))
    # Times of day come from a fixed domain of four; keep those seen with disruptions.
    grid = _grid(counts, "time_of_day", "reason_for_delay", row_labels=TIMES_OF_DAY).join(
        F.broadcast(_seen(counts, "time_of_day")), "time_of_day", "left_semi"
    )
    # At most four times of day, so their totals are a bounded broadcast.
    totals = counts.groupBy("time_of_day").agg(F.sum("n").alias("_total"))
    full = grid.join(counts, ["time_of_day", "reason_for_delay"], "left").fillna(0, subset=["n"])
    full = full.join(F.broadcast(totals), "time_of_day")
    return full.select(
        "time_of_day", "reason_for_delay", F.coalesce(pct(F.col("n"), F.col("_total")), F.lit(0.0)).alias("pct")
    )


def _grid(counts: DataFrame, row: str, col: str, row_labels=None, col_labels=None) -> DataFrame:
    """All (row, col) label pairs of a crosstab.

    Fixed label lists are literal arrays.  A data-driven side is the distinct
    values of the aggregated ``counts`` (one row per seen pair), and each of its
    values is paired with the other side's fixed labels by exploding an array,
    so no label set is ever gathered into one row.  When both sides are data
    driven, ``row_labels`` must name the fixed domain of the row side; the
    pairs are then limited to the row labels actually seen."""
    spark = counts.sparkSession
    if row_labels is not None and col_labels is not None:
        one = spark.range(1)
        return one.select(F.explode(F.array(*[F.lit(v) for v in row_labels])).alias(row)).select(
            row, F.explode(F.array(*[F.lit(v) for v in col_labels])).alias(col)
        )
    if col_labels is not None:
        return counts.select(row).distinct().select(row, F.explode(F.array(*[F.lit(v) for v in col_labels])).alias(col))
    if row_labels is not None:
        return counts.select(col).distinct().select(F.explode(F.array(*[F.lit(v) for v in row_labels])).alias(row), col)
    raise ValueError("one side of a crosstab needs a fixed label domain")


def _seen(counts: DataFrame, column: str) -> DataFrame:
    """The distinct values of a label column with a fixed small domain."""
    return counts.select(column).distinct()


def route_volume_revenue(enriched: DataFrame, top: int = 10) -> DataFrame:
    grouped = (
        enriched.filter(F.col("route_name").isNotNull())
        .groupBy("route_name")
        .agg(_count().cast("bigint").alias("tickets"), _sum_net())
    )
    return top_k(grouped, top, [F.col("tickets").desc(), F.col("route_name").asc()])


def performance_share(enriched: DataFrame) -> DataFrame:
    counts = (
        enriched.filter(F.col("journey_performance").isNotNull())
        .groupBy("journey_performance")
        .agg(_count().cast("bigint").alias("tickets"))
    )
    shared = counts.withColumn("share_pct", pct(F.col("tickets"), F.sum("tickets").over(Window.partitionBy())))
    return complete_labels(shared, "journey_performance", PERFORMANCE_RATINGS)


def gross_net_loss(enriched: DataFrame) -> DataFrame:
    totals = enriched.agg(
        F.coalesce(F.sum("price"), F.lit(0)).cast(NET).alias("gross"),
        F.coalesce(F.sum("net_revenue"), F.lit(0)).cast(NET).alias("net"),
    )
    return totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("Gross Revenue").alias("metric"), F.col("gross").alias("value")),
                F.struct(F.lit("Net Revenue").alias("metric"), F.col("net").alias("value")),
                F.struct(
                    F.lit("Losses (Compensations)").alias("metric"), (F.col("gross") - F.col("net")).cast(NET).alias("value")
                ),
            )
        ).alias("r")
    ).select("r.*")


def revenue_breakdown(enriched: DataFrame) -> DataFrame:
    """Net revenue and share by ticket type, by class and by revenue tier, from one
    aggregation with three grouping sets."""
    grouped = enriched.groupingSets(
        [["ticket_type"], ["ticket_class"], ["revenue_tier"]], "ticket_type", "ticket_class", "revenue_tier"
    ).agg(_sum_net(), F.grouping_id().alias("_gid"))
    dimension = (
        F.when(F.col("_gid") == 3, F.lit("ticket_type"))
        .when(F.col("_gid") == 5, F.lit("ticket_class"))
        .otherwise(F.lit("revenue_tier"))
    )
    value = F.coalesce(F.col("ticket_type"), F.col("ticket_class"), F.col("revenue_tier"))
    rows = grouped.select(dimension.alias("dimension"), value.alias("value"), "net_revenue").filter(
        F.col("value").isNotNull()
    )
    rows = rows.withColumn("share_pct", pct(F.col("net_revenue"), F.sum("net_revenue").over(Window.partitionBy("dimension"))))
    tiers = label_frame(enriched.sparkSession, "value", REVENUE_TIERS).withColumn("dimension", F.lit("revenue_tier"))
    tier_rows = F.broadcast(tiers).join(rows.filter(F.col("dimension") == "revenue_tier"), ["dimension", "value"], "left")
    return rows.filter(F.col("dimension") != "revenue_tier").unionByName(
        tier_rows.select("dimension", "value", "net_revenue", "share_pct")
    )


def unclaimed_compensation(enriched: DataFrame) -> DataFrame:
    due = F.col("price") * F.col("compensation_factor")
    totals = enriched.agg(
        F.coalesce(
            F.sum(F.when((F.col("delay_minutes") >= 15) & (F.col("refund_request") == F.lit("No")), due)), F.lit(0)
        )
        .cast(NET)
        .alias("unclaimed"),
        F.coalesce(F.sum(F.when(F.col("refund_request") == F.lit("Yes"), due)), F.lit(0)).cast(NET).alias("paid"),
    )
    return totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("unclaimed").alias("measure"), F.col("unclaimed").alias("amount")),
                F.struct(F.lit("paid").alias("measure"), F.col("paid").alias("amount")),
            )
        ).alias("r")
    ).select("r.*")


def loss_by_ticket_type(enriched: DataFrame) -> DataFrame:
    grouped = (
        enriched.filter(F.col("ticket_type").isNotNull())
        .groupBy("ticket_type")
        .agg(F.sum(F.col("price") - F.col("net_revenue")).cast(NET).alias("loss"))
    )
    total = F.sum("loss").over(Window.partitionBy())
    return grouped.withColumn("share_pct", F.when(total != 0, pct(F.col("loss"), total))).orderBy(F.col("loss").desc())


def revenue_at_risk_by_status(enriched: DataFrame) -> DataFrame:
    rows = enriched.filter(F.col("refund_request") == F.lit("Yes"))
    grouped = rows.rollup("journey_status").agg(
        F.sum("price").cast(GROSS).alias("at_risk"), F.grouping("journey_status").alias("_total")
    )
    per_status = grouped.filter((F.col("_total") == 0) & F.col("journey_status").isNotNull()).select(
        "journey_status", "at_risk"
    )
    total = rows.agg(F.coalesce(F.sum("price"), F.lit(0)).cast(GROSS).alias("at_risk")).select(
        F.lit("Total").alias("journey_status"), "at_risk"
    )
    return per_status.unionByName(total)


def compensation_due_by_reason(enriched: DataFrame, top: int = 5) -> DataFrame:
    rows = enriched.filter(F.col("refund_request") == F.lit("Yes")).withColumn(
        "due", F.col("price") * F.col("compensation_factor")
    )
    per_reason = rows.filter(F.col("reason_for_delay").isNotNull()).groupBy("reason_for_delay").agg(
        F.sum("due").cast(NET).alias("amount_due")
    )
    # The total over all refund rows (NULL reasons included) is one number.
    total = rows.agg(F.sum("due").cast(NET)).first()[0]
    ranked = top_k(per_reason, top, [F.col("amount_due").desc(), F.col("reason_for_delay").asc()])
    return ranked.withColumn("total_due", F.lit(total).cast(NET))


def _refund_rate(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(
        _count().cast("bigint").alias("tickets"),
        rate_pct(F.col("refund_request") == F.lit("Yes")).alias("refund_rate_pct"),
    )


def refund_rate_by_tier(enriched: DataFrame) -> DataFrame:
    rows = enriched.filter(_not_on_time() & F.col("revenue_tier").isNotNull())
    return complete_labels(_refund_rate(rows, "revenue_tier"), "revenue_tier", REVENUE_TIERS)


def refund_rate_by_severity(enriched: DataFrame) -> DataFrame:
    rows = enriched.filter((F.col("journey_status") == F.lit(DELAYED)) & F.col("delay_severity").isNotNull())
    return complete_labels(_refund_rate(rows, "delay_severity"), "delay_severity", SEVERITIES[1:])


def refund_rate_by_payment(enriched: DataFrame) -> DataFrame:
    return _refund_rate(enriched.filter(_not_on_time() & F.col("payment_method").isNotNull()), "payment_method")


def refund_rate_by_class(enriched: DataFrame) -> DataFrame:
    return _refund_rate(enriched.filter(_not_on_time() & F.col("ticket_class").isNotNull()), "ticket_class")


def payment_by_tier(enriched: DataFrame) -> DataFrame:
    """Tier mix within each payment method; an unseen pair is 0 when its tier occurs
    with any method, else NULL."""
    rows = enriched.filter(F.col("payment_method").isNotNull() & F.col("revenue_tier").isNotNull())
    counts = rows.groupBy("payment_method", "revenue_tier").agg(_count().alias("n"))
    grid = _grid(counts, "payment_method", "revenue_tier", col_labels=REVENUE_TIERS)
    seen_tiers = counts.groupBy("revenue_tier").agg(F.lit(True).alias("_seen"))
    full = grid.join(counts, ["payment_method", "revenue_tier"], "left").join(
        F.broadcast(seen_tiers), "revenue_tier", "left"
    )
    share = pct(F.coalesce(F.col("n"), F.lit(0)), F.sum(F.coalesce(F.col("n"), F.lit(0))).over(Window.partitionBy("payment_method")))
    return full.select("payment_method", "revenue_tier", F.when(F.col("_seen"), share).alias("pct"))


def station_revenue(enriched: DataFrame) -> DataFrame:
    return (
        enriched.filter(F.col("departure_station").isNotNull())
        .groupBy("departure_station")
        .agg(_sum_net())
        .orderBy(F.col("net_revenue").desc())
    )


def top_routes_by_revenue(enriched: DataFrame, top: int = 5) -> DataFrame:
    grouped = enriched.filter(F.col("route_name").isNotNull()).groupBy("route_name").agg(_sum_net())
    return top_k(grouped, top, [F.col("net_revenue").desc(), F.col("route_name").asc()])


def daily_sales(enriched: DataFrame) -> DataFrame:
    daily = (
        enriched.filter(F.col("date_of_purchase").isNotNull())
        .groupBy("date_of_purchase")
        .agg(F.sum("price").cast(GROSS).alias("sales"))
    )
    return daily.withColumn("mean_daily_sales", F.avg(F.col("sales")).over(Window.partitionBy()).cast("double"))


def ticket_volume(enriched: DataFrame) -> DataFrame:
    grouped = enriched.rollup("ticket_type").agg(
        _count().cast("bigint").alias("tickets"), F.grouping("ticket_type").alias("_total")
    )
    return grouped.filter((F.col("_total") == 1) | F.col("ticket_type").isNotNull()).select(
        F.when(F.col("_total") == 1, F.lit("Total")).otherwise(F.col("ticket_type")).alias("ticket_type"), "tickets"
    )


def avg_price_by_type(enriched: DataFrame) -> DataFrame:
    return (
        enriched.filter(F.col("ticket_type").isNotNull())
        .groupBy("ticket_type")
        .agg(_exact_mean_price())
        .orderBy(F.col("avg_price").desc())
    )


def lead_time_vs_price(enriched: DataFrame) -> DataFrame:
    """Pearson correlation and least-squares line price = intercept + slope * lead time."""
    rows = enriched.filter(F.col("lead_time_days").isNotNull() & F.col("price").isNotNull()).select(
        F.col("lead_time_days").cast("double").alias("x"), F.col("price").cast("double").alias("y")
    )
    stats = rows.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.covar_samp("x", "y").alias("cxy"),
        F.var_samp("x").alias("vx"),
        F.stddev_samp("x").alias("sx"),
        F.stddev_samp("y").alias("sy"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    )
    slope = F.when(F.col("vx") > 0, F.col("cxy") / F.col("vx"))
    return stats.select(
        "n",
        F.when((F.col("n") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0), F.col("cxy") / (F.col("sx") * F.col("sy"))).alias(
            "correlation"
        ),
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
    )


def purchase_channel(enriched: DataFrame) -> DataFrame:
    return (
        enriched.filter(F.col("purchase_type").isNotNull())
        .groupBy("purchase_type")
        .agg(_count().cast("bigint").alias("tickets"), _exact_mean_price())
    )


def ticket_type_by_time_of_day(enriched: DataFrame) -> DataFrame:
    """Ticket-type mix in each time of day; unseen pairs are 0 for a time of day
    with rows, NULL for one without."""
    rows = enriched.filter(F.col("time_of_day").isNotNull() & F.col("ticket_type").isNotNull())
    counts = rows.groupBy("time_of_day", "ticket_type").agg(_count().alias("n"))
    full = _grid(counts, "time_of_day", "ticket_type", row_labels=TIMES_OF_DAY).join(counts, ["time_of_day", "ticket_type"], "left")
    total = F.sum(F.coalesce(F.col("n"), F.lit(0))).over(Window.partitionBy("time_of_day"))
    return full.select("time_of_day", "ticket_type", F.when(total > 0, pct(F.coalesce(F.col("n"), F.lit(0)), total)).alias("pct"))


def severity_distribution(enriched: DataFrame) -> DataFrame:
    counts = enriched.groupBy("delay_severity").agg(_count().cast("bigint").alias("tickets"))
    return complete_labels(counts, "delay_severity", SEVERITIES).fillna(0, subset=["tickets"])


def avg_delay_by_reason(enriched: DataFrame) -> DataFrame:
    return (
        enriched.filter((F.col("journey_status") == F.lit(DELAYED)) & F.col("reason_for_delay").isNotNull())
        .groupBy("reason_for_delay")
        .agg(_mean("delay_minutes", "mean_delay"))
        .orderBy(F.col("mean_delay").desc())
    )


def delay_density(enriched: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of positive delays on a ``points`` grid.

    Bandwidth h = s * n^(-1/5).  Delays are first counted per distinct value, so
    the kernel work grows with the number of distinct delays, not tickets; each
    distinct value then contributes to every grid point.
    """
    d = F.col("delay_minutes")
    stats = enriched.agg(
        F.count(F.when(d > 0, d)).alias("n"),
        F.stddev_samp(F.when(d > 0, d)).alias("s"),
        F.min(F.when(d > 0, d)).alias("lo"),
        F.max(F.when(d > 0, d)).alias("hi"),
        F.max(F.when(F.col("journey_status") == F.lit(DELAYED), d)).alias("max_delay"),
    ).first()
    spark = enriched.sparkSession
    schema = "point int, x double, density double, max_delay double"
    n = stats["n"] if stats is not None else 0
    if not n or n < 2 or stats["s"] is None or stats["s"] == 0:
        return spark.createDataFrame([], schema)
    h = float(stats["s"]) * n ** (-0.2)
    start = float(stats["lo"]) - 3 * h
    step = (float(stats["hi"]) + 3 * h - start) / (points - 1)
    values = _positive_delays(enriched).groupBy(d.alias("d")).agg(F.count(F.lit(1)).alias("w"))
    x = F.lit(start) + (F.col("point") - 1) * F.lit(step)
    contributions = values.select("d", "w", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")).select(
        "point", (F.col("w") * F.exp(-F.pow((x - F.col("d")) / F.lit(h), 2) / 2)).alias("k")
    )
    norm = n * h * math.sqrt(2 * math.pi)
    return (
        contributions.groupBy("point")
        .agg((F.sum("k") / F.lit(norm)).alias("density"))
        .select(
            F.col("point").cast("int"),
            x.alias("x"),
            "density",
            F.lit(stats["max_delay"]).cast("double").alias("max_delay"),
        )
        .orderBy("point")
    )


def delay_by_weekday(enriched: DataFrame) -> DataFrame:
    means = enriched.filter(F.col("day_name").isNotNull()).groupBy("day_name").agg(_mean("delay_minutes", "mean_delay"))
    return complete_labels(means, "day_name", WEEKDAYS)


def weather_destinations(enriched: DataFrame, top: int = 10) -> DataFrame:
    grouped = (
        enriched.filter((F.col("reason_for_delay") == F.lit("Weather")) & F.col("arrival_destination").isNotNull())
        .groupBy("arrival_destination")
        .agg(_count().cast("bigint").alias("tickets"))
    )
    return top_k(grouped, top, [F.col("tickets").desc(), F.col("arrival_destination").asc()])


def on_time_by_time_of_day(enriched: DataFrame) -> DataFrame:
    rates = enriched.groupBy("time_of_day").agg(mean_pct(F.col("is_on_time_flag")).alias("on_time_pct"))
    return complete_labels(rates, "time_of_day", TIMES_OF_DAY)


def peak_impact(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("peak_hour_flag").agg(_mean("delay_minutes", "mean_delay"), _sum_net())


def weekend_delay(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("day_type").agg(_mean("delay_minutes", "mean_delay"))


def daily_reliability(enriched: DataFrame) -> DataFrame:
    daily = (
        enriched.filter(F.col("date_of_journey").isNotNull())
        .groupBy("date_of_journey")
        .agg(mean_pct(F.col("is_on_time_flag")).alias("on_time_pct"))
    )
    return daily.withColumn("mean_daily_pct", F.avg("on_time_pct").over(Window.partitionBy()))


def price_by_performance(enriched: DataFrame) -> DataFrame:
    """Box statistics of price per rating: exact interpolated quartiles, whiskers
    within 1.5 IQR, and the outlier count.

    ``percentile`` keeps a count per distinct price, so its state is bounded by
    the number of distinct prices, not by tickets.
    """
    rows = enriched.filter(F.col("price").isNotNull() & F.col("journey_performance").isNotNull()).select(
        "journey_performance", F.col("price").cast("double").alias("p")
    )
    quartiles = rows.groupBy("journey_performance").agg(
        F.percentile("p", F.lit(0.25)).alias("q1"),
        F.percentile("p", F.lit(0.5)).alias("median"),
        F.percentile("p", F.lit(0.75)).alias("q3"),
    )
    fences = quartiles.withColumns(
        {
            "_lo": F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1")),
            "_hi": F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1")),
        }
    )
    p = F.col("p")
    whiskers = (
        rows.join(F.broadcast(fences.select("journey_performance", "_lo", "_hi")), "journey_performance")
        .groupBy("journey_performance")
        .agg(
            F.min(F.when(p >= F.col("_lo"), p)).alias("lower_whisker"),
            F.max(F.when(p <= F.col("_hi"), p)).alias("upper_whisker"),
            F.count_if((p < F.col("_lo")) | (p > F.col("_hi"))).cast("bigint").alias("outliers"),
        )
    )
    return quartiles.join(whiskers, "journey_performance").select(
        "journey_performance", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def tier_by_performance(enriched: DataFrame) -> DataFrame:
    """Rating mix within each tier: 12 rows; an unseen pair is 0 when both its tier
    and its rating occur, else NULL."""
    rows = enriched.filter(F.col("revenue_tier").isNotNull() & F.col("journey_performance").isNotNull())
    counts = rows.groupBy("revenue_tier", "journey_performance").agg(_count().alias("n"))
    grid = _grid(counts, "revenue_tier", "journey_performance", REVENUE_TIERS, PERFORMANCE_RATINGS)
    seen_tier = counts.groupBy("revenue_tier").agg(F.lit(True).alias("_tier_seen"))
    seen_rating = counts.groupBy("journey_performance").agg(F.lit(True).alias("_rating_seen"))
    full = (
        grid.join(counts, ["revenue_tier", "journey_performance"], "left")
        .join(F.broadcast(seen_tier), "revenue_tier", "left")
        .join(F.broadcast(seen_rating), "journey_performance", "left")
    )
    n = F.coalesce(F.col("n"), F.lit(0))
    share = pct(n, F.sum(n).over(Window.partitionBy("revenue_tier")))
    return full.select(
        "revenue_tier",
        "journey_performance",
        F.when(F.col("n").isNotNull() | (F.col("_tier_seen") & F.col("_rating_seen")), share).alias("pct"),
    )


def delay_rate_by_type(enriched: DataFrame) -> DataFrame:
    return (
        enriched.filter(F.col("ticket_type").isNotNull())
        .groupBy("ticket_type")
        .agg(mean_pct(F.col("is_delayed_flag")).alias("delayed_pct"))
    )


def disruption_heatmap(enriched: DataFrame) -> DataFrame:
    """Not-on-time tickets by weekday x time of day: 28 cells.

    A cell counts its rows that have an id; a cell without any row is NULL."""
    rows = enriched.filter(_not_on_time())
    counts = rows.groupBy("day_name", "time_of_day").agg(F.count("transaction_id").alias("tickets"))
    grid = _grid(counts, "day_name", "time_of_day", WEEKDAYS, TIMES_OF_DAY)
    return grid.join(counts, ["day_name", "time_of_day"], "left").select("day_name", "time_of_day", "tickets")
