"""Studies of disrupted service: where and how it spreads, what it costs, how full trains are,
and how well revenue can be forecast.  All read enriched tickets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railyard.functions.text import fold, strip_whitespace
from railyard.operators.aggregates import pct
from railyard.plans.analysis import CANCELLED, DELAYED
from railyard.plans.insights import DEFAULT_AS_OF, GROSS, NET, forecast_revenue, last_journey_date
from railyard.sources.stations import clean_station_name

# Delay in minutes from which compensation rises, and the share of the price it rises by.
COMPENSATION_STEPS = {15: "0.25", 30: "0.25", 60: "0.50"}


def _disrupted() -> Column:
    return F.coalesce(F.col("journey_status").isin(DELAYED, CANCELLED), F.lit(False))


def _rows() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def refund_claim_lag(enriched: DataFrame) -> DataFrame:
    """Share of delayed tickets with a right to compensation that request a refund, per route and severity."""
    due = enriched.filter((F.col("journey_status") == DELAYED) & (F.col("delay_minutes") >= min(COMPENSATION_STEPS)) & F.col("route_name").isNotNull())
    counted = due.groupBy("route_name", "delay_severity").agg(_rows().alias("eligible"), F.count_if(F.col("refund_request") == "Yes").alias("claimed"))
    return counted.withColumn("claim_rate_pct", pct(F.col("claimed"), F.col("eligible")))


def disruption_incidents(enriched: DataFrame, gap: int = 60) -> DataFrame:
    """Runs of disrupted departures from one station with one cause, at most ``gap`` minutes apart.

    Tickets are first added up per departure moment, so the ordered window of a
    busy station holds one row per moment of the timetable, not one per ticket.
    """
    cause = ["departure_station", "reason_for_delay"]
    moment = [*cause, "date_of_journey", "departure_time"]
    trains = enriched.filter(_disrupted()).dropna(subset=moment).groupBy(*moment, "arrival_destination")
    moments = (
        trains.agg(_rows().alias("tickets"), F.sum("revenue_at_risk").alias("value"))
        .groupBy(*moment)
        .agg(_rows().alias("trains"), F.sum("tickets").alias("tickets"), F.sum("value").alias("value"))
        .withColumn("at", F.unix_date("date_of_journey").cast("bigint") * 86400 + F.col("departure_time"))
    )
    ordered = Window.partitionBy(*cause).orderBy("at")
    starts = F.coalesce(F.col("at") - F.lag("at").over(ordered) > gap * 60, F.lit(True))
    numbered = moments.withColumn("starts", starts.cast("int")).withColumn("incident", F.sum("starts").over(ordered))
    place = F.struct("date_of_journey", "departure_time")
    incidents = numbered.groupBy(*cause, "incident").agg(
        F.min(place).alias("first"),
        F.max(place).alias("last"),
        F.sum("trains").alias("trains"),
        F.sum("tickets").alias("tickets"),
        F.coalesce(F.sum("value"), F.lit(0)).cast(GROSS).alias("refund_value"),
    )
    return incidents.select(
        *cause,
        F.col("first.date_of_journey").alias("first_date"),
        F.col("first.departure_time").alias("first_time"),
        F.col("last.date_of_journey").alias("last_date"),
        F.col("last.departure_time").alias("last_time"),
        "trains",
        "tickets",
        "refund_value",
    )


def disruption_map(enriched: DataFrame, stations: DataFrame) -> DataFrame:
    """Tickets and disruption rate of each origin station with its coordinates, where the raw lookup has them."""
    counted = (
        enriched.filter(F.col("departure_station").isNotNull())
        .groupBy(fold(F.col("departure_station")).alias("key"))
        .agg(F.min("departure_station").alias("spelling"), _rows().alias("tickets"), F.count_if(_disrupted()).alias("disrupted"))
    )

    def degrees(name: str) -> Column:
        text = strip_whitespace(F.regexp_replace(name, '"', ""))
        return F.when(text.rlike(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"), text.try_cast("double"))

    name = clean_station_name(F.col("station_name"))
    place = F.struct(name.alias("name"), degrees("lat").alias("lat"), degrees("long").alias("long"))
    places = stations.groupBy(fold(name).alias("key")).agg(F.min_by(place, "station_name").alias("place"))
    known = F.col("place.lat").isNotNull() & F.col("place.long").isNotNull()
    return counted.join(places, "key", "left").select(
        F.coalesce("place.name", "spelling").alias("station"),
        F.when(known, F.col("place.lat")).alias("latitude"),
        F.when(known, F.col("place.long")).alias("longitude"),
        "tickets",
        "disrupted",
        pct(F.col("disrupted"), F.col("tickets")).alias("disruption_rate_pct"),
    )


def timetable_load(enriched: DataFrame) -> DataFrame:
    """How full each timetabled departure is against its route's average, and how often it is disrupted."""
    route = ["departure_station", "arrival_destination"]
    train = [*route, "date_of_journey", "departure_time"]
    trains = enriched.dropna(subset=train).groupBy(*train).agg(_rows().alias("load"), F.max(_disrupted()).alias("disrupted"))
    departures = trains.groupBy(*route, "departure_time").agg(
        _rows().alias("trains"),
        F.avg("load").alias("mean_load"),
        F.max("load").alias("max_load"),
        F.sum("load").alias("tickets"),
        F.count_if("disrupted").alias("disrupted"),
    )
    whole = Window.partitionBy(*route)
    route_mean = F.sum("tickets").over(whole) / F.sum("trains").over(whole)
    return departures.select(
        *route,
        "departure_time",
        "trains",
        "mean_load",
        "max_load",
        (F.col("mean_load") / route_mean).alias("load_ratio"),
        pct(F.col("disrupted"), F.col("trains")).alias("disrupted_pct"),
    )


def delay_threshold_savings(enriched: DataFrame, margin: int = 5) -> DataFrame:
    """Compensation per threshold of delay, and what trains less than ``margin`` minutes beyond it cost more than just before it."""
    late, price = F.col("delay_minutes"), F.col("price")
    ends = [*list(COMPENSATION_STEPS)[1:], None]
    sums = []
    for (threshold, step), end in zip(COMPENSATION_STEPS.items(), ends, strict=True):
        own = (late >= threshold) if end is None else (late >= threshold) & (late < end)
        near = own & (late < threshold + margin)
        sums.append(
            F.struct(
                F.lit(threshold).alias("threshold"),
                F.count_if(own).alias("tickets"),
                F.coalesce(F.sum(F.when(own, price * F.col("compensation_factor"))), F.lit(0)).cast(NET).alias("compensation"),
                F.count_if(near).alias("near_tickets"),
                F.coalesce(F.sum(F.when(near, price * F.lit(step).cast("decimal(3,2)"))), F.lit(0)).cast(NET).alias("saving"),
            )
        )
    found = enriched.agg(F.array(*sums).alias("all"))
    total = F.aggregate("all", F.lit(0.0), lambda held, row: held + row["compensation"].cast("double"))
    return found.select(total.alias("total"), F.inline("all")).withColumn("saving_pct", pct(F.col("saving"), F.col("total"))).drop("total")


def peak_window_options(enriched: DataFrame, rates: DataFrame, hours: int = 4) -> DataFrame:
    """Weekday demand in every window of ``hours`` whole hours, and the revenue gained without off-peak discounts there.

    Tickets are added up per hour, and windows over the 24 hours.
    """
    off_peak = F.col("ticket_type") == "Off-Peak"
    rate = rates.filter((F.col("kind") == "ticket_type") & (F.col("label") == "Off-Peak")).agg(F.max("rate")).first()[0]
    gain = 1 / (1 - float(rate or 0)) - 1
    hourly = (
        enriched.filter((F.col("day_type") == "Weekday") & F.col("departure_time").isNotNull())
        .groupBy(F.floor(F.col("departure_time") / 3600).cast("int").alias("hour"))
        .agg(
            _rows().alias("tickets"),
            F.count_if(off_peak).alias("off_peak"),
            F.coalesce(F.sum(F.when(off_peak, F.col("price"))), F.lit(0)).cast("double").alias("off_peak_price"),
            F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("price"),
        )
    )
    day = hourly.agg(F.collect_list(F.struct("*")).alias("day"), F.sum("tickets").alias("all_tickets"), F.sum("price").alias("all_price"))
    windows = day.select("*", F.explode(F.sequence(F.lit(0), F.lit(24 - hours))).alias("start_hour"))
    own = windows.withColumn("own", F.filter("day", lambda row: (row["hour"] >= F.col("start_hour")) & (row["hour"] < F.col("start_hour") + hours)))

    def total(field: str, kind: str) -> Column:
        return F.aggregate("own", F.lit(0).cast(kind), lambda held, row: held + row[field])

    summed = own.withColumns({"tickets": total("tickets", "bigint"), "off_peak_tickets": total("off_peak", "bigint"), "extra_revenue": total("off_peak_price", "double") * gain})
    return summed.select(
        "start_hour",
        "tickets",
        pct(F.col("tickets"), F.col("all_tickets")).alias("demand_pct"),
        "off_peak_tickets",
        "extra_revenue",
        pct(F.col("extra_revenue"), F.col("all_price")).alias("extra_revenue_pct"),
    )


def forecast_backtest(enriched: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, days: int = 28) -> DataFrame:
    """Forecast the last ``days`` known days per route from the days before, and compare with what was earned.

    ``naive_abs_error`` is the error of forecasting every day as the route's mean day.
    """
    last = last_journey_date(enriched, as_of)
    cut = (last or dt.date.fromisoformat(str(as_of))) - dt.timedelta(days=days)
    daily = (
        enriched.filter(F.col("route_name").isNotNull() & (F.col("date_of_journey") <= F.lit(last).cast("date")))
        .groupBy("route_name", F.col("date_of_journey").alias("forecast_date"))
        .agg(F.coalesce(F.sum("net_revenue"), F.lit(0)).cast(NET).alias("earned"))
    )
    usual = daily.filter(F.col("forecast_date") <= F.lit(cut)).groupBy("route_name").agg(F.avg(F.col("earned").cast("double")).alias("usual"))
    forecast = forecast_revenue(enriched, days=days, as_of=cut)
    met = forecast.join(daily, ["route_name", "forecast_date"], "left").join(usual, "route_name")
    earned = F.coalesce("earned", F.lit(0).cast(NET))
    return met.groupBy("route_name").agg(
        F.sum(earned).cast(NET).alias("actual"),
        F.sum("forecast").alias("forecast"),
        F.avg(F.abs(earned.cast("double") - F.col("forecast"))).alias("mean_abs_error"),
        F.avg(F.abs(earned.cast("double") - F.col("usual"))).alias("naive_abs_error"),
    )
