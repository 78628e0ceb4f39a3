"""Proper-casing against a plain Python version; approximate sketches against
exact answers."""

import unicodedata

from pyspark.sql import functions as F

from railyard import jobs
from railyard.functions.text import proper_case
from railyard.plans import insights


def _python_proper(value):
    if value is None:
        return None
    kept = "".join(ch for ch in value if not unicodedata.category(ch).startswith("C"))
    kept = kept.strip()
    out, prev_letter = [], False
    for ch in kept:
        is_letter = unicodedata.category(ch).startswith("L")
        out.append((ch.lower() if prev_letter else ch.upper()) if is_letter else ch)
        prev_letter = is_letter
    return "".join(out)


def test_proper_case_matches_python(spark):
    # Made-up label spellings, including control characters and non-ASCII letters.
    values = ["off-peak", "FIRST CLASS", " on time\r", "\tdelayed", "swindon (wilts)", "port tâf", "YSTRAD LLŴYD",
              "2nd class", "a b", "", None, "x​y", "o'neil-SMITH"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(proper_case(F.col("v"))).collect()]
    assert got == [_python_proper(v) for v in values]
    twice = [r[0] for r in df.select(proper_case(proper_case(F.col("v")))).collect()]
    assert twice == got


def test_approx_quartiles_rank_bound(spark, sf01):
    enriched = jobs.enrich_tickets(spark, sf01).filter(F.col("price").isNotNull() & F.col("journey_performance").isNotNull())
    approx = {r.journey_performance: r for r in insights.approx_price_quartiles(enriched).collect()}
    prices = {}
    for r in enriched.select("journey_performance", F.col("price").cast("double").alias("p")).collect():
        prices.setdefault(r.journey_performance, []).append(r.p)
    for rating, values in prices.items():
        values.sort()
        n = len(values)
        row = approx[rating]
        assert row.q1 <= row.median <= row.q3
        for p, v in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n, (rating, p)


def test_approx_distinct_services_within_five_percent(spark, sf01):
    silver = jobs.silver(spark, sf01)
    approx = {r.departure_station: r.services for r in insights.approx_distinct_services(silver).collect()}
    exact = {
        r.departure_station: r.n
        for r in silver.filter(F.col("departure_station").isNotNull())
        .select("departure_station", "arrival_destination", "date_of_journey", "departure_time")
        .distinct()
        .groupBy("departure_station")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    off = [s for s in exact if abs(approx[s] - exact[s]) > 0.05 * exact[s]]
    assert len(off) <= max(1, int(0.05 * len(exact)))
