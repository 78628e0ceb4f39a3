"""What becomes of every line of the sales file.

``final_candidates`` cleans the lines for the production dataset and names the
first rule that each one breaks.  ``load_reconciliation`` accounts for every
line of the warehouse load: loaded, or lost at which stage, why, and with what
value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railyard.functions.text import fold, is_blank
from railyard.operators.suspects import mark_members, maybe_repeated
from railyard.plans import analysis, normalize, quality, warehouse

REASON = "reason"


def _first_rule() -> Column:
    """The first rule, but for shared ids, that a cleaned row breaks."""
    c = F.col
    known = c("journey_status").isin(analysis.ON_TIME, analysis.DELAYED, analysis.CANCELLED)
    holds = lambda condition: F.coalesce(condition, F.lit(False))
    stations = is_blank(c("departure_station")) | is_blank(c("arrival_destination")) | (c("departure_station") == c("arrival_destination"))
    return (
        F.when(is_blank(c("transaction_id")), "missing_id")
        .when(~holds(c("price") > 0), "bad_price")
        .when(~holds(c("date_of_journey") >= c("date_of_purchase")), "bad_dates")
        .when(stations, "bad_stations")
        .when(~holds(known), "bad_status")
        .when((c("journey_status") != analysis.CANCELLED) & ~c(analysis.ARRIVED), "missing_arrival")
    )


def cleaned_lines(raw: DataFrame) -> DataFrame:
    """Every line with its text standardised, then cleaned, and whether it has an actual arrival."""
    return analysis.clean_candidates(quality.standardize_text(raw), any_case=True, flags=(analysis.ARRIVED,))


def _one_of_each(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*analysis.CLEAN_COLUMNS).agg(F.max(analysis.ARRIVED).alias(analysis.ARRIVED))


def final_candidates(raw: DataFrame) -> DataFrame:
    """Distinct cleaned tickets with ``reason``, the first rule that keeps them out of the final dataset, or NULL.

    Text is standardised first, so rows that differ in case or white space only
    are one.  Rows that are equal but for the way in which an arrival at
    midnight is written have an arrival if one of them has."""
    return _one_of_each(cleaned_lines(raw)).select(*analysis.CLEAN_COLUMNS, _first_rule().alias(REASON))


def stored_candidates(cleaned: DataFrame) -> DataFrame:
    """``final_candidates`` from stored ``cleaned_lines``: as they can be read twice, only lines that may repeat are grouped."""
    marked = maybe_repeated(cleaned, [F.col(c) for c in analysis.CLEAN_COLUMNS], "_again")
    single = marked.filter(~F.col("_again")).drop("_again")
    distinct = single.unionByName(_one_of_each(marked.filter("_again")))
    return distinct.select(*analysis.CLEAN_COLUMNS, _first_rule().alias(REASON))


def reject_shared_ids(candidates: DataFrame) -> DataFrame:
    """Reject every candidate that breaks no other rule and shares its id with another such row."""
    sound = candidates.filter(F.col(REASON).isNull())
    suspects = maybe_repeated(sound.select("transaction_id"), [F.col("transaction_id")], "_again").filter("_again")
    shared = suspects.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").select(F.col("transaction_id").alias("shared_id"))
    marked = mark_members(candidates, F.col("transaction_id"), shared, "shared_id", "_shared")
    reason = F.coalesce(F.col(REASON), F.when(F.col("_shared"), F.lit("duplicate_id")))
    return marked.select(*analysis.CLEAN_COLUMNS, reason.alias(REASON))


def load_reconciliation(typed: DataFrame, lookup: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Lines and their value per (stage, reason) of the warehouse load.

    ``typed`` are all lines with their first failing column, ``duplicates`` the
    ids that several silver rows share.  What silver and the normalised tables
    make of a line depends on the line, the lookup's names and these ids only.
    So each line is judged where it is and counts once, also if silver repeats
    it because its station is listed twice."""
    c = F.col
    value = F.coalesce(c("price"), F.lit(0)).alias("_value")
    out = lambda rows, stage, reason: rows.select(F.lit(stage).alias("stage"), reason.alias("reason"), "_value")
    lines = typed.withColumn("_value", value)
    lost = (
        F.when(is_blank(c("transaction_id")), "missing_id")
        .when(c("departure_station").isNull() | c("arrival_destination").isNull(), "missing_station")
        .when(fold(c("departure_station")) == fold(c("arrival_destination")), "same_station")
    )
    accepted = lines.filter(c("rejected_column").isNull()).withColumn("_lost", lost)
    fields = warehouse.standard_field_columns() | warehouse.outcome_label_columns()
    kept = accepted.filter(c("_lost").isNull()).select(*[column.alias(name) for name, column in fields.items()], "_value")
    judged = normalize.constraint_reasons(kept, lookup, duplicates)
    outcomes = (
        out(lines.filter(c("rejected_column").isNotNull()), "bronze", c("rejected_column"))
        .unionByName(out(accepted.filter(c("_lost").isNotNull()), "silver", c("_lost")))
        .unionByName(out(judged.filter(c("reject_reason").isNotNull()), "silver_3nf", c("reject_reason")))
        .unionByName(out(judged.filter(c("reject_reason").isNull()), "loaded", F.lit("loaded")))
    )
    return outcomes.groupBy("stage", "reason").agg(F.count(F.lit(1)).alias("rows"), F.sum("_value").cast("decimal(24,2)").alias("value"))
