"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``ticket_sales``, ``station_codes``, ``discount_rates`` as Parquet) and
returns the job's result DataFrame.

Jobs that persist a layer write it through ``TableStore`` (under
``spark.checkpoint.dir``) and return the table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railyard.plans import analysis, disruption, insights, ml, outcomes, quality, reports, star, warehouse
from railyard.plans.layers import LayerBuild
from railyard.plans.layers import load_all_layers as run_load
from railyard.sources.rates import read_discount_rates
from railyard.sources.stations import clean_station_lookup, read_station_codes
from railyard.sources.store import RULES_VERSION, TableStore, ensure_checkpoint_dir, input_version, is_folder
from railyard.sources.tickets import accepted_rows, read_ticket_sales, typed_for_storage
from railyard.streaming import daily_sales as stream_sales
from railyard.streaming import ingest


def ticket_sales_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/ticket_sales.parquet"


def station_codes_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/station_codes.parquet"


def discount_rates_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/discount_rates.parquet"


def raw_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ticket_sales(spark, ticket_sales_path(data_dir))


def raw_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_station_codes(spark, station_codes_path(data_dir))


def discount_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_discount_rates(spark, discount_rates_path(data_dir))


# ------------------------------------------------------------ analysis side

def _enriched_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row cleaned and enriched, with its validity flag; stored once per
    version of the input file and rules."""
    return TableStore(spark, data_dir).derived(
        "enriched_candidates",
        lambda: analysis.enriched_candidates(raw_tickets(spark, data_dir)),
        input_version(spark, ticket_sales_path(data_dir)),
    )


def analysis_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned tickets: the cleaned columns of the stored analysis layer."""
    return analysis.keep_valid(_enriched_layer(spark, data_dir)).select(*analysis.CLEAN_COLUMNS)


def enrich_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched tickets: the stored analysis layer, read back column-pruned by
    every report."""
    return analysis.keep_valid(_enriched_layer(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.label_variants(analysis_clean(spark, data_dir))


def dq_legacy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.dq_legacy_labels(analysis_clean(spark, data_dir))


def off_peak_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.off_peak_compliance(enrich_tickets(spark, data_dir))


def _report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(enrich_tickets(spark, data_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


overview = _report(reports.overview)
status_share = _report(reports.status_share)
delay_histogram = _report(reports.delay_histogram)
disrupted_stations = _report(reports.disrupted_stations)
delay_after_4pm = _report(reports.delay_after_4pm)
reasons_by_time_of_day = _report(reports.reasons_by_time_of_day)
bottleneck_routes = _report(reports.bottleneck_routes)
route_volume_revenue = _report(reports.route_volume_revenue)
performance_share = _report(reports.performance_share)
gross_net_loss = _report(reports.gross_net_loss)
revenue_breakdown = _report(reports.revenue_breakdown)
unclaimed_compensation = _report(reports.unclaimed_compensation)
loss_by_ticket_type = _report(reports.loss_by_ticket_type)
revenue_at_risk_by_status = _report(reports.revenue_at_risk_by_status)
compensation_due_by_reason = _report(reports.compensation_due_by_reason)
refund_rate_by_tier = _report(reports.refund_rate_by_tier)
refund_rate_by_severity = _report(reports.refund_rate_by_severity)
refund_rate_by_payment = _report(reports.refund_rate_by_payment)
refund_rate_by_class = _report(reports.refund_rate_by_class)
payment_by_tier = _report(reports.payment_by_tier)
station_revenue = _report(reports.station_revenue)
top_routes_by_revenue = _report(reports.top_routes_by_revenue)
daily_sales = _report(reports.daily_sales)
ticket_volume = _report(reports.ticket_volume)
avg_price_by_type = _report(reports.avg_price_by_type)
lead_time_vs_price = _report(reports.lead_time_vs_price)
purchase_channel = _report(reports.purchase_channel)
ticket_type_by_time_of_day = _report(reports.ticket_type_by_time_of_day)
severity_distribution = _report(reports.severity_distribution)
avg_delay_by_reason = _report(reports.avg_delay_by_reason)
delay_density = _report(reports.delay_density)
delay_by_weekday = _report(reports.delay_by_weekday)
weather_destinations = _report(reports.weather_destinations)
on_time_by_time_of_day = _report(reports.on_time_by_time_of_day)
peak_impact = _report(reports.peak_impact)
weekend_delay = _report(reports.weekend_delay)
daily_reliability = _report(reports.daily_reliability)
price_by_performance = _report(reports.price_by_performance)
tier_by_performance = _report(reports.tier_by_performance)
delay_rate_by_type = _report(reports.delay_rate_by_type)
disruption_heatmap = _report(reports.disruption_heatmap)


def final_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the final dataset, one sound row per ticket, and the rejected rows with their reason."""
    store = TableStore(spark, data_dir)
    # Cleaning is the costly part, and so is removing repeats; several passes read the result of each.
    cleaned = store.write(outcomes.cleaned_lines(raw_tickets(spark, data_dir)), "final_lines")
    candidates = store.write(outcomes.stored_candidates(cleaned), "final_candidates")
    judged = outcomes.reject_shared_ids(candidates)
    store.write(judged.filter(F.col(outcomes.REASON).isNotNull()), "final_rejects")
    return store.write(judged.filter(F.col(outcomes.REASON).isNull()).drop(outcomes.REASON), "final_tickets")


# ------------------------------------------------------------ star schema

def _star_dimension(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        """Build the dimension from enriched tickets and overwrite its table."""
        store = TableStore(spark, data_dir)
        return store.write(star.BUILDERS[name](enrich_tickets(spark, data_dir)), name)

    job.__name__ = name
    return job


dim_date = _star_dimension("dim_date")
dim_route = _star_dimension("dim_route")
dim_journey = _star_dimension("dim_journey")
dim_ticket = _star_dimension("dim_ticket")


def fact_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four dimensions from the stored enriched tickets, then the fact table."""
    store = TableStore(spark, data_dir)
    enriched = enrich_tickets(spark, data_dir)
    dims = {name: store.write(build(enriched), name) for name, build in star.BUILDERS.items()}
    return store.write(star.fact_tickets(enriched, dims), "fact_tickets")


# ------------------------------------------------------------ raw checks

def standardize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.standardize_text(raw_tickets(spark, data_dir))


def dq_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_duplicate_rows(raw_tickets(spark, data_dir))


def typed_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket rows typed once per version of the input file and rules, with the
    first failing column of each rejected line."""
    return layer_build(spark, data_dir).table("load_bronze_tickets")


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted bronze rows, read from the stored typed tickets."""
    return accepted_rows(typed_tickets(spark, data_dir))


def dq_prebooked_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_prebooked_notice(bronze(spark, data_dir))


def dq_missing_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_missing_arrival(bronze(spark, data_dir))


def dq_status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dq_status_conflicts(bronze(spark, data_dir))


# --------------------------------------------------------- warehouse side

def layer_build(spark: SparkSession, data_dir: str, as_of: dt.date | str = warehouse.DEFAULT_AS_OF) -> LayerBuild:
    """The stored warehouse tables of ``data_dir``."""
    return LayerBuild(
        TableStore(spark, data_dir),
        lambda: typed_for_storage(raw_tickets(spark, data_dir)),
        raw_stations(spark, data_dir),
        as_of,
        input_version(spark, ticket_sales_path(data_dir)),
        input_version(spark, station_codes_path(data_dir)),
    )


def load_bronze_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the sales file into a new bronze table; lines that don't fit go to quarantine."""
    build = layer_build(spark, data_dir)
    typed = build.refresh("load_bronze_tickets")
    build.refresh("bronze_quarantine")
    return accepted_rows(typed)


def load_station_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return layer_build(spark, data_dir).refresh("load_station_lookup")


def profile_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.profile_table(bronze(spark, data_dir))


def silver_standard_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.silver_standard_fields(bronze(spark, data_dir))


def silver_outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.silver_outcome_labels(bronze(spark, data_dir))


def silver_route_and_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    lookup = clean_station_lookup(raw_stations(spark, data_dir))
    return warehouse.silver_route_and_revenue(bronze(spark, data_dir), lookup)


def silver_punctuality_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse.silver_punctuality_measures(bronze(spark, data_dir))


def build_silver_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return layer_build(spark, data_dir).refresh("build_silver_tickets")


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored silver table of the current input files, built first if there is none."""
    return layer_build(spark, data_dir).table("build_silver_tickets")


def sample_silver(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A repeatable sample of the stored silver table (the current version)."""
    return insights.sample_rows(silver(spark, data_dir), n)


def enforce_3nf_constraints(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Split silver, store both parts and return the rejected rows; with ``strict``, any rejected row is an error."""
    build = layer_build(spark, data_dir)
    build.refresh("enforce_3nf_constraints")
    rejected = build.refresh("silver_rejected")
    if strict and not rejected.isEmpty():
        raise ValueError("some silver rows break the rules of the normalised tables; see the stored rejected rows")
    return rejected


def nf_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return layer_build(spark, data_dir).refresh("nf_routes")


def nf_route_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return layer_build(spark, data_dir).refresh("nf_route_schedule")


def nf_journey_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return layer_build(spark, data_dir).refresh("nf_journey_status")


def nf_journey_instance(spark: SparkSession, data_dir: str) -> DataFrame:
    return layer_build(spark, data_dir).refresh("nf_journey_instance")


def nf_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return layer_build(spark, data_dir).refresh("nf_transactions")


def load_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_load(spark, layer_build(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the sales file by where the warehouse load took or lost it, with its value."""
    build = layer_build(spark, data_dir)
    return outcomes.load_reconciliation(*[build.table(name) for name in ("load_bronze_tickets", "load_station_lookup", "duplicate_ids")])


# ---------------------------------------------------------- silver checks

def _silver_check(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(silver(spark, data_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


dq_duplicate_id = _silver_check(quality.dq_duplicate_id)
dq_untrimmed = _silver_check(quality.dq_untrimmed)
dq_label_domains = _silver_check(quality.dq_label_domains)
dq_refund_pattern = _silver_check(quality.dq_refund_pattern)
dq_summary = _silver_check(quality.dq_summary)
dq_check_evidence = _silver_check(quality.dq_check_evidence)
dq_service_conflicts = _silver_check(quality.dq_service_conflicts)
approx_distinct_services = _silver_check(insights.approx_distinct_services)


def _silver_check_group(group: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return quality.check_group(silver(spark, data_dir), group)

    job.__name__ = group
    return job


dq_purchase_checks = _silver_check_group("dq_purchase_checks")
dq_status_checks = _silver_check_group("dq_status_checks")
dq_missing_and_future = _silver_check_group("dq_missing_and_future")
dq_duration_checks = _silver_check_group("dq_duration_checks")
dq_revenue_checks = _silver_check_group("dq_revenue_checks")


def silver_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored silver table and overwrite the audit result table."""
    store = TableStore(spark, data_dir)
    return store.write(quality.silver_quality_audit(silver(spark, data_dir)), "silver_quality_audit")


# ----------------------------------------------------------- insights

def discount_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.discount_leakage(enrich_tickets(spark, data_dir), discount_rates(spark, data_dir))


railcard_profile = _report(insights.railcard_profile)
weekly_service = _report(insights.weekly_service)
route_scorecard = _report(insights.route_scorecard)
forecast_revenue = _report(insights.forecast_revenue)
monthly_route_punctuality = _report(insights.monthly_route_punctuality)
approx_price_quartiles = _report(insights.approx_price_quartiles)


refund_claim_lag = _report(disruption.refund_claim_lag)
disruption_incidents = _report(disruption.disruption_incidents)
timetable_load = _report(disruption.timetable_load)
delay_threshold_savings = _report(disruption.delay_threshold_savings)
forecast_backtest = _report(disruption.forecast_backtest)


def disruption_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return disruption.disruption_map(enrich_tickets(spark, data_dir), raw_stations(spark, data_dir))


def peak_window_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return disruption.peak_window_options(enrich_tickets(spark, data_dir), discount_rates(spark, data_dir))


def reconcile_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.reconcile_rule_sets(silver(spark, data_dir), enrich_tickets(spark, data_dir))


def predict_disruption(
    spark: SparkSession, data_dir: str, label: str = "disrupted", cut: dt.date | str = ml.DEFAULT_CUT
) -> DataFrame:
    """Train on journeys before ``cut``, store the model, write and return the scored rows."""
    store = TableStore(spark, data_dir)
    model, scored = ml.train_and_score(enrich_tickets(spark, data_dir), label, cut)
    model.write().overwrite().save(store.path(f"predict_{label}_model"))
    return store.write(scored.select("transaction_id", "probability"), f"predict_{label}_scores")


# ---------------------------------------------------------- streaming

def _stream_folder(store: TableStore, name: str) -> str:
    """Output and progress of a stream, per version of the library: a new version
    of the rules starts a fresh stream instead of resuming the old one's state."""
    return store.path(f"{name}/rules={RULES_VERSION}")


def _ticket_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows of the whole ticket table, be it one file or a folder of files."""
    table = ticket_sales_path(data_dir)
    if is_folder(spark, table):
        return ingest.raw_ticket_stream(spark, table)
    return ingest.raw_ticket_stream(spark, data_dir, table.rsplit("/", 1)[-1])


def stream_ticket_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ticket files of ``data_dir`` into bronze; return the bronze table."""
    ensure_checkpoint_dir(spark)
    folder = _stream_folder(TableStore(spark, data_dir), "stream_ticket_ingest")
    query = ingest.start_ingest(
        _ticket_stream(spark, data_dir),
        f"{folder}/bronze",
        f"{folder}/quarantine",
        f"{folder}/_checkpoint",
    )
    query.awaitTermination()
    return ingest.read_ingested(spark, f"{folder}/bronze")


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ticket rows into running daily sales; return the totals table."""
    ensure_checkpoint_dir(spark)
    folder = _stream_folder(TableStore(spark, data_dir), "stream_daily_sales")
    query = stream_sales.start_daily_sales(
        stream_sales.daily_sales_updates(_ticket_stream(spark, data_dir)),
        f"{folder}/daily_sales",
        f"{folder}/_checkpoint",
    )
    query.awaitTermination()
    return stream_sales.read_daily_sales(spark, f"{folder}/daily_sales")
