"""Runnable jobs: each takes a session and the folder holding the source tables.

Every job reads the Parquet tables it needs from ``data_dir`` under their
declared schemas and returns a lazy DataFrame; nothing is collected here.
Jobs that store tables or checkpoints write under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from mrrlens import schemas
from mrrlens.operators import (arrivals, channels, checks, cohorts, corrections, delivered_text, dimensions,
                               histories, models, movements, plan_flows, rankings, reconciliation,
                               reports, restatements, simulation, summaries)
from mrrlens.operators.fact import distinct_snapshot, fact_customer_month as build_fact
from mrrlens.plans import refresh
from mrrlens.plans.closing_store import PublishedBridge, SettlementStore
from mrrlens.plans.fact_store import FactStore
from mrrlens.plans.history_store import HistoryStore
from mrrlens.plans.retention_store import RetentionStore
from mrrlens.plans.snapshot_store import SnapshotStore
from mrrlens.session import new_run_dir
from mrrlens.sources.storage import TableVersions
from mrrlens.sources.tables import read_source, table_path
from mrrlens.streaming import corrections as corrections_stream
from mrrlens.streaming.cases import CorrectionCases
from mrrlens.streaming.movements import MovementStream

# The load time at which ``snapshot_as_of`` reconstructs the snapshot.
AS_OF = datetime(2024, 7, 1, tzinfo=timezone.utc)


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_source(spark, data_dir, name)


def _fact(spark, data_dir):
    return build_fact(_read(spark, data_dir, "customer_month"))


def _fact_by_customer(spark, data_dir):
    """The fact with its rows dealt by customer once, for jobs that then need whole histories."""
    return build_fact(_read(spark, data_dir, "customer_month").repartition("customer_id"))


def _bridge(spark, data_dir):
    return reports.mrr_bridge(_fact(spark, data_dir))


def _merged(spark, data_dir):
    return corrections.merge_changes(_read(spark, data_dir, "customer_month"),
                                     _read(spark, data_dir, "customer_month_changes"))


# Fact and monthly reports

def fact_customer_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-month fact: distinct snapshot rows with previous MRR, change and movement label."""
    return _fact(spark, data_dir)


def mrr_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly MRR bridge: opening, new, expansion, contraction, churn, closing and the gap."""
    return _bridge(spark, data_dir)


def monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly logo, gross and net revenue retention of customers paying on their previous row."""
    return reports.monthly_retention(_fact(spark, data_dir))


def growth_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly unit economics: spend, CAC, ARPU, churn rate, LTV and LTV/CAC, each rounded once."""
    return reports.growth_efficiency(_fact(spark, data_dir),
                                     _read(spark, data_dir, "acquisition_cost"))


# Dimensions and lookups

def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dimension: every month from the first to the last snapshot month."""
    return dimensions.dim_date(_read(spark, data_dir, "customer_month"))


def dim_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan dimension: the catalogue keyed by plan id, names copied exactly."""
    return dimensions.dim_plan(_read(spark, data_dir, "plans"))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension: one row per customer, identical repeats once."""
    return dimensions.dim_customer(_read(spark, data_dir, "customers"))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact with calendar, customer and plan attributes attached; no fact row lost."""
    return dimensions.star_join(_fact(spark, data_dir), _read(spark, data_dir, "customers"),
                                _read(spark, data_dir, "plans"))


def list_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct snapshot row with its plan's list price (NULL for no or unknown plan)."""
    rows = distinct_snapshot(_read(spark, data_dir, "customer_month"))
    return dimensions.list_price_lookup(rows, _read(spark, data_dir, "plans"))


def plan_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised plan names with every plan id they resolve to, flagging ambiguous names."""
    return dimensions.plan_name_resolution(_read(spark, data_dir, "plans"))


# Checks

def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values in files delivered as text that do not parse as their column's type."""
    return delivered_text.check_types(_read(spark, data_dir, "import_lines"))


def text_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import files delivered as text into typed tables, setting faulty lines aside."""
    return delivered_text.import_text(spark, _read(spark, data_dir, "import_lines"),
                                      _warehouse(spark, "text_import"))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of source files delivered as text that silently differ from the stored tables."""
    stored = {name: _read(spark, data_dir, name) for name in schemas.SOURCE_TABLES}
    return delivered_text.differing_lines(_read(spark, data_dir, "import_lines"), stored)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of every required column of the four source tables."""
    tables = {t: _read(spark, data_dir, t)
              for t in ("plans", "customers", "customer_month", "acquisition_cost")}
    return checks.check_not_null(tables)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan and customer keys that are NULL or repeated, separating copies from conflicts."""
    return checks.check_primary_key(_read(spark, data_dir, "plans"),
                                    _read(spark, data_dir, "customers"))


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-months holding more than one snapshot row."""
    return checks.check_grain(_read(spark, data_dir, "customer_month"))


def check_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge months that do not reconcile."""
    return checks.check_bridge(_bridge(spark, data_dir))


def check_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control total: signups per month add up to the distinct customers."""
    return checks.check_total(_read(spark, data_dir, "customers"))


def check_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histories breaking the subscription lifecycle: one row per customer, month and rule."""
    customer_month = _read(spark, data_dir, "customer_month")
    return checks.check_lifecycle(histories.row_history(customer_month),
                                  _read(spark, data_dir, "customers"),
                                  histories.latest_month(customer_month))


# Summaries

def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct paying customers and total MRR per month, from rows as delivered."""
    return summaries.monthly_summary(_read(spark, data_dir, "customer_month"))


def first_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five earliest months of the monthly summary, ascending."""
    return summaries.first_months(monthly_summary(spark, data_dir))


def last_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five latest months of the monthly summary, ascending."""
    return summaries.last_months(monthly_summary(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: first and last paying customers, last MRR, mean logo retention and NRR."""
    fact = _fact(spark, data_dir)
    return summaries.kpi_summary(reports.mrr_bridge(fact), reports.monthly_retention(fact))


def quick_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net new MRR and gained over lost MRR per month."""
    return summaries.quick_ratio(_bridge(spark, data_dir))


def mrr_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month MRR growth and a rolling three-month churn rate."""
    fact = _fact(spark, data_dir)
    return summaries.mrr_trend(reports.mrr_bridge(fact), fact)


def quarterly_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bridge rolled up to quarters, years and the whole span."""
    return summaries.quarterly_bridge(_bridge(spark, data_dir))


def arr_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARR at each year's last reported month and its growth on the previous year."""
    return summaries.arr_by_year(_bridge(spark, data_dir))


def movement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, MRR change and MRR per month and movement label."""
    return summaries.movement_counts(_fact(spark, data_dir))


# Cohorts, signups and plans

def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signup-cohort grid: paying members, their MRR, logo and revenue retention by age."""
    return cohorts.cohort_retention(_read(spark, data_dir, "customers"),
                                    _read(spark, data_dir, "customer_month"))


def cohort_retention_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort grid split by canonical acquisition channel."""
    return cohorts.cohort_retention_by_channel(_read(spark, data_dir, "customers"),
                                               _read(spark, data_dir, "customer_month"))


def cohort_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative revenue per member by cohort age, beside spend per member."""
    return cohorts.cohort_ltv(_read(spark, data_dir, "customers"),
                              _read(spark, data_dir, "customer_month"),
                              _read(spark, data_dir, "acquisition_cost"))


def cac_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months until each signup cohort's cumulative MRR covers its acquisition spend."""
    return cohorts.cac_payback(_read(spark, data_dir, "customers"),
                               _read(spark, data_dir, "customer_month"),
                               _read(spark, data_dir, "acquisition_cost"))


def net_revenue_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue retention per signup cohort and age, with its expansion, contraction and churn."""
    return cohorts.net_revenue_cohorts(_read(spark, data_dir, "customers"),
                                       _read(spark, data_dir, "customer_month"))


def channel_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months until each channel's monthly signup cohort has paid back its acquisition spend."""
    return cohorts.channel_payback(_read(spark, data_dir, "customers"),
                                   _read(spark, data_dir, "customer_month"),
                                   _read(spark, data_dir, "acquisition_cost"))


def signups_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signups per signup month and their running total."""
    return cohorts.signups_by_month(_read(spark, data_dir, "customers"))


def initial_plan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signups by initial plan and each plan's share."""
    return cohorts.initial_plan_mix(_read(spark, data_dir, "customers"))


def free_to_paid_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers starting on a zero-price plan and how many later pay, by start month."""
    return cohorts.free_to_paid_conversion(_read(spark, data_dir, "customer_month"),
                                           _read(spark, data_dir, "plans"))


def plan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paying customers and MRR per month and plan, with each plan's customer share."""
    return summaries.plan_mix(_fact(spark, data_dir))


def price_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed MRR against list price per month and plan: discount and deviating rows."""
    return summaries.price_variance(_read(spark, data_dir, "customer_month"),
                                    _read(spark, data_dir, "plans"))


def trailing_nrr_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year net and gross retention of customers paying twelve months earlier."""
    return summaries.trailing_nrr_12m(_read(spark, data_dir, "customer_month"))


# Customer histories

def customer_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per billed customer: span, paying months, revenue, churns, returns, current MRR."""
    return histories.customer_revenue_summary(_fact(spark, data_dir))


def _history(spark, data_dir):
    return histories.row_history(_read(spark, data_dir, "customer_month"))


def subscription_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive paying months per customer and how each ended."""
    return histories.subscription_spells(_history(spark, data_dir))


def plan_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan history per customer as validity intervals."""
    return histories.plan_spells(_history(spark, data_dir))


def reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns to paying after a zero row, with time away and MRR before and after."""
    return histories.reactivations(_fact(spark, data_dir))


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between plans over consecutive paying rows, labelled by list price."""
    return histories.plan_transitions(_history(spark, data_dir), _read(spark, data_dir, "plans"))


def lifecycle_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history churn rate, plan change rate and upgrade share."""
    return histories.lifecycle_rates(_history(spark, data_dir), _read(spark, data_dir, "plans"))


def survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier survival of first paying spells by tenure."""
    return histories.survival_curve(histories.subscription_spells(_history(spark, data_dir)))


def orphan_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed customers without a customers record, their footprint and spend flag."""
    return reconciliation.orphan_customer_rows(_read(spark, data_dir, "customer_month"),
                                          _read(spark, data_dir, "customers"),
                                          _read(spark, data_dir, "acquisition_cost"))


def unmatched_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acquisition spend attributed to customer ids without a customers record."""
    return reconciliation.unmatched_spend(_read(spark, data_dir, "acquisition_cost"),
                                     _read(spark, data_dir, "customers"),
                                     _read(spark, data_dir, "customer_month"))


def signup_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose first billed month or booked spend month differs from signup."""
    return reconciliation.signup_mismatch(_read(spark, data_dir, "customers"),
                                     _read(spark, data_dir, "customer_month"),
                                     _read(spark, data_dir, "acquisition_cost"))


# Channels

def channel_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw channel spelling, its canonical channel and usage in both tables."""
    return channels.channel_normalization(_read(spark, data_dir, "customers"),
                                          _read(spark, data_dir, "acquisition_cost"))


def channel_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acquisition cost profile per channel text as delivered."""
    return channels.channel_cost(_read(spark, data_dir, "acquisition_cost"))


def growth_efficiency_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly spend, new customers and CAC per canonical channel."""
    return channels.growth_efficiency_by_channel(_fact(spark, data_dir),
                                                 _read(spark, data_dir, "customers"),
                                                 _read(spark, data_dir, "acquisition_cost"))


def mrr_bridge_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly MRR bridge per canonical channel."""
    return channels.mrr_bridge_by_channel(_fact(spark, data_dir),
                                          _read(spark, data_dir, "customers"))


def mrr_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paying customers and MRR for every subset of month, plan and channel."""
    return channels.mrr_cube(_fact(spark, data_dir), _read(spark, data_dir, "customers"))


# Rankings and distributions

def top_customers_by_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest paying customers by MRR in every month, ties kept."""
    return rankings.top_customers_by_mrr(_read(spark, data_dir, "customer_month"))


def top_expansions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest MRR expansions in every month, ties kept."""
    return rankings.top_expansions(_fact(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of MRR held by the top ten and top one percent, and the Herfindahl index."""
    return rankings.revenue_concentration(_read(spark, data_dir, "customer_month"))


def mrr_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank MRR percentiles per month."""
    return rankings.mrr_percentiles(_read(spark, data_dir, "customer_month"))


def approx_mrr_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """MRR percentiles per month from a mergeable quantile sketch."""
    return rankings.approx_mrr_percentiles(_read(spark, data_dir, "customer_month"))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct paying customers per quarter and year from a HyperLogLog++ sketch."""
    return rankings.approx_active_customers(_read(spark, data_dir, "customer_month"))


# Corrections

def changes_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corrected snapshot computed without touching any stored table."""
    return _merged(spark, data_dir)


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot as known at 2024-07-01 00:00 UTC: only changes loaded by then applied."""
    return corrections.snapshot_as_of(_read(spark, data_dir, "customer_month"),
                                      _read(spark, data_dir, "customer_month_changes"), AS_OF)


def closed_books_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected snapshot ignoring changes that arrive over 30 days after their month ends."""
    return corrections.closed_books_snapshot(_read(spark, data_dir, "customer_month"),
                                             _read(spark, data_dir, "customer_month_changes"))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys inserted, deleted or updated by the corrections."""
    old = distinct_snapshot(_read(spark, data_dir, "customer_month"))
    return corrections.snapshot_diff(old, _merged(spark, data_dir))


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, ending MRR and paying customers before and after corrections."""
    before = _bridge(spark, data_dir)
    merged = _merged(spark, data_dir)
    return corrections.restatement_impact(before, reports.mrr_bridge(build_fact(merged)))


def restatement_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's restated MRR, split by the reason noted for the corrections."""
    return restatements.restatement_by_cause(_read(spark, data_dir, "customer_month"),
                                             _read(spark, data_dir, "customer_month_changes"),
                                             _read(spark, data_dir, "change_reasons"))


def mrr_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's MRR as it was known one, two and more months after its close."""
    return restatements.mrr_revision_history(_read(spark, data_dir, "customer_month"),
                                             _read(spark, data_dir, "customer_month_changes"))


def bridge_gap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers behind each month's gap in the MRR bridge, with amount and cause."""
    return restatements.bridge_gap_causes(_fact(spark, data_dir))


def corrections_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each correction beside the plan and MRR its customer had when it arrived."""
    return arrivals.corrections_at_arrival(_read(spark, data_dir, "customer_month_changes"),
                                           _read(spark, data_dir, "customer_month"))


def changes_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late corrections arrive, per corrected month."""
    return corrections.changes_lateness(_read(spark, data_dir, "customer_month_changes"))


# Layered refresh, exports and stored tables

def _warehouse(spark, name):
    return new_run_dir(spark, name)


def raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four source tables unchanged into the raw layer; rows per table."""
    return refresh.raw_load(spark, data_dir, _warehouse(spark, "raw_load"))


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw tables, quarantine offending rows, count violations per rule."""
    root = _warehouse(spark, "input_validation")
    refresh.raw_load(spark, data_dir, root)
    return refresh.input_validation(spark, root)


def staging_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh staging from raw; returns the staged customer-month rows."""
    root = _warehouse(spark, "staging_refresh")
    refresh.raw_load(spark, data_dir, root)
    return refresh.staging_refresh(spark, root)


def mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from staging and republish the reports; rows per table."""
    root = _warehouse(spark, "mart_build")
    refresh.raw_load(spark, data_dir, root)
    refresh.staging_refresh(spark, root)
    return refresh.mart_build(spark, root)


def mart_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema, then rebuild it with the corrections applied; rows before and after."""
    root = _warehouse(spark, "mart_rebuild")
    refresh.raw_load(spark, data_dir, root)
    refresh.staging_refresh(spark, root)
    versions = TableVersions(spark, root)
    refresh.mart_build(spark, root, versions=versions)
    return refresh.mart_rebuild(spark, root, _read(spark, data_dir, "customer_month_changes"), versions)


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw load, validation, staging, mart and reports in order; returns the bridge."""
    return refresh.monthly_refresh(spark, data_dir, _warehouse(spark, "monthly_refresh"))


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three monthly reports as CSV; returns the bridge read back."""
    folder = _warehouse(spark, "report_csv_export")
    return refresh.report_csv_export(_fact(spark, data_dir),
                                     _read(spark, data_dir, "acquisition_cost"), folder, spark)


def csv_source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source tables as CSV and load them back fail-fast, comparing exactly."""
    folder = _warehouse(spark, "csv_source_load")
    sources = {name: _read(spark, data_dir, name) for name in schemas.SOURCE_TABLES}
    return refresh.csv_round_trip(spark, sources, folder)


def changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the snapshot, merge the whole feed into it in place, return it."""
    store = SnapshotStore(spark, f"{_warehouse(spark, 'changes_merge')}/snapshot")
    store.initialise(_read(spark, data_dir, "customer_month"))
    store.apply(_read(spark, data_dir, "customer_month_changes"))
    return store.snapshot()


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, then re-classify only the customers it touched."""
    root = _warehouse(spark, "incremental_refresh")
    store = SnapshotStore(spark, f"{root}/snapshot")
    facts = FactStore(spark, f"{root}/fact")
    store.initialise(_read(spark, data_dir, "customer_month"))
    facts.build(store.snapshot())
    changes = _read(spark, data_dir, "customer_month_changes")
    store.apply(changes)
    facts.refresh_customers(store.snapshot_of(changes), changes)
    refresh.publish_report_frames(spark, facts.fact(), _read(spark, data_dir, "acquisition_cost"),
                                  root)
    return facts.fact()


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every customer-month with the time in which it was known."""
    store = HistoryStore(spark, f"{_warehouse(spark, 'snapshot_history')}/history")
    store.initialise(_read(spark, data_dir, "customer_month"))
    store.apply(_read(spark, data_dir, "customer_month_changes"))
    return store.history()


def correction_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each monthly run bills or credits customers because of corrections since the run before."""
    store = SettlementStore(spark, f"{_warehouse(spark, 'correction_settlement')}/amounts")
    store.settle(_read(spark, data_dir, "customer_month"), _read(spark, data_dir, "customer_month_changes"))
    return store.amounts()


def published_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The MRR bridge with each month frozen at its close and later corrections on a line of their own."""
    store = PublishedBridge(spark, f"{_warehouse(spark, 'published_bridge')}/reports")
    store.close_books(_read(spark, data_dir, "customer_month"), _read(spark, data_dir, "customer_month_changes"))
    return store.bridge()


def retention_between_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers paying in one month who also pay in a later one, per channel, from stored sketches."""
    store = RetentionStore(spark, f"{_warehouse(spark, 'retention_between_months')}/sketches")
    store.add_months(_read(spark, data_dir, "customer_month"), _read(spark, data_dir, "customers"))
    return store.between_months()


# Streams over the corrections feed

def _feed(spark, data_dir):
    return corrections_stream.read_feed(spark, table_path(data_dir, "customer_month_changes"))


def changes_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed, passing every change id on exactly once to an append-only sink."""
    root = _warehouse(spark, "changes_dedup_stream")
    corrections_stream.dedup_stream(_feed(spark, data_dir), f"{root}/out", f"{root}/checkpoint")
    return spark.read.schema(schemas.CUSTOMER_MONTH_CHANGES).parquet(f"{root}/out")


def change_volume_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into daily arrival counts of changes and keys per operation."""
    root = _warehouse(spark, "change_volume_windows")
    corrections_stream.volume_windows(_feed(spark, data_dir), f"{root}/result",
                                      f"{root}/checkpoint")
    return corrections_stream.read_volume_windows(spark, f"{root}/result")


def changes_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the stored snapshot, one idempotent upsert per micro-batch."""
    root = _warehouse(spark, "changes_stream_merge")
    store = SnapshotStore(spark, f"{root}/snapshot")
    store.initialise(_read(spark, data_dir, "customer_month"))
    corrections_stream.merge_stream(_feed(spark, data_dir), store, f"{root}/checkpoint")
    return store.snapshot()


def streaming_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and keep the monthly bridge current by monthly flow deltas."""
    root = _warehouse(spark, "streaming_bridge")
    live = corrections_stream.LiveBridge(spark, f"{root}/state")
    live.initialise(_read(spark, data_dir, "customer_month"))
    corrections_stream.bridge_stream(_feed(spark, data_dir), live, f"{root}/checkpoint")
    return live.bridge()


def correction_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and bundle each customer's corrections that arrive close together into cases."""
    cases = CorrectionCases(spark, _warehouse(spark, "correction_cases"))
    cases.follow(_feed(spark, data_dir))
    return cases.cases()


def movement_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshot's rows and label each customer's revenue movements as they arrive."""
    stream = MovementStream(spark, _warehouse(spark, "movement_stream"))
    stream.follow(corrections_stream.read_feed(spark, table_path(data_dir, "customer_month"),
                                               schema=schemas.CUSTOMER_MONTH))
    return stream.movements()


# Predictive reports

def churn_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each customer paying now churns within six months."""
    model_dir = f"{_warehouse(spark, 'churn_propensity')}/model"
    return models.churn_propensity(_fact_by_customer(spark, data_dir), _read(spark, data_dir, "customers"),
                                   _read(spark, data_dir, "plans"),
                                   _read(spark, data_dir, "acquisition_cost"), model_dir)


def upsell_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that the MRR of each customer paying now expands within six months."""
    model_dir = f"{_warehouse(spark, 'upsell_propensity')}/model"
    return models.upsell_propensity(_fact_by_customer(spark, data_dir), _read(spark, data_dir, "customers"),
                                    _read(spark, data_dir, "plans"), model_dir)


def lifecycle_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulated subscription of every signup, as a baseline for real revenue."""
    return simulation.lifecycle_simulation(_read(spark, data_dir, "customers"),
                                           _read(spark, data_dir, "plans"))


def mrr_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ending MRR for the six months after the latest month, from the recent growth trend."""
    return models.mrr_forecast(_bridge(spark, data_dir))


def customer_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four k-means behaviour segments by tenure, typical MRR and plan changes."""
    return models.customer_segmentation(_history(spark, data_dir))


def mrr_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bridge flows whose rate of opening MRR is far from its trailing baseline."""
    return models.mrr_anomaly_alerts(_bridge(spark, data_dir))


def customer_ltv_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised plus expected future revenue of each customer paying now."""
    return models.customer_ltv_prediction(_fact(spark, data_dir),
                                          _read(spark, data_dir, "customers"),
                                          _read(spark, data_dir, "plans"))


# Finer movement splits

def new_mrr_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """New MRR per month split into first-time and reactivated customers."""
    return movements.new_mrr_split(_fact(spark, data_dir))


def plan_change_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expansion and contraction MRR per month split into plan changes and price changes."""
    return movements.plan_change_split(_history(spark, data_dir))


def plan_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly MRR bridge per plan, with MRR transferred between plans on plan switches."""
    return movements.plan_bridge(_history(spark, data_dir))


def movement_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each sequence of three revenue movements is followed by churn within three months."""
    return movements.movement_patterns(_fact(spark, data_dir))


def plan_flow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected customers on each plan, or gone, in each of the next six months."""
    return plan_flows.plan_flow_forecast(_read(spark, data_dir, "customer_month"))
