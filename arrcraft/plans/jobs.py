"""Named jobs: each reads the sources under a folder and returns one result.

Every function takes ``(spark, source_dir)`` plus an optional ``ArrConfig``
and returns a lazy DataFrame; nothing is collected to the driver. The folder
holds one ``<table>.parquet`` per source.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrcraft.config import DEFAULT_CONFIG, ArrConfig
from arrcraft.functions.columns import money
from arrcraft.operators import (
    arr, checks, churn, forecast, history, insights, lineage, metrics, movements, quality, reconcile, renewals, semantic,
)
from arrcraft.operators.dimensions import account_dimension as _account_dimension
from arrcraft.operators.dimensions import daily_calendar, month_end_calendar
from arrcraft.plans.pipeline import ARR_ACCOUNT_SOURCES, ARR_SOURCES, Pipeline
from arrcraft.operators.semantic import MetricQuery
from arrcraft.plans import build, incremental, model_tests, validation
from arrcraft.schemas import SOURCES
from arrcraft.session import cut_lineage, scratch_path
from arrcraft.sources.raw import Sources
from arrcraft.sources.sinks import publish_table
from arrcraft.sources.tables import read_table
from arrcraft.streaming import line_quality as stream_quality
from arrcraft.streaming import snapshot as stream_snapshot


def _arr(spark: SparkSession, source_dir: str, cfg: ArrConfig) -> Pipeline:
    return Pipeline.read(spark, source_dir, cfg, names=ARR_SOURCES)


def _arr_accounts(spark: SparkSession, source_dir: str, cfg: ArrConfig) -> Pipeline:
    return Pipeline.read(spark, source_dir, cfg, names=ARR_ACCOUNT_SOURCES)


# ARR lines and snapshot -------------------------------------------------------

def arr_lines(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return _arr(spark, source_dir, cfg).arr_lines


def arr_snapshot(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return _arr(spark, source_dir, cfg).arr_snapshot


def excluded_lines(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return arr.excluded_lines(_arr(spark, source_dir, cfg).arr_lines)


def active_line_months(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return arr.active_line_months(_arr(spark, source_dir, cfg).arr_lines, cfg)


def arr_before_policy(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return arr.arr_before_policy(_arr(spark, source_dir, cfg).arr_lines, cfg)


def policy_change_impact(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return arr.policy_change_impact(_arr(spark, source_dir, cfg).arr_lines, cfg)


def policy_impact_by_account(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return arr.policy_impact_by_account(_arr(spark, source_dir, cfg).arr_lines, cfg)


def account_dimension(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    p = Pipeline.read(spark, source_dir, cfg, names=["accounts"])
    return _account_dimension(p.sources.accounts)


# Movements ------------------------------------------------------------------------

def arr_movements(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return _arr_accounts(spark, source_dir, cfg).arr_movements


# Metric queries over the snapshot ----------------------------------------------------

def arr_over_time(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return metrics.arr_over_time(_arr(spark, source_dir, cfg).arr_rows)


def arr_by_account(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return metrics.arr_by_account(_arr(spark, source_dir, cfg).arr_rows)


def arr_by_subscription(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return metrics.arr_by_subscription(_arr(spark, source_dir, cfg).arr_rows)


def arr_by_product_family(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return metrics.arr_by_product_family(_arr(spark, source_dir, cfg).arr_rows)


def arr_by_segment(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    p = _arr_accounts(spark, source_dir, cfg)
    return metrics.arr_by_segment(p.arr_rows, p.sources.accounts)


def arr_by_region_family(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    p = _arr_accounts(spark, source_dir, cfg)
    return metrics.arr_by_region_family(p.arr_rows, p.sources.accounts)


def arr_by_segment_region(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    p = _arr_accounts(spark, source_dir, cfg)
    return metrics.arr_by_segment_region(p.arr_rows, p.sources.accounts)


def arr_latest_total(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return metrics.arr_latest_total(_arr(spark, source_dir, cfg).arr_rows)


def latest_arr_by_segment(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    p = _arr_accounts(spark, source_dir, cfg)
    return metrics.latest_arr_by_segment(p.arr_rows, p.sources.accounts)


def arr_period_end_by_quarter(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return metrics.arr_period_end_by_quarter(_arr(spark, source_dir, cfg).arr_rows)


def arr_period_end_by_year(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return metrics.arr_period_end_by_year(_arr(spark, source_dir, cfg).arr_rows)


def snapshot_entity_keys(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return metrics.arr_entity_keys(_arr(spark, source_dir, cfg).arr_snapshot)


def top_accounts_by_latest_arr(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return metrics.top_accounts_by_latest_arr(_arr(spark, source_dir, cfg).arr_rows)


def active_account_counts(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return metrics.active_account_counts(_arr(spark, source_dir, cfg).arr_rows)


def approx_active_accounts_by_month(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return metrics.approx_active_accounts_by_month(_arr(spark, source_dir, cfg).arr_rows)


def approx_account_arr_quantiles(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return metrics.approx_account_arr_quantiles(_arr(spark, source_dir, cfg).arr_rows)


# Metric queries over movements ----------------------------------------------------

def net_movement_by_quarter(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return metrics.net_movement_by_quarter(_arr_accounts(spark, source_dir, cfg).arr_movements)


def net_movement_by_segment(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    p = _arr_accounts(spark, source_dir, cfg)
    return metrics.net_movement_by_segment(p.arr_movements, p.sources.accounts)


def movement_by_type(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return metrics.movement_by_type(_arr_accounts(spark, source_dir, cfg).arr_movements)


def movement_counts_by_type(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return metrics.movement_counts_by_type(_arr_accounts(spark, source_dir, cfg).arr_movements)


def movement_entity_keys(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return metrics.movement_entity_keys(_arr_accounts(spark, source_dir, cfg).arr_movements)


def arr_bridge(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    cfg.validate_for_movements()
    p = _arr_accounts(spark, source_dir, cfg)
    return metrics.arr_bridge(p.balances, cfg)


def quarterly_arr_and_net_movement(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    p = _arr_accounts(spark, source_dir, cfg)
    return metrics.quarterly_arr_and_net_movement(p.arr_rows, p.arr_movements)


def net_revenue_retention(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    cfg.validate_for_movements()
    return metrics.net_revenue_retention(_arr_accounts(spark, source_dir, cfg).balances, cfg)


def net_revenue_retention_by_segment(spark: SparkSession, source_dir: str,
                                     cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    cfg.validate_for_movements()
    p = _arr_accounts(spark, source_dir, cfg)
    return metrics.net_revenue_retention_by_segment(p.balances, p.sources.accounts, cfg)


# Data quality ---------------------------------------------------------------------------

def _quality_sources(spark: SparkSession, source_dir: str, names) -> Sources:
    return Sources.read(spark, source_dir, names=names)


def dq_completeness(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    s = _quality_sources(spark, source_dir, ["subscriptions", "subscription_lines"])
    return quality.dq_completeness(s.subscriptions, s.subscription_lines)


def dq_validity(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    s = _quality_sources(spark, source_dir, ["subscriptions", "subscription_lines"])
    return quality.dq_validity(s.subscriptions, s.subscription_lines, cfg)


def dq_duplicates(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return quality.dq_duplicates(Sources.read(spark, source_dir))


def dq_referential_integrity(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return quality.dq_referential_integrity(Sources.read(spark, source_dir))


def dq_coverage(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    p = _arr(spark, source_dir, cfg)
    s = p.sources
    return quality.dq_coverage(s.subscriptions, s.subscription_lines, p.arr_rows, cfg)


def quality_reports(p: Pipeline) -> dict[str, DataFrame]:
    """The five quality reports of one pipeline, by name."""
    s = p.sources
    completeness, validity = quality.completeness_and_validity(s.subscriptions, s.subscription_lines, p.cfg)
    return {
        "dq_completeness": completeness,
        "dq_validity": validity,
        "dq_duplicates": quality.dq_duplicates(s),
        "dq_referential_integrity": quality.dq_referential_integrity(s),
        "dq_coverage": quality.dq_coverage(s.subscriptions, s.subscription_lines, p.arr_rows, p.cfg),
    }


def data_quality_report(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    r = quality_reports(Pipeline.read(spark, source_dir, cfg))
    return quality.dq_summary(
        r["dq_completeness"], r["dq_validity"], r["dq_duplicates"], r["dq_referential_integrity"], r["dq_coverage"]
    )


# Declared column tests ------------------------------------------------------------------

def not_null_violations(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return checks.not_null_violations(Sources.read(spark, source_dir))


def unique_violations(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return checks.unique_violations(Sources.read(spark, source_dir))


def accepted_value_violations(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    s = _quality_sources(spark, source_dir, ["products", "subscriptions", "subscription_lines"])
    return checks.accepted_value_violations(s)


def relationship_violations(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return checks.relationship_violations(Sources.read(spark, source_dir))


# Singular tests on the facts ------------------------------------------------------------

def snapshot_grain_violations(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return checks.snapshot_grain_violations(_arr(spark, source_dir, cfg).arr_snapshot)


def negative_arr_rows(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return checks.negative_arr_rows(_arr(spark, source_dir, cfg).arr_snapshot)


def ineligible_lines_with_arr(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return checks.ineligible_lines_with_arr(_arr(spark, source_dir, cfg).arr_lines)


def line_dates_outside_subscription(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return checks.line_dates_outside_subscription(_arr(spark, source_dir, cfg).arr_lines)


def pricing_math_violations(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    s = _quality_sources(spark, source_dir, ["subscription_lines"])
    return checks.pricing_math_violations(s.subscription_lines, cfg)


def snapshot_rows_without_active_line(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    # The check reads the lines twice, as snapshot rows and as their coverage.
    p = _arr(spark, source_dir, cfg)
    lines = cut_lineage(p.arr_lines.select(*incremental.LINE_COLUMNS))
    # A task sums up its months and then sorts them for the comparison, hence half as many lines.
    dealt = arr.spread_lines(lines, 2 * p.sources.subscription_lines.count(), checks.COVERAGE_KEYS)
    return checks.snapshot_rows_without_active_line(arr.arr_snapshot(dealt, cfg), dealt, cfg)


def snapshot_rows_outside_subscription_term(spark: SparkSession, source_dir: str,
                                            cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    p = _arr(spark, source_dir, cfg)
    return checks.snapshot_rows_outside_subscription_term(p.arr_snapshot, p.sources.subscriptions)


def join_keeps_arr(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    p = _arr_accounts(spark, source_dir, cfg)
    return checks.join_keeps_arr(p.arr_rows, p.sources.accounts)


def join_keeps_movement(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    p = _arr_accounts(spark, source_dir, cfg)
    return checks.join_keeps_movement(p.arr_movements, p.sources.accounts)


def latest_balance_check(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return checks.latest_balance_check(_arr(spark, source_dir, cfg).arr_rows)


def movement_balance_consistency(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    p = _arr_accounts(spark, source_dir, cfg)
    # The check reads the balances twice (directly and through the movements):
    # materialize them once in the shared checkpoint folder.
    balances = cut_lineage(p.balances)
    moves = movements.movements_from_balances(balances, cfg)
    return checks.movement_balance_consistency(moves, balances, p.sources.accounts, cfg)


def schema_contract_check(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    p = _arr_accounts(spark, source_dir, cfg)
    return checks.schema_contract_check(spark, {"arr_snapshot": p.arr_snapshot, "arr_movements": p.arr_movements})


# Reconciliations against caller-supplied expected values ---------------------------------

def reconcile_totals(spark: SparkSession, source_dir: str, expected: DataFrame,
                     cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return reconcile.reconcile_totals(metrics.arr_over_time(_arr(spark, source_dir, cfg).arr_rows), expected, cfg)


def reconcile_accounts(spark: SparkSession, source_dir: str, expected: DataFrame,
                       cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    # The snapshot's tasks hold a bounded number of lines, however many accounts there are.
    return reconcile.reconcile_accounts(metrics.arr_by_account(_arr(spark, source_dir, cfg).arr_snapshot), expected, cfg)


def reconcile_movements(spark: SparkSession, source_dir: str, expected: DataFrame,
                        cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return reconcile.reconcile_movements(_arr_accounts(spark, source_dir, cfg).arr_movements, expected, cfg)


def reconcile_line_arr(spark: SparkSession, source_dir: str, expected: DataFrame,
                       cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return reconcile.reconcile_line_arr(_arr(spark, source_dir, cfg).arr_lines, expected, cfg)


def reconcile_policy_impact(spark: SparkSession, source_dir: str, expected: DataFrame,
                            cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    impact = arr.policy_change_impact(_arr(spark, source_dir, cfg).arr_lines, cfg)
    return reconcile.reconcile_policy_impact(impact, expected, cfg)


def reconcile_exact_totals(spark: SparkSession, source_dir: str, expected: DataFrame,
                           cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return reconcile.reconcile_exact_totals(metrics.arr_over_time(_arr(spark, source_dir, cfg).arr_rows), expected)


def reconcile_metric(spark: SparkSession, source_dir: str, expected: DataFrame,
                     cfg: ArrConfig = DEFAULT_CONFIG, fail: bool = True) -> DataFrame:
    """The deployment smoke test: raises when any expected date mismatches."""
    totals = metrics.arr_over_time(_arr(spark, source_dir, cfg).arr_rows)
    mismatches = reconcile.reconcile_metric(totals, expected, cfg)
    if fail:
        reconcile.require_empty(mismatches, "Ending ARR by reporting date")
    return mismatches


# Lineage ----------------------------------------------------------------------------------

def dropped_lines(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    s = _quality_sources(spark, source_dir, ARR_SOURCES)
    return lineage.dropped_lines(s.subscription_lines, s.subscriptions, s.products)


def fanned_out_lines(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    s = _quality_sources(spark, source_dir, ARR_SOURCES)
    return lineage.fanned_out_lines(s.subscription_lines, s.subscriptions, s.products)


def backdated_line_bookings(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    s = _quality_sources(spark, source_dir, ["order_lines", "order_headers", "subscription_lines"])
    return lineage.backdated_line_bookings(s.order_lines, s.order_headers, s.subscription_lines)


def subscription_renewal_chains(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    s = _quality_sources(spark, source_dir, ["subscriptions"])
    return lineage.subscription_renewal_chains(s.subscriptions)


def line_amendment_chains(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    s = _quality_sources(spark, source_dir, ["subscription_lines"])
    return lineage.line_amendment_chains(s.subscription_lines)


# Build, validation and the metric service -------------------------------------------------

def load_raw_sources(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load the eight sources into raw tables under ``target_dir`` (default: a
    fresh folder under the session's checkpoint folder); row counts per table."""
    return build.load_raw_sources(spark, source_dir, target_dir)


def full_build(spark: SparkSession, source_dir: str, target_dir: str | None = None,
               cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return build.full_build(spark, source_dir, target_dir, cfg)


def refresh_snapshot(spark: SparkSession, source_dir: str, target_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return build.refresh_snapshot(spark, source_dir, target_dir, cfg)


def semantic_contract_results(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return validation.semantic_contract_results(spark, source_dir, cfg)


def semantic_contract_validation(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                                 cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """The same checks as a gate: publishes the results, then fails the job if
    any check failed."""
    target = target_dir or scratch_path(spark, "semantic_checks")
    return validation.semantic_contract_validation(spark, source_dir, f"{target.rstrip('/')}/semantic_checks", cfg)


def query_metric(spark: SparkSession, source_dir: str, query: MetricQuery | None = None,
                 cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Answer a metric question (default: Ending ARR by customer segment at
    each quarter's last snapshot)."""
    q = query or MetricQuery(metric="arr", by=("customer segment",), grain="quarter")
    p = _arr_accounts(spark, source_dir, cfg)
    return semantic.query_metric(p.arr_rows, p.arr_movements, p.sources.accounts, q)


def churn_risk_scoring(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Churn probability by the next month-end for every account paying at the
    latest month-end."""
    p = _arr_accounts(spark, source_dir, cfg)
    feats = cut_lineage(churn.churn_features(p.balances, p.arr_movements, p.arr_lines, cfg))
    return churn.churn_risk_scores(feats)


# Streams ---------------------------------------------------------------------------------

def streaming_arr_snapshot(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                           cfg: ArrConfig = DEFAULT_CONFIG, max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the snapshot from the line files under ``source_dir`` as a
    stream until every available line is processed, then return the table."""
    work = work_dir or scratch_path(spark, "streaming_arr_snapshot")
    s = Sources.read(spark, source_dir, names=["subscriptions", "products"])
    lines = stream_snapshot.line_stream(spark, source_dir, max_files_per_trigger)
    q = stream_snapshot.start_snapshot_stream(
        lines, s.subscriptions, s.products, f"{work}/arr_snapshot", f"{work}/checkpoint", cfg)
    q.awaitTermination()
    return read_table(spark, f"{work}/arr_snapshot")


def streaming_line_quality_counts(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    work = work_dir or scratch_path(spark, "streaming_line_quality_counts")
    lines = stream_snapshot.line_stream(spark, source_dir, max_files_per_trigger)
    q = stream_quality.start_line_quality_stream(lines, f"{work}/counts", f"{work}/checkpoint")
    q.awaitTermination()
    return read_table(spark, f"{work}/counts")


# History, renewals and line changes --------------------------------------------------------

def _published(spark: SparkSession, df: DataFrame, name: str, target_dir: str | None) -> DataFrame:
    """Writes ``df`` as table ``name`` under ``target_dir`` (default: a fresh
    scratch folder) and reads it back."""
    path = f"{(target_dir or scratch_path(spark, name)).rstrip('/')}/{name}"
    publish_table(df, path)
    return read_table(spark, path)


def account_history(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Publish the dated account dimension."""
    versions = Sources.read(spark, source_dir).account_versions
    return _published(spark, history.account_history(versions), "account_history", target_dir)


def arr_by_historical_segment(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    p = _arr(spark, source_dir, cfg)
    return history.arr_by_historical_segment(p.arr_rows, p.sources.account_versions)


def apply_line_changes(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Publish the lines as all loads so far leave them. The result depends on
    the extract and the loads alone, so run it again after a further load or
    after a stop."""
    s = Sources.read(spark, source_dir)
    merged = history.apply_line_changes(s.subscription_lines, s.subscription_line_changes)
    return _published(spark, merged, "subscription_lines", target_dir)


def arr_restatements(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    s = Sources.read(spark, source_dir)
    return history.arr_restatements(s.subscription_lines, s.subscription_line_changes, s.subscriptions, s.products, cfg)


def arr_snapshot_versions(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                          cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish every version of the snapshot: what it held after each load of
    line changes. Run it again after a further load or after a stop;
    ``history.snapshot_after_load`` picks one version."""
    s = Sources.read(spark, source_dir)
    kept = history.arr_snapshot_versions(s.subscription_lines, s.subscription_line_changes, s.subscriptions, s.products, cfg)
    return _published(spark, kept, "arr_snapshot_versions", target_dir)


def arr_through_today(spark: SparkSession, source_dir: str, end_date: dt.date | None = None,
                      cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ending ARR at every month-end up to ``end_date``, by default the current
    date of the session. An end before the reporting start is refused."""
    today = end_date or spark.range(1).select(F.current_date()).first()[0]
    until = cfg.with_(reporting_end=today)
    month_ends = month_end_calendar(daily_calendar(spark, until))
    totals = metrics.arr_over_time(_arr(spark, source_dir, until).arr_rows)
    return month_ends.join(totals, "snapshot_date", "left").select(
        "snapshot_date", F.coalesce("ending_arr", money(F.lit(0))).alias("ending_arr"))


def arr_by_contract_status(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    p = _arr(spark, source_dir, cfg)
    return metrics.arr_by_contract_status(p.arr_lines, p.sources.contracts, cfg)


def arr_up_for_renewal(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return renewals.arr_up_for_renewal(_arr(spark, source_dir, cfg).spread_lines, cfg)


def renewal_rate_by_quarter(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return renewals.renewal_rate_by_quarter(Sources.read(spark, source_dir).subscriptions, cfg)


def opportunity_to_arr_conversion(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    p = _arr(spark, source_dir, cfg)
    return renewals.opportunity_to_arr_conversion(p.sources.opportunities, p.arr_lines, cfg)


def order_booking_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    s = Sources.read(spark, source_dir)
    return renewals.order_booking_lag(s.order_lines, s.order_headers, s.subscription_lines)


def movement_waterfall_by_segment(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    cfg.validate_for_movements()
    p = _arr_accounts(spark, source_dir, cfg)
    return metrics.movement_waterfall_by_segment(p.balances, p.sources.accounts, cfg)


def movement_drivers(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    p = _arr_accounts(spark, source_dir, cfg)
    moves = movements.arr_movements(p.arr_snapshot, p.sources.accounts, cfg)
    return metrics.movement_drivers(p.arr_snapshot, moves)


def snapshot_detail(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return metrics.snapshot_detail(_arr(spark, source_dir, cfg).arr_snapshot)


def movement_detail(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return metrics.movement_detail(_arr_accounts(spark, source_dir, cfg).arr_movements)


def quarantine_lines(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Split the lines into the tables ``clean_lines`` and ``quarantined_lines``,
    the latter with the reasons; returns the quarantined ids and reasons."""
    s, target = Sources.read(spark, source_dir), target_dir or scratch_path(spark, "quarantine")
    marked = cut_lineage(quality.mark_broken_lines(s.subscription_lines, s.subscriptions, s.products))
    _published(spark, marked.where(F.size("reasons") == 0).drop("reasons"), "clean_lines", target)
    broken = _published(spark, marked.where(F.size("reasons") > 0), "quarantined_lines", target)
    return broken.select("subscription_line_id", "reasons")


def declared_model_tests(spark: SparkSession, source_dir: str, target_dir: str | None = None, fail: bool = False,
                         cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Publish the result of every declared model test. With ``fail``, raise
    afterwards if any test failed."""
    tests = model_tests.declared_model_tests(_arr_accounts(spark, source_dir, cfg))
    results = _published(spark, tests, "declared_model_tests", target_dir)
    if fail:
        reconcile.require_empty(results.where(~F.col("passed")), "declared model tests")
    return results


def reconcile_latest_balance(spark: SparkSession, source_dir: str, expected: DataFrame, fail: bool = True,
                             cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    totals = metrics.arr_over_time(_arr(spark, source_dir, cfg).arr_rows)
    result = reconcile.reconcile_latest_balance(totals, expected)
    if fail:
        reconcile.require_empty(result.where(~(F.col("date_matches") & F.col("balance_matches") & F.col("not_summed"))),
                                "latest Ending ARR")
    return result


def load_csv_sources(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                     line_breaks: bool = True) -> DataFrame:
    """Load the sources from ``<table>.csv`` files or folders into raw tables;
    rows and NULL cells per table. Without ``line_breaks`` inside fields, large
    files are split across tasks."""
    target = target_dir or scratch_path(spark, "raw")
    counts = build.load_raw_sources(spark, source_dir, target, "csv", line_breaks)
    nulls = reduce(DataFrame.unionByName, [
        read_table(spark, f"{target.rstrip('/')}/{name}").agg(
            sum((F.count_if(F.col(c).isNull()) for c in schema.fieldNames()), F.lit(0)).cast("long").alias("null_values"),
        ).withColumn("table_name", F.lit(name)) for name, schema in SOURCES.items()])
    return counts.join(nulls, "table_name").select("table_name", "row_count", "null_values")


# What stands behind Ending ARR ---------------------------------------------------------------

def arr_concentration(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return insights.arr_concentration(_arr(spark, source_dir, cfg).arr_rows)


def discount_leakage(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return insights.discount_leakage(_arr(spark, source_dir, cfg).arr_lines, cfg)


def superseded_lines_in_arr(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return insights.superseded_lines_in_arr(_arr(spark, source_dir, cfg).arr_lines, cfg)


def cohort_arr_retention(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return insights.cohort_arr_retention(_arr_accounts(spark, source_dir, cfg).balances, cfg)


def arr_to_earned_revenue(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    return insights.arr_to_earned_revenue(_arr(spark, source_dir, cfg).arr_lines, cfg)


def arr_backed_by_orders(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                         cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ending ARR by the orders and won opportunities behind it. The lines of
    the latest month-end that no activated order backs are published as
    ``unbacked_lines``."""
    p = _arr(spark, source_dir, cfg)
    s = p.sources
    lines = cut_lineage(insights.lines_with_evidence(p.arr_lines, s.order_lines, s.order_headers, s.opportunities))
    _published(spark, insights.unbacked_lines(lines, cfg), "unbacked_lines", target_dir)
    return insights.arr_backed_by_orders(lines, s.subscription_lines.count(), cfg)


def arr_forecast(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Expected Ending ARR per segment for the year after the calendar."""
    p = _arr_accounts(spark, source_dir, cfg)
    return forecast.arr_forecast(p.arr_lines, p.sources.subscriptions, p.sources.accounts, cfg)
