"""Every query with reference SQL, on the shared tables: Spark and DuckDB
must return the same rows (as multisets) and column names."""

import collections
import datetime as dt

import pytest

from arrcraft.operators import arr_sql, checks_sql, insights_sql, lineage_sql, metrics_sql, quality_sql
from arrcraft.plans import jobs
from tests.conftest import duck

CASES = {
    "arr_lines": arr_sql.ARR_LINES_SQL,
    "arr_snapshot": arr_sql.ARR_SNAPSHOT_SQL,
    "arr_movements": arr_sql.ARR_MOVEMENTS_SQL,
    "arr_over_time": arr_sql.ARR_OVER_TIME_SQL,
    "account_dimension": metrics_sql.ACCOUNT_DIMENSION_SQL,
    "arr_by_account": metrics_sql.ARR_BY_ACCOUNT_SQL,
    "arr_by_subscription": metrics_sql.ARR_BY_SUBSCRIPTION_SQL,
    "arr_by_product_family": metrics_sql.ARR_BY_PRODUCT_FAMILY_SQL,
    "arr_by_segment": metrics_sql.ARR_BY_SEGMENT_SQL,
    "arr_by_region_family": metrics_sql.ARR_BY_REGION_FAMILY_SQL,
    "arr_by_segment_region": metrics_sql.ARR_BY_SEGMENT_REGION_SQL,
    "arr_latest_total": metrics_sql.ARR_LATEST_TOTAL_SQL,
    "latest_arr_by_segment": metrics_sql.LATEST_ARR_BY_SEGMENT_SQL,
    "arr_period_end_by_quarter": metrics_sql.ARR_PERIOD_END_BY_QUARTER_SQL,
    "arr_period_end_by_year": metrics_sql.ARR_PERIOD_END_BY_YEAR_SQL,
    "net_movement_by_quarter": metrics_sql.NET_MOVEMENT_BY_QUARTER_SQL,
    "net_movement_by_segment": metrics_sql.NET_MOVEMENT_BY_SEGMENT_SQL,
    "movement_by_type": metrics_sql.MOVEMENT_BY_TYPE_SQL,
    "movement_counts_by_type": metrics_sql.MOVEMENT_COUNTS_BY_TYPE_SQL,
    "arr_bridge": metrics_sql.ARR_BRIDGE_SQL,
    "quarterly_arr_and_net_movement": metrics_sql.QUARTERLY_ARR_AND_NET_MOVEMENT_SQL,
    "snapshot_entity_keys": metrics_sql.SNAPSHOT_ENTITY_KEYS_SQL,
    "movement_entity_keys": metrics_sql.MOVEMENT_ENTITY_KEYS_SQL,
    "arr_before_policy": metrics_sql.ARR_BEFORE_POLICY_SQL,
    "policy_change_impact": metrics_sql.POLICY_CHANGE_IMPACT_SQL,
    "policy_impact_by_account": metrics_sql.POLICY_IMPACT_BY_ACCOUNT_SQL,
    "excluded_lines": metrics_sql.EXCLUDED_LINES_SQL,
    "active_line_months": metrics_sql.ACTIVE_LINE_MONTHS_SQL,
    "top_accounts_by_latest_arr": metrics_sql.TOP_ACCOUNTS_BY_LATEST_ARR_SQL,
    "active_account_counts": metrics_sql.ACTIVE_ACCOUNT_COUNTS_SQL,
    "net_revenue_retention": metrics_sql.NET_REVENUE_RETENTION_SQL,
    "net_revenue_retention_by_segment": metrics_sql.NET_REVENUE_RETENTION_BY_SEGMENT_SQL,
    "dq_completeness": quality_sql.DQ_COMPLETENESS_SQL,
    "dq_validity": quality_sql.DQ_VALIDITY_SQL,
    "dq_duplicates": quality_sql.DQ_DUPLICATES_SQL,
    "dq_referential_integrity": quality_sql.DQ_REFERENTIAL_INTEGRITY_SQL,
    "dq_coverage": quality_sql.DQ_COVERAGE_SQL,
    "data_quality_report": quality_sql.DATA_QUALITY_REPORT_SQL,
    "not_null_violations": checks_sql.NOT_NULL_VIOLATIONS_SQL,
    "unique_violations": checks_sql.UNIQUE_VIOLATIONS_SQL,
    "accepted_value_violations": checks_sql.ACCEPTED_VALUE_VIOLATIONS_SQL,
    "relationship_violations": checks_sql.RELATIONSHIP_VIOLATIONS_SQL,
    "snapshot_grain_violations": checks_sql.SNAPSHOT_GRAIN_VIOLATIONS_SQL,
    "negative_arr_rows": checks_sql.NEGATIVE_ARR_ROWS_SQL,
    "ineligible_lines_with_arr": checks_sql.INELIGIBLE_LINES_WITH_ARR_SQL,
    "line_dates_outside_subscription": checks_sql.LINE_DATES_OUTSIDE_SUBSCRIPTION_SQL,
    "pricing_math_violations": checks_sql.PRICING_MATH_VIOLATIONS_SQL,
    "snapshot_rows_without_active_line": checks_sql.SNAPSHOT_ROWS_WITHOUT_ACTIVE_LINE_SQL,
    "snapshot_rows_outside_subscription_term": checks_sql.SNAPSHOT_ROWS_OUTSIDE_SUBSCRIPTION_TERM_SQL,
    "join_keeps_arr": checks_sql.JOIN_KEEPS_ARR_SQL,
    "join_keeps_movement": checks_sql.JOIN_KEEPS_MOVEMENT_SQL,
    "latest_balance_check": checks_sql.LATEST_BALANCE_CHECK_SQL,
    "movement_balance_consistency": checks_sql.MOVEMENT_BALANCE_CONSISTENCY_SQL,
    "schema_contract_check": checks_sql.SCHEMA_CONTRACT_CHECK_SQL,
    "semantic_contract_results": checks_sql.SEMANTIC_CONTRACT_VALIDATION_SQL,
    "dropped_lines": lineage_sql.DROPPED_LINES_SQL,
    "fanned_out_lines": lineage_sql.FANNED_OUT_LINES_SQL,
    "backdated_line_bookings": lineage_sql.BACKDATED_LINE_BOOKINGS_SQL,
    "subscription_renewal_chains": lineage_sql.SUBSCRIPTION_RENEWAL_CHAINS_SQL,
    "line_amendment_chains": lineage_sql.LINE_AMENDMENT_CHAINS_SQL,
    "arr_concentration": insights_sql.ARR_CONCENTRATION_SQL,
    "discount_leakage": insights_sql.DISCOUNT_LEAKAGE_SQL,
    "superseded_lines_in_arr": insights_sql.SUPERSEDED_LINES_IN_ARR_SQL,
    "cohort_arr_retention": insights_sql.COHORT_ARR_RETENTION_SQL,
    "arr_to_earned_revenue": insights_sql.ARR_TO_EARNED_REVENUE_SQL,
    "arr_backed_by_orders": insights_sql.ARR_BACKED_BY_ORDERS_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.date()
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dataset(request, data_root):
    sf_dir = f"{data_root.rstrip('/')}/{request.param}"
    return sf_dir, duck(sf_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, dataset, name):
    sf_dir, con = dataset
    df = getattr(jobs, name)(spark, sf_dir)
    got = collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())
    cur = con.execute(CASES[name])
    want = collections.Counter(tuple(_norm(x) for x in r) for r in cur.fetchall())
    assert df.columns == [c[0] for c in cur.description]
    assert got == want
