"""The hand-checked book: balances, movements, policy impact, semi-additive
metrics and quality reports."""

import pytest
from pyspark.sql import functions as F

from arrcraft.operators import arr, checks, metrics, semantic
from arrcraft.plans.pipeline import Pipeline
from tests import golden
from tests.conftest import GOLDEN_CFG, d, m, make_sources


@pytest.fixture(scope="module")
def book(spark):
    s = make_sources(spark, accounts=golden.ACCOUNTS, products=golden.PRODUCTS,
                     subscriptions=golden.SUBSCRIPTIONS, subscription_lines=golden.LINES)
    return Pipeline(s, GOLDEN_CFG)


def test_ending_arr_totals(book):
    got = {r["snapshot_date"]: r["ending_arr"] for r in metrics.arr_over_time(book.arr_snapshot).collect()}
    assert got == {d(x): m(v) for x, v in zip(golden.MONTHS, golden.TOTALS)}


def test_snapshot_rows_per_month(book):
    counts = {r["snapshot_date"]: r["count"] for r in book.arr_snapshot.groupBy("snapshot_date").count().collect()}
    assert [counts[d(x)] for x in golden.MONTHS] == golden.ROWS


def test_movements(book):
    got = {(str(r["snapshot_date"]), r["account_id"]): (r["beginning_arr"], r["ending_arr"], r["movement_type"])
           for r in book.arr_movements.collect()}
    assert got == {k: (m(b), m(e), t) for k, (b, e, t) in golden.MOVEMENTS.items()}
    assert all(r["movement_amount"] == r["ending_arr"] - r["beginning_arr"] for r in book.arr_movements.collect())


def test_policy_impact(book):
    rows = {r["snapshot_date"]: r for r in arr.policy_change_impact(book.arr_lines, GOLDEN_CFG).collect()}
    for x, before, after in zip(golden.MONTHS, golden.BEFORE_POLICY, golden.TOTALS):
        r = rows[d(x)]
        assert (r["ending_arr_before_policy"], r["ending_arr_after_policy"]) == (m(before), m(after))
        assert r["policy_impact_amount"] == m(before - after)


def test_latest_balance_is_not_the_sum(book):
    [r] = metrics.arr_latest_total(book.arr_snapshot).collect()
    assert (r["snapshot_date"], r["ending_arr"]) == (d("2025-06-30"), m(12960))
    [c] = checks.latest_balance_check(book.arr_snapshot).collect()
    assert c["all_dates_sum"] == m(72280) and c["passed"]


def test_latest_by_segment(book):
    got = {r["segment"]: r["ending_arr"] for r in metrics.latest_arr_by_segment(book.arr_snapshot, book.sources.accounts).collect()}
    assert got == {"Enterprise": m(10800), "SMB": m(1660), "Mid-Market": m(500)}


def test_quarters(book):
    arr_q = {r["quarter_end"]: r["ending_arr"] for r in metrics.arr_period_end_by_quarter(book.arr_snapshot).collect()}
    mov_q = {r["quarter_end"]: r["net_arr_movement"] for r in metrics.net_movement_by_quarter(book.arr_movements).collect()}
    assert arr_q == {d("2025-03-31"): m(14040), d("2025-06-30"): m(12960)}
    assert mov_q == {d("2025-03-31"): m(14040), d("2025-06-30"): m(-1080)}


def test_metric_service_synonyms(book):
    q = semantic.MetricQuery(metric="board arr", by=("market segment",), grain="quarter")
    got = {(r["period_end"], r["segment"]): r["ending_arr"]
           for r in semantic.query_metric(book.arr_snapshot, book.arr_movements, book.sources.accounts, q).collect()}
    assert got[(d("2025-06-30"), "Enterprise")] == m(10800)
    assert sum(v for (p, _), v in got.items() if p == d("2025-06-30")) == m(12960)
    with pytest.raises(ValueError):
        semantic.query_metric(book.arr_snapshot, book.arr_movements, book.sources.accounts,
                              semantic.MetricQuery(metric="arr", by=("movement_type",)))


def test_bridge_reconciles(book):
    rows = metrics.arr_bridge(book.balances, GOLDEN_CFG).collect()
    assert len(rows) == 6
    for r in rows:
        flows = r["new_arr"] + r["expansion_arr"] + r["reactivation_arr"] + r["contraction_arr"] + r["churn_arr"]
        assert r["beginning_arr"] + flows == r["ending_arr"]


def test_singular_tests_are_clean(book):
    assert checks.snapshot_grain_violations(book.arr_snapshot).isEmpty()
    assert checks.negative_arr_rows(book.arr_snapshot).isEmpty()
    assert checks.ineligible_lines_with_arr(book.arr_lines).isEmpty()
    assert checks.line_dates_outside_subscription(book.arr_lines).isEmpty()
    assert checks.snapshot_rows_without_active_line(book.arr_snapshot, book.arr_lines).isEmpty()
    assert checks.snapshot_rows_outside_subscription_term(book.arr_snapshot, book.sources.subscriptions).isEmpty()
    assert checks.join_keeps_arr(book.arr_snapshot, book.sources.accounts).isEmpty()


def test_excluded_lines_are_the_ineligible_ones(book):
    ids = [r["subscription_line_id"] for r in arr.excluded_lines(book.arr_lines).collect()]
    assert ids == ["M10", "M5"]
    assert book.arr_lines.where(F.col("subscription_line_id") == "M4").first()["line_arr"] == m(1800)


def test_consistency_check_finds_a_missing_movement(book):
    broken = book.arr_movements.where(~((F.col("account_id") == "LIGHT") & (F.col("snapshot_date") == d("2025-02-28"))))
    got = sorted((r["snapshot_date"], r["cumulative_movement"], r["balance_change"])
                 for r in checks.movement_balance_consistency(broken, book.balances, book.sources.accounts,
                                                              GOLDEN_CFG).where("account_id = 'LIGHT'").collect())
    assert got == [(d("2025-02-28"), m(9000), m(10800)), (d("2025-03-31"), m(11400), m(13200)),
                   (d("2025-04-30"), m(9000), m(10800)), (d("2025-05-31"), m(9000), m(10800)),
                   (d("2025-06-30"), m(9000), m(10800))]
    assert checks.movement_balance_consistency(book.arr_movements, book.balances, book.sources.accounts,
                                               GOLDEN_CFG).isEmpty()


def test_metric_service_net_movement_with_filter(book):
    q = semantic.MetricQuery(metric="net arr change", by=("change type",), where={"customer segment": "SMB"},
                             start=d("2025-01-01"), end=d("2025-06-30"))
    got = {r["movement_type"]: r["net_arr_movement"]
           for r in semantic.query_metric(book.arr_snapshot, book.arr_movements, book.sources.accounts, q).collect()}
    assert got == {"new": m(1840), "contraction": m(-180)}


@pytest.mark.parametrize("where, expected", [
    ({"snapshot_date": d("2025-03-31")}, 14040),
    ({"snapshot_date": [d("2025-02-28"), d("2025-03-31")]}, 14040),
    ({"snapshot_date": d("2025-03-31"), "segment": "SMB"}, 840),
])
def test_a_balance_on_a_date_is_that_of_the_date(book, where, expected):
    q = semantic.MetricQuery(metric="ending_arr", where=where)
    [r] = semantic.query_metric(book.arr_snapshot, book.arr_movements, book.sources.accounts, q).collect()
    assert r["ending_arr"] == m(expected)
