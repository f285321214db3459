"""Edge cases that decide correctness: joins, three-valued eligibility,
rounding, interval ends, the policy, label order, quality scores and
reconciliation tolerance. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from arrcraft.config import ArrConfig
from arrcraft.operators import arr, checks, movements
from arrcraft.plans.pipeline import Pipeline
from arrcraft.schemas import ARR_SNAPSHOT
from tests.conftest import GOLDEN_CFG, d, m, make_sources

P = [("P1", "Platform", "Platform", "recurring", True), ("P2", "Services", "Services", "services", False)]


def sub(sid, acc="A1", status="active", start="2025-01-01", end="2025-12-31", currency="EUR"):
    return (sid, acc, "C1", sid, None, status, d(start) if start else None, d(end) if end else None, currency)


def line(lid, sid="S1", pid="P1", start="2025-01-01", end="2025-12-31", net=100, months=1):
    return (lid, sid, pid, None, "new", d(start) if start else None, d(end) if end else None, months,
            m(1), m(net), m(0), m(net) if net is not None else None)


def pipe(spark, subs, lines, products=P, accounts=(("A1", "n", "SMB", "Europe"),), cfg=GOLDEN_CFG):
    return Pipeline(make_sources(spark, accounts=list(accounts), products=list(products),
                                 subscriptions=list(subs), subscription_lines=list(lines)), cfg)


def test_unknown_parent_drops_and_duplicate_parent_doubles(spark):
    p = pipe(spark, [sub("S1")], [line("L1", pid="PX"), line("L2")],
             products=P + [("P1", "Platform", "Platform", "recurring", True)])
    ids = sorted(r["subscription_line_id"] for r in p.arr_lines.collect())
    assert ids == ["L2", "L2"]


def test_null_currency_gives_null_eligibility_and_zero_arr(spark):
    p = pipe(spark, [sub("S1", currency=None)], [line("L1")])
    [r] = p.arr_lines.collect()
    assert r["is_arr_eligible"] is None and r["line_arr"] == m(0)
    assert arr.excluded_lines(p.arr_lines).isEmpty() and p.arr_snapshot.isEmpty()


def test_each_line_rounded_before_summing(spark):
    p = pipe(spark, [sub("S1")], [line("L1", net=100, months=7), line("L2", net=100, months=7),
                                  line("L3", sid="S1", pid="P1", net=Decimal("2.01"), months=24)])
    vals = sorted(r["line_arr"] for r in p.arr_lines.collect())
    assert vals == [m("1.01"), m("171.43"), m("171.43")]
    jan = p.arr_snapshot.where("snapshot_date = date'2025-01-31'").first()["ending_arr"]
    assert jan == m("343.87")


def test_zero_interval_gives_null_arr(spark):
    p = pipe(spark, [sub("S1")], [line("L1", months=0)])
    assert p.arr_lines.first()["line_arr"] is None
    assert p.arr_snapshot.first()["ending_arr"] is None


def test_interval_edges_and_nulls(spark):
    p = pipe(spark, [sub("S1")], [line("L1", start="2025-01-02", end="2025-01-20"), line("L2", end=None),
                                  line("L3", start="2025-03-01", end="2025-02-01"),
                                  line("L4", start="2025-01-01", end="2025-02-28"),
                                  line("L5", start="2025-01-01", end="2025-02-27")])
    got = sorted((r["snapshot_date"], r["subscription_line_id"]) for r in arr.active_line_months(p.arr_lines, GOLDEN_CFG).collect())
    assert got == [(d("2025-01-31"), "L4"), (d("2025-01-31"), "L5"), (d("2025-02-28"), "L4")]


def test_paused_and_null_status_drop_from_policy_date(spark):
    p = pipe(spark, [sub("S1", status="paused"), sub("S2", status=None), sub("S3", status="PAUSED")],
             [line("L1", "S1"), line("L2", "S2"), line("L3", "S3")])
    rows = {(r["snapshot_date"], r["subscription_id"]) for r in p.arr_snapshot.collect()}
    assert (d("2025-03-31"), "S1") in rows and (d("2025-03-31"), "S2") in rows
    assert (d("2025-04-30"), "S1") not in rows and (d("2025-04-30"), "S2") not in rows
    assert (d("2025-06-30"), "S3") in rows
    impact = {r["snapshot_date"]: r["policy_impact_amount"] for r in arr.policy_change_impact(p.arr_lines, GOLDEN_CFG).collect()}
    assert impact[d("2025-03-31")] == m(0) and impact[d("2025-04-30")] == m(2400)


def test_month_with_only_paused_arr_has_null_after(spark):
    p = pipe(spark, [sub("S1", status="paused", start="2025-05-01")], [line("L1", start="2025-05-01")])
    rows = arr.policy_change_impact(p.arr_lines, GOLDEN_CFG).collect()
    assert all(r["ending_arr_after_policy"] is None and r["policy_impact_amount"] is None for r in rows)


def test_unfinished_month_has_no_snapshot(spark):
    cfg = GOLDEN_CFG.with_(reporting_end=d("2025-06-15"))
    p = pipe(spark, [sub("S1")], [line("L1")], cfg=cfg)
    assert p.arr_snapshot.agg({"snapshot_date": "max"}).first()[0] == d("2025-05-31")


def test_unknown_account_in_snapshot_not_in_movements(spark):
    p = pipe(spark, [sub("S1", acc="AX")], [line("L1")])
    assert not p.arr_snapshot.isEmpty() and p.arr_movements.isEmpty()
    assert checks.join_keeps_arr(p.arr_snapshot, p.sources.accounts).count() == 6


def _moves(spark, balances, cfg):
    df = spark.createDataFrame([("A1", d(x), m(v)) for x, v in balances], "account_id string, snapshot_date date, balance decimal(18,2)")
    return [(r["snapshot_date"], r["movement_type"], r["movement_amount"])
            for r in movements.movements_from_balances(df, cfg).orderBy("snapshot_date").collect()]


def test_negative_balances_fall_through(spark):
    got = _moves(spark, [("2025-02-28", -10)], GOLDEN_CFG)
    assert got == [(d("2025-02-28"), "contraction", m(-10)), (d("2025-03-31"), "expansion", m(10))]


def test_history_before_reporting_start_counts(spark):
    cfg = ArrConfig(history_start=d("2024-01-01"), reporting_start=d("2025-01-01"),
                    reporting_end=d("2025-06-30"), policy_date=d("2025-04-01"))
    got = _moves(spark, [("2024-03-31", 100), ("2025-02-28", 100)], cfg)
    assert got == [(d("2025-02-28"), "reactivation", m(100)), (d("2025-03-31"), "churn", m(-100))]


def test_movement_labels_unit(spark):
    # Away for one month, back with more, less a month later, then unchanged.
    got = _moves(spark, [("2025-01-31", 45), ("2025-03-31", 60), ("2025-04-30", 52), ("2025-05-31", 52),
                         ("2025-06-30", 53)], GOLDEN_CFG)
    assert got == [(d("2025-01-31"), "new", m(45)), (d("2025-02-28"), "churn", m(-45)),
                   (d("2025-03-31"), "reactivation", m(60)), (d("2025-04-30"), "contraction", m(-8)),
                   (d("2025-06-30"), "expansion", m(1))]


def test_pricing_tolerance(spark):
    rows = [("L1", "S1", "P1", None, "new", None, None, 1, m(2), m("10.00"), m(10), m(v)) for v in ["18.01", "18.02", "17.99"]]
    s = make_sources(spark, subscription_lines=[(f"L{i}",) + r[1:] for i, r in enumerate(rows)])
    got = sorted(r["net_amount_per_period"] for r in checks.pricing_math_violations(s.subscription_lines).collect())
    assert got == [m("18.02")]


def test_config_guard():
    with pytest.raises(ValueError):
        ArrConfig(history_start=d("2025-01-01"), reporting_start=d("2025-01-01")).validate_for_movements()
    assert ArrConfig().month_ends()[0] == dt.date(2020, 1, 31) and len(ArrConfig().month_ends()) == 84


def test_rows_outside_a_repeated_subscription_term(spark):
    # The same subscription id twice, once with a shorter term: the line joins
    # both rows, and the snapshot months past the shorter term are reported.
    p = pipe(spark, [sub("S1"), sub("S1", end="2025-02-28")], [line("L1")])
    got = sorted(r["snapshot_date"] for r in checks.snapshot_rows_outside_subscription_term(
        p.arr_snapshot, p.sources.subscriptions).collect())
    assert got == [d(x) for x in ["2025-03-31", "2025-04-30", "2025-05-31", "2025-06-30"]]
    assert p.arr_snapshot.where("snapshot_date = date'2025-01-31'").first()["ending_arr"] == m(2400)


def test_repeated_account_rows_count_per_copy(spark):
    from arrcraft.operators import metrics

    accounts = [("A1", "n", "SMB", "Europe"), ("A1", "n", "SMB", "Europe"), ("A1", "n", "Enterprise", "Europe")]
    p = pipe(spark, [sub("S1")], [line("L1")], accounts=accounts)
    got = {r["segment"]: r["ending_arr"] for r in metrics.arr_by_segment(p.arr_snapshot, p.sources.accounts)
           .where("snapshot_date = date'2025-01-31'").collect()}
    assert got == {"SMB": m(2400), "Enterprise": m(1200)}


def _snapshot(spark, rows):
    return spark.createDataFrame(
        [(d(x), a, "S", "F", m(v)) for x, a, v in rows],
        "snapshot_date date, account_id string, subscription_id string, product_family string, ending_arr decimal(18,2)")


def test_top_accounts_keep_ties_at_the_boundary(spark):
    from arrcraft.operators import metrics

    snap = _snapshot(spark, [("2025-06-30", "A", 300), ("2025-06-30", "B", 200), ("2025-06-30", "C", 200),
                             ("2025-06-30", "D", 100), ("2025-05-31", "E", 999)])
    got = sorted((r["account_id"], r["arr_rank"]) for r in metrics.top_accounts_by_latest_arr(snap, n=2).collect())
    assert got == [("A", 1), ("B", 2), ("C", 2)]


def test_latest_balance_check_with_one_date_passes(spark):
    [r] = checks.latest_balance_check(_snapshot(spark, [("2025-06-30", "A", 300)])).collect()
    assert r["snapshot_dates"] == 1 and r["passed"] and r["latest_ending_arr"] == r["all_dates_sum"]


def test_snapshot_rows_need_a_line_of_their_key_on_their_date(spark):
    lines = spark.createDataFrame(
        [(a, "S1", f, eligible, start and d(start), end and d(end)) for a, f, eligible, start, end in [
            ("A", "F", True, "2025-01-10", "2025-02-27"), ("A", "F", True, "2025-01-31", "2025-01-31"),
            ("A", "F", True, "2025-04-30", "2025-05-31"), ("A", "F", True, "2025-04-30", "2025-05-31"),
            ("A", "F", True, "2025-04-02", "2025-04-30"), ("A", "F", False, "2025-01-01", "2025-06-30"),
            ("A", "F", None, "2025-01-01", "2025-06-30"), ("A", "F", True, None, "2025-06-30"),
            ("A", "F", True, "2025-01-01", None), ("A", "F", True, "2025-06-30", "2025-01-01"),
            (None, "F", True, "2025-01-01", "2025-06-30"), ("A", None, True, "2025-01-01", "2025-06-30"),
            ("B", "F", True, "2024-01-01", "2026-12-31")]],
        "account_id string, subscription_id string, product_family string, is_arr_eligible boolean, "
        "line_start_date date, line_end_date date")
    rows = [(d(date), a, "S1", f, m(1)) for date, a, f in [
        *[(f"2025-{day}", "A", "F") for day in ("01-31", "02-28", "03-31", "04-30", "05-31", "06-30", "06-30")],
        ("2025-01-31", None, "F"), ("2025-01-31", "A", None),
        ("2024-12-31", "B", "F"), ("2025-01-31", "B", "F"), ("2025-03-15", "B", "F"), ("2025-07-31", "B", "F")]]
    snapshot = spark.createDataFrame(rows, ARR_SNAPSHOT)
    found = checks.snapshot_rows_without_active_line(snapshot, lines, GOLDEN_CFG)
    assert found.columns == snapshot.columns
    # Row by place: the repeated row is returned twice; dates outside the calendar or within a month never match.
    assert sorted(map(str, found.collect())) == sorted(
        str(r) for i, r in enumerate(snapshot.collect()) if i in (1, 2, 5, 6, 7, 8, 9, 11, 12))
