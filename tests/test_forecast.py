"""The forecast on terms made up for the test, worked out by hand, and against
what really happened on the test data."""

import pytest

from arrcraft.config import ArrConfig
from arrcraft.operators import forecast
from arrcraft.plans import jobs
from arrcraft.plans.pipeline import Pipeline
from tests.conftest import d, m, make_sources

PRODUCTS = [("P1", "Plan", "Platform", "recurring", True)]
CFG = ArrConfig(history_start=d("2024-01-01"), reporting_start=d("2025-01-01"), reporting_end=d("2025-06-30"))


def term(i, start, end, renews=None, account="A", status="active"):
    return (i, account, "K", i, renews, status, d(start), d(end), "EUR")


def line(i, sub, start, end, net=100):
    return (i, sub, "P1", None, "new", d(start), d(end), 1, m(1), m(net), m(0), m(net))


def test_terms_run_out_and_renew_at_the_past_rate(spark):
    s = make_sources(
        spark, products=PRODUCTS, accounts=[("A", "a", "SMB", "APAC"), ("B", "b", None, "APAC")],
        subscriptions=[
            # Of two terms that ended, one was renewed: a rate of one half.
            term("S1", "2024-01-01", "2024-06-30"), term("S2", "2024-07-01", "2025-01-31", "S1"),
            # Runs to September and then for three months at a time.
            term("S3", "2025-07-01", "2025-09-30"),
            # Its renewal is signed, so nothing is left to expect before December.
            term("S4", "2025-01-01", "2025-07-31"), term("S5", "2025-08-01", "2026-12-31", "S4"),
            term("S6", "2025-01-01", "2025-08-31", account="B"), term("S7", "2025-01-01", "2025-08-31", status="paused"),
        ],
        subscription_lines=[
            line("L1", "S3", "2025-07-01", "2025-09-30"), line("L2", "S4", "2025-01-01", "2025-07-31", 50),
            line("L3", "S5", "2025-08-01", "2026-12-31", 50), line("L4", "S6", "2025-01-01", "2025-08-31", 10),
            line("L5", "S7", "2025-01-01", "2025-08-31"), line("L6", "S3", "2025-07-01", "2025-08-15"),
        ])
    rows = forecast.arr_forecast(Pipeline(s, CFG).arr_lines, s.subscriptions, s.accounts, CFG, months=8).collect()
    smb = {str(r["snapshot_date"])[:7]: (r["committed_arr"], r["expected_renewal_arr"]) for r in rows if r["segment"]}
    assert smb == {
        "2025-07": (m(3000), m(0)), "2025-08": (m(1800), m(0)), "2025-09": (m(1800), m(0)), "2025-10": (m(600), m(600)),
        "2025-11": (m(600), m(600)), "2025-12": (m(600), m(600)), "2026-01": (m(600), m(300)), "2026-02": (m(600), m(300))}
    none = {str(r["snapshot_date"])[:7]: r["forecast_arr"] for r in rows if r["segment"] is None}
    assert none == {"2025-07": m(120), "2025-08": m(120), **{k: m(0) for k in sorted(smb)[2:]}}


def test_the_forecast_of_a_past_year_comes_near_what_followed(spark, data_root):
    """New customers are not forecast, so it stays below and above half of what came."""
    path = f"{data_root.rstrip('/')}/sf0.01"
    cfg = ArrConfig(reporting_end=d("2024-12-31"))
    ahead = {}
    for r in jobs.arr_forecast(spark, path, cfg).collect():
        ahead[r["snapshot_date"]] = ahead.get(r["snapshot_date"], 0) + r["forecast_arr"]
    came = {}
    for r in jobs.arr_by_segment(spark, path).collect():
        came[r["snapshot_date"]] = came.get(r["snapshot_date"], 0) + (r["ending_arr"] or 0)
    assert len(ahead) == 12
    assert all(0.5 < float(ahead[day] / came[day]) < 1.2 for day in ahead)


def test_no_terms_give_no_forecast(spark):
    s = make_sources(spark)
    assert forecast.arr_forecast(Pipeline(s, CFG).arr_lines, s.subscriptions, s.accounts, CFG).isEmpty()


@pytest.mark.parametrize("day, months, last", [("2025-01-31", 1, "2025-02-28"), ("2023-12-31", 12, "2024-12-31")])
def test_month_ends_after(day, months, last):
    assert forecast.month_ends_after(d(day), months)[-1] == d(last)
