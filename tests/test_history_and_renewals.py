"""Histories, line changes, renewals and bookings. Expected values are worked
out by hand (rows made up for the tests) or follow from a slower, plain way of
computing the same thing over whole tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arrcraft.config import last_day
from arrcraft.operators import history, metrics, renewals
from arrcraft.plans import jobs, model_tests
from arrcraft.plans.pipeline import Pipeline
from arrcraft.schemas import ACCOUNT_VERSIONS, SUBSCRIPTION_LINE_CHANGES
from arrcraft.sources.raw import Sources
from arrcraft.sources.tables import read_table
from tests.conftest import d, m, make_sources

FOLDERS = ["sf0.001", "odd"]


def rows(df):
    return {tuple(r) for r in df.collect()}


def line(i, net=10, start="2025-01-01", end="2025-12-31", sub="S1", product="P1"):
    return (i, sub, product, None, "new", d(start), d(end), 1, m(1), m(net), None, m(net))


def test_account_history_merges_equal_versions_and_keeps_the_last_of_a_day(spark):
    versions = spark.createDataFrame([
        ("V1", "A", 1, "SMB", None, d("2020-01-01")),
        ("V1", "A", 1, "SMB", None, d("2020-01-01")),
        ("V2", "A", 2, "SMB", None, d("2021-01-01")),
        ("V3", "A", 3, "Enterprise", None, d("2022-01-01")),
        ("V4", "A", 4, "Mid-Market", "APAC", d("2022-01-01")),
        ("V5", "A", 5, "SMB", None, None),
        ("V6", "B", None, None, None, d("2020-05-05")),
    ], ACCOUNT_VERSIONS)
    assert rows(history.account_history(versions)) == {
        ("A", "SMB", None, d("2020-01-01"), d("2021-12-31"), False),
        ("A", "Mid-Market", "APAC", d("2022-01-01"), None, True),
        ("B", None, None, d("2020-05-05"), None, True),
    }


def test_line_changes_ignore_arrival_order_and_repeats(spark):
    s = make_sources(spark, subscription_lines=[line("L1"), line("L1"), line("L2"), line("L2"), line("L3")])
    deleted = ("L3",) + (None,) * 11
    changes = spark.createDataFrame([
        ("C1", d("2027-01-11"), 2, "update", *line("L1", 20)),
        ("C2", d("2027-01-04"), 3, "update", *line("L1", 30)),
        ("C3", d("2027-01-04"), 3, "delete", *deleted),
        ("C4", d("2027-01-18"), 2, "update", *line("L3", 99)),
        ("C5", d("2027-01-04"), 1, "insert", *line("L4", 40)),
        ("C5", d("2027-01-04"), 1, "insert", *line("L4", 40)),
        ("C6", d("2027-01-04"), 2, "delete", "L9", *(None,) * 11),
    ], SUBSCRIPTION_LINE_CHANGES)
    merged = history.apply_line_changes(s.subscription_lines, changes).collect()
    assert sorted((r["subscription_line_id"], r["net_amount_per_period"]) for r in merged) == [
        ("L1", m(30)), ("L2", m(10)), ("L2", m(10)), ("L4", m(40))]


@pytest.mark.parametrize("folder", FOLDERS)
def test_restatements_equal_totals_rebuilt_after_each_load(spark, data_root, folder):
    s = Sources.read(spark, f"{data_root}/{folder}")
    lines, changes = s.subscription_lines, s.subscription_line_changes

    def totals(merged):
        snapshot = Pipeline(s.replace(subscription_lines=merged)).arr_rows
        return {r[0]: r[1] or m(0) for r in metrics.arr_over_time(snapshot).collect()}

    loads = sorted(r[0] for r in changes.select("load_date").distinct().collect() if r[0])
    loads = [loads[0], loads[1], loads[-1]]
    changes = changes.where(F.col("load_date").isin(loads))
    before, expected = totals(lines), set()
    for load in loads:
        after = totals(history.apply_line_changes(lines, changes.where(F.col("load_date") <= F.lit(load))))
        for day in before.keys() | after.keys():
            b, a = before.get(day, m(0)), after.get(day, m(0))
            if a != b:
                expected.add((load, day, b, a, a - b))
        before = after
    assert expected
    assert rows(history.arr_restatements(lines, changes, s.subscriptions, s.products)) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_published_snapshot_can_be_restored(spark, data_root, folder, tmp_path):
    s = Sources.read(spark, f"{data_root}/{folder}")
    versions = jobs.arr_snapshot_versions(spark, f"{data_root}/{folder}", str(tmp_path)).cache()
    changes = s.subscription_line_changes
    loads = sorted(r[0] for r in changes.select("load_date").distinct().collect() if r[0])
    for load in [None, loads[0], loads[4], loads[-1]]:
        lines = s.subscription_lines
        if load:
            lines = history.apply_line_changes(lines, changes.where(F.col("load_date") <= F.lit(load)))
        published = Pipeline(s.replace(subscription_lines=lines)).arr_snapshot
        restored = history.snapshot_after_load(versions, load)
        assert restored.exceptAll(published).isEmpty() and published.exceptAll(restored).isEmpty()
    # No version is cut in two: a row that goes on is another one than before.
    keys = ["snapshot_date", "account_id", "subscription_id", "product_family"]
    after = versions.select(*keys, F.col("published_on").alias("replaced_on"), F.col("ending_arr").alias("next_arr"))
    same = [versions[k].eqNullSafe(after[k]) for k in [*keys, "replaced_on"]] + [versions["ending_arr"].eqNullSafe(after["next_arr"])]
    assert versions.where("replaced_on IS NOT NULL").join(after, same, "left_semi").isEmpty()


@pytest.mark.parametrize("folder", FOLDERS)
def test_slices_add_up_to_the_monthly_totals(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    totals = rows(jobs.arr_over_time(spark, path))
    for job in (jobs.arr_by_contract_status, jobs.arr_by_historical_segment):
        assert rows(job(spark, path).groupBy("snapshot_date").agg(F.sum("ending_arr").cast("decimal(18,2)"))) == totals
    [latest] = jobs.arr_latest_total(spark, path).collect()
    assert jobs.arr_up_for_renewal(spark, path).agg(F.sum("ending_arr")).first()[0] == latest["ending_arr"]
    today = {r[0]: r[1] for r in jobs.arr_through_today(spark, path).collect()}
    assert all(today[day] == (value or 0) for day, value in totals if day in today)


def test_an_end_before_the_reporting_start_is_refused(spark, data_root):
    with pytest.raises(ValueError):
        jobs.arr_through_today(spark, f"{data_root}/sf0.001", end_date=dt.date(2020, 12, 31))


@pytest.mark.parametrize("folder", FOLDERS)
def test_drivers_and_segment_bridges_explain_the_movements(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    moves = jobs.arr_movements(spark, path)
    drivers = jobs.movement_drivers(spark, path).groupBy("snapshot_date", "account_id").agg(
        F.sum("change_amount").cast("decimal(18,2)"))
    assert rows(drivers) == rows(moves.select("snapshot_date", "account_id", "movement_amount"))
    bridge = jobs.movement_waterfall_by_segment(spark, path).collect()
    opening = {(r["segment"], r["snapshot_date"]): r["beginning_arr"] for r in bridge}
    for r in bridge:
        assert sum(r[2:8]) == r["ending_arr"]
        following = last_day(r["snapshot_date"] + dt.timedelta(days=1))
        assert opening.get((r["segment"], following), r["ending_arr"]) == r["ending_arr"]
    net = {(r[0], r[1]): r[2] for r in jobs.net_movement_by_segment(spark, path).collect()}
    for r in bridge:
        assert net.get((r["snapshot_date"], r["segment"]), 0) == r["ending_arr"] - r["beginning_arr"]


def test_renewal_rate_counts_gapless_renewals_once(spark):
    def term(i, start, end, renews=None):
        return (i, "A", "K", i, renews, "active", d(start), end and d(end), "EUR")
    s = make_sources(spark, subscriptions=[
        term("S1", "2024-01-01", "2024-12-31"), term("S1", "2024-01-01", "2024-12-31"),
        term("S2", "2025-01-01", "2025-12-31", "S1"), term("S3", "2025-01-01", "2026-12-31", "S1"),
        term("S4", "2024-01-01", "2024-11-30"), term("S5", "2024-12-02", None, "S4"),
    ])
    assert rows(renewals.renewal_rate_by_quarter(s.subscriptions)) == {
        (d("2024-10-01"), 2, 1, 0.5), (d("2025-10-01"), 1, 0, 0.0)}


def test_won_opportunities_convert_within_three_month_ends(spark):
    s = make_sources(
        spark, products=[("P1", "Plan", "Platform", "recurring", True)],
        subscriptions=[("S1", "A", "K1", "S1", None, "active", d("2025-03-31"), d("2025-12-31"), "EUR")],
        subscription_lines=[line("L1", start="2025-03-31")],
        opportunities=[
            ("O1", "A", "new_business", "Closed Won", d("2025-01-31"), "K1"),
            ("O1", "A", "new_business", "Closed Won", d("2025-01-31"), "K1"),
            ("O2", "A", "new_business", "Closed Won", d("2025-01-01"), None),
            ("O3", "A", "new_business", "Closed Won", d("2024-12-31"), "K1"),
            ("O4", "A", "new_business", "Closed Lost", d("2025-01-31"), "K1"),
            ("O5", "A", "new_business", "Closed Won", d("2026-11-01"), "K1"),
        ])
    assert rows(renewals.opportunity_to_arr_conversion(s.opportunities, Pipeline(s).arr_lines)) == {
        (d("2025-01-01"), 2, 1, 0.5), (d("2024-10-01"), 1, 0, 0.0)}


def test_booking_lag_percentiles_are_occurring_lags(spark):
    lags = [-5, 0, 0, 0, 0, 0, 0, 0, 3, 20]
    day = d("2025-06-01")
    s = make_sources(
        spark, subscription_lines=[line(f"L{i}", start="2025-06-01") for i in range(10)] * 2,
        order_headers=[(f"O{i}", "A", "K", None, "S1", "new", "draft", day + dt.timedelta(days=n)) for i, n in enumerate(lags)],
        order_lines=[(f"X{i}", f"O{i}", "P1", f"L{i}", "add") for i in range(10)] * 3)
    assert rows(renewals.order_booking_lag(s.order_lines, s.order_headers, s.subscription_lines)) == {
        ("new", 10, 2, -5, -5, 0, 3, 20, 20)}


def test_quarantined_and_clean_lines_are_all_lines(spark, data_root, tmp_path):
    jobs.quarantine_lines(spark, f"{data_root}/odd", str(tmp_path))
    lines = Sources.read(spark, f"{data_root}/odd").subscription_lines
    parts = [read_table(spark, f"{tmp_path}/{t}").select(lines.columns) for t in ("clean_lines", "quarantined_lines")]
    both = parts[0].unionByName(parts[1])
    assert both.exceptAll(lines).isEmpty() and lines.exceptAll(both).isEmpty()


def test_model_tests_find_planted_faults(spark):
    s = make_sources(
        spark, products=[("P1", "Plan", None, "recurring", True)], accounts=[("B", "b", "SMB", "APAC")] * 2,
        subscriptions=[("S1", "A", "K1", "S1", None, "active", d("2025-01-01"), d("2025-02-28"), "EUR")],
        subscription_lines=[line("L1"), line("L1")])
    found = {(r[0], r[1], r[2]): r[3] for r in model_tests.declared_model_tests(Pipeline(s)).collect()}
    assert len(found) == 35
    assert {k: n for k, n in found.items() if n} == {
        ("arr_lines", "subscription_line_id", "unique"): 1, ("arr_snapshot", "product_family", "not_null"): 2,
        ("arr_snapshot", "account_id", "relationships"): 2, ("account_dimension", "account_id", "unique"): 1}


def test_csv_text_comes_back_as_written(spark, tmp_path):
    s = make_sources(spark, accounts=[("A", ' a "b", c\nd ', "", None), ("B", "Zoë", "x ", "-")])
    for name, df in s.as_dict().items():
        df.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False).csv(f"{tmp_path}/in/{name}.csv")
    counts = rows(jobs.load_csv_sources(spark, f"{tmp_path}/in", f"{tmp_path}/out"))
    assert ("accounts", 2, 2) in counts and ("products", 0, 0) in counts
    assert rows(read_table(spark, f"{tmp_path}/out/accounts")) == {
        ("A", ' a "b", c\nd ', None, None), ("B", "Zoë", "x ", "-")}
