"""Properties on random balance histories and line intervals: the sparse
movement plan equals the dense account x month grid, and the month
generation equals a brute-force interval check."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arrcraft.operators import arr, history, movements
from arrcraft.plans import build, jobs, model_tests
from arrcraft.plans.pipeline import Pipeline
from arrcraft.schemas import SOURCES, SUBSCRIPTION_LINE_CHANGES
from arrcraft.sources.raw import Sources
from arrcraft.sources.tables import read_table
from arrcraft.streaming import snapshot
from tests.conftest import GOLDEN_CFG, m

MONTHS = GOLDEN_CFG.month_ends()


def dense_movements(history):
    out = set()
    for acc, bal in history.items():
        h = 0
        prev = 0
        for i, d in enumerate(MONTHS):
            e = bal[i]
            b = prev
            t = None
            if b == 0 and e > 0 and h > 0:
                t = "reactivation"
            elif b == 0 and e > 0:
                t = "new"
            elif b > 0 and e == 0:
                t = "churn"
            elif e > b:
                t = "expansion"
            elif e < b:
                t = "contraction"
            if t:
                out.add((d, acc, m(b), m(e), t))
            h = max(h, e) if i else e
            prev = e
    return out


histories = st.dictionaries(
    st.sampled_from([f"A{i}" for i in range(12)]),
    st.lists(st.sampled_from([0, 0, 0, -1, 1, 2]), min_size=len(MONTHS), max_size=len(MONTHS)),
    min_size=1, max_size=12,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(histories)
def test_sparse_movements_equal_dense_grid(spark, history):
    rows = [(a, d, m(v)) for a, bal in history.items() for d, v in zip(MONTHS, bal) if v != 0]
    df = spark.createDataFrame(rows, "account_id string, snapshot_date date, balance decimal(18,2)")
    got = {(r["snapshot_date"], r["account_id"], r["beginning_arr"], r["ending_arr"], r["movement_type"])
           for r in movements.movements_from_balances(df, GOLDEN_CFG).collect()}
    assert got == dense_movements(history)


day = st.integers(min_value=0, max_value=240).map(lambda n: dt.date(2024, 11, 1) + dt.timedelta(days=n))
intervals = st.lists(st.tuples(day, day, day, day), min_size=1, max_size=25)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(intervals)
def test_month_generation_equals_interval_check(spark, ivs):
    rows = [(str(i), "A", "S", "F", "active", a, b, c, e, True, m(1)) for i, (a, b, c, e) in enumerate(ivs)]
    df = spark.createDataFrame(rows, "subscription_line_id string, account_id string, subscription_id string, "
                               "product_family string, subscription_status string, subscription_start_date date, "
                               "subscription_end_date date, line_start_date date, line_end_date date, "
                               "is_arr_eligible boolean, line_arr decimal(18,2)")
    got = {(r["subscription_line_id"], r["snapshot_date"])
           for r in arr.active_line_months(df, GOLDEN_CFG).collect()}
    want = {(str(i), d) for i, (a, b, c, e) in enumerate(ivs) for d in MONTHS if a <= d <= b and c <= d <= e}
    assert got == want


def sixty_lines(spark) -> Sources:
    """Lines of 60 subscriptions that run for six months."""
    def table(name, n, **values):
        return spark.range(n).select(*[
            F.expr(values.get(f.name, "NULL")).cast(f.dataType).alias(f.name) for f in SOURCES[name].fields])

    term = {"start_date": "date'2025-01-01'", "end_date": "date'2025-06-30'", "line_start_date": "date'2025-01-01'",
            "line_end_date": "date'2025-06-30'", "subscription_id": "string(id)", "product_id": "'p'",
            "subscription_line_id": "string(id)", "account_id": "string(id)"}
    return Sources({
        "subscription_lines": table("subscription_lines", 60, net_amount_per_period="10", billing_interval_months="1", **term),
        "subscriptions": table("subscriptions", 60, currency="'EUR'", subscription_status="'active'", status="'active'", **term),
        "products": table("products", 1, is_arr_eligible="true", **term),
        **{name: table(name, 0) for name in SOURCES if name not in ("subscription_lines", "subscriptions", "products")},
    })


def rows_per_task(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id().alias("task")).count().collect()]


def test_many_lines_are_expanded_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(arr, "LINES_PER_TASK", 5)
    per_task = rows_per_task(Pipeline(sixty_lines(spark), GOLDEN_CFG).arr_snapshot)
    assert sum(per_task) == 60 * 6 and len(per_task) > 8


def test_many_lines_are_expanded_by_many_tasks_for_snapshot_versions(spark, monkeypatch):
    monkeypatch.setattr(arr, "LINES_PER_TASK", 5)
    s = sixty_lines(spark)
    changes = spark.createDataFrame([], SUBSCRIPTION_LINE_CHANGES)
    per_task = rows_per_task(history.arr_snapshot_versions(
        s.subscription_lines, changes, s.subscriptions, s.products, GOLDEN_CFG))
    assert sum(per_task) == 60 * 6 and len(per_task) > 8


def test_arr_up_for_renewal_expands_lines_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(arr, "LINES_PER_TASK", 5)
    monkeypatch.setattr(Pipeline, "read", lambda *_, **__: Pipeline(sixty_lines(spark), GOLDEN_CFG))
    found = jobs.arr_up_for_renewal(spark, "", GOLDEN_CFG)
    assert "subscription_id#" in (plan := found._jdf.queryExecution().toString()) and ", 13), REPARTITION_BY_NUM" in plan
    assert [(r["subscriptions"], r["ending_arr"]) for r in found.collect()] == [(60, 60 * 120)]


def test_many_lines_of_a_stream_are_added_by_many_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(arr, "LINES_PER_WRITER", 5)
    s, path = sixty_lines(spark), f"{tmp_path}/snapshot"
    snapshot.add_batch(s.subscription_lines, 0, "lines", s.subscriptions, s.products, path, GOLDEN_CFG)
    assert read_table(spark, path).count() == 60 * 6
    assert len(list(tmp_path.glob("snapshot/sums/*/snapshot_date=2025-01-31/*.parquet"))) > 8


def test_months_of_lines_are_not_stored_to_find_their_orders(spark, monkeypatch, tmp_path):
    stored = []
    monkeypatch.setattr(jobs, "cut_lineage", lambda df: stored.append(df.count()) or df)
    monkeypatch.setattr(Pipeline, "read", lambda *_, **__: Pipeline(sixty_lines(spark), GOLDEN_CFG))
    found = jobs.arr_backed_by_orders(spark, "", str(tmp_path), GOLDEN_CFG).collect()
    assert {(r["evidence"], r["lines"], r["ending_arr"]) for r in found} == {("no_order", 60, 60 * 120)} and len(found) == 6
    unbacked = read_table(spark, f"{tmp_path}/unbacked_lines")
    assert unbacked.count() == 60 and {str(r[0]) for r in unbacked.select("snapshot_date").collect()} == {"2025-06-30"}
    assert stored == [60]


def test_reconcile_accounts_expands_lines_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(arr, "LINES_PER_TASK", 5)
    monkeypatch.setattr(Pipeline, "read", lambda *_, **__: Pipeline(sixty_lines(spark), GOLDEN_CFG))
    expected = spark.createDataFrame([], "snapshot_date date, account_id string, expected_ending_arr decimal(18,2)")
    found = jobs.reconcile_accounts(spark, "", expected, GOLDEN_CFG)
    assert ", 13), REPARTITION_BY_NUM" in found._jdf.queryExecution().toString()
    # Sixty accounts over six month-ends.
    assert [r["actual_ending_arr"] for r in found.collect()] == [120] * 360


def test_build_checks_of_the_snapshot_share_its_shuffle(spark):
    s, empty = sixty_lines(spark), spark.createDataFrame([], "snapshot_date date, date_day date")
    p = Pipeline(s.replace(products=s.products.withColumn("product_family", F.lit("family"))), GOLDEN_CFG)
    tests = build.data_tests(p.sources, p.arr_lines, arr.arr_snapshot(p.arr_lines, GOLDEN_CFG), p.arr_movements,
                             p.sources.accounts, GOLDEN_CFG, empty, empty)
    for name, dealt in (("snapshot_grain", 1), ("snapshot_only_contains_active_lines", 2)):
        plan = tests[name]._jdf.queryExecution().executedPlan().toString()
        assert plan.count("REPARTITION_BY_NUM") == dealt and tests[name].count() == 0


def test_uncovered_snapshot_rows_are_found_without_sending_months(spark, monkeypatch):
    monkeypatch.setattr(arr, "LINES_PER_TASK", 5)
    s = sixty_lines(spark)
    s = s.replace(products=s.products.withColumn("product_family", F.lit("family")))
    monkeypatch.setattr(Pipeline, "read", lambda *_, **__: Pipeline(s, GOLDEN_CFG))
    found = jobs.snapshot_rows_without_active_line(spark, "", GOLDEN_CFG)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 25), REPARTITION_BY_NUM") == 2 and "ENSURE_REQUIREMENTS" not in plan
    assert found.count() == 0


def test_model_tests_build_the_snapshot_without_sending_months(spark, monkeypatch):
    monkeypatch.setattr(arr, "LINES_PER_TASK", 5)
    built, cut = [], model_tests.cut_lineage
    monkeypatch.setattr(model_tests, "cut_lineage", lambda df: built.append(df) or cut(df))
    found = model_tests.declared_model_tests(Pipeline(sixty_lines(spark), GOLDEN_CFG))
    lines, snapshot, _ = built
    plan = snapshot._jdf.queryExecution().executedPlan().toString()
    assert ", 25), REPARTITION_BY_NUM" in plan and "ENSURE_REQUIREMENTS" not in plan
    assert "product_name" not in lines.columns
    failures = {(r["model_name"], r["column_name"], r["test_type"]): r["failures"] for r in found.collect()}
    assert len(failures) == 35 and failures["arr_snapshot", "product_family", "not_null"] == 60 * 6
