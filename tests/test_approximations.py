"""The sketch-based queries against exact brute-force answers."""

import math

import pytest
from pyspark.sql import functions as F

from arrcraft.operators import metrics
from arrcraft.plans.pipeline import ARR_SOURCES, Pipeline


@pytest.fixture(scope="module")
def snapshot(spark, data_root):
    return Pipeline.read(spark, f"{data_root.rstrip('/')}/sf0.01", names=ARR_SOURCES).arr_snapshot.cache()


def test_distinct_accounts_within_five_percent(snapshot):
    exact = {r["snapshot_date"]: r["n"] for r in snapshot.where(F.col("account_id").isNotNull())
             .groupBy("snapshot_date").agg(F.count_distinct("account_id").alias("n")).collect()}
    est = {r["snapshot_date"]: r["accounts_estimate"] for r in metrics.approx_active_accounts_by_month(snapshot).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - n) <= 0.05 * n for d, n in exact.items())


def test_quantiles_within_one_percent_of_rank(snapshot):
    by_acc = metrics.arr_by_account(snapshot).where(F.col("ending_arr").isNotNull()).toPandas()
    got = {r["snapshot_date"]: r for r in metrics.approx_account_arr_quantiles(snapshot).collect()}
    for d, grp in by_acc.groupby("snapshot_date"):
        values = sorted(grp["ending_arr"])
        n = len(values)
        slack = max(1, math.floor(0.01 * n))
        for q, col in [(0.5, "p50_arr"), (0.9, "p90_arr"), (0.99, "p99_arr")]:
            rank = math.ceil(q * n)
            allowed = set(values[max(0, rank - 1 - slack):min(n, rank + slack)])
            assert got[d][col] in allowed, (d, col)
