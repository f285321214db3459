"""The scheduled build, schema contracts, and the shape of the key plans."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from arrcraft.operators import churn
from arrcraft.plans import build, jobs
from arrcraft.plans.pipeline import ARR_ACCOUNT_SOURCES, Pipeline
from arrcraft.schemas import ARR_SNAPSHOT
from arrcraft.sources.raw import SchemaMismatch, Sources
from arrcraft.sources.sinks import publish_with_contract
from arrcraft.sources.tables import read_table
from tests.conftest import GOLDEN_CFG, d, m, make_sources


def test_full_build_publishes_and_tests(spark, data_root, tmp_path):
    sf = f"{data_root.rstrip('/')}/sf0.001"
    res = {(r["step"], r["model"]): r for r in build.full_build(spark, sf, str(tmp_path / "b")).collect()}
    assert res[("model", "arr_snapshot")]["row_count"] == jobs.arr_snapshot(spark, sf).count()
    assert res[("test", "snapshot_grain")]["status"] == "pass"
    published = read_table(spark, str(tmp_path / "b" / "arr_snapshot"))
    assert published.schema == ARR_SNAPSHOT
    assert "PartitionFilters: [isnotnull(snapshot_date" in _plan(published.where("snapshot_date = date'2024-01-31'"))
    assert jobs.refresh_snapshot(spark, sf, str(tmp_path / "b")).isEmpty()
    again = {(r["step"], r["model"]): r["row_count"] for r in build.full_build(spark, sf, str(tmp_path / "b")).collect()}
    assert again == {k: v["row_count"] for k, v in res.items()}


def test_contract_breach_writes_nothing(spark, data_root, tmp_path):
    snap = jobs.arr_snapshot(spark, f"{data_root.rstrip('/')}/sf0.001").withColumn("ending_arr", F.col("ending_arr").cast("double"))
    with pytest.raises(SchemaMismatch):
        publish_with_contract(snap, ARR_SNAPSHOT, str(tmp_path / "s"), "arr_snapshot", ["snapshot_date"])
    assert not (tmp_path / "s").exists()
    bad = jobs.schema_contract_check  # the report form of the same check
    assert bad(spark, f"{data_root.rstrip('/')}/sf0.001").isEmpty()


def test_load_refuses_mismatched_source(spark, data_root, tmp_path):
    import shutil
    src = tmp_path / "src"
    src.mkdir()
    sf = f"{data_root.rstrip('/')}/sf0.001"
    for name in ["accounts", "products", "contracts", "opportunities", "subscriptions", "subscription_lines",
                 "order_headers"]:
        shutil.copy(f"{sf}/{name}.parquet", src / f"{name}.parquet")
    spark.read.parquet(f"{sf}/order_lines.parquet").withColumnRenamed("order_action", "action") \
        .write.parquet(str(src / "order_lines.parquet"))
    with pytest.raises(SchemaMismatch):
        build.load_raw_sources(spark, str(src), str(tmp_path / "raw"))
    assert not (tmp_path / "raw").exists()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_plans_stay_in_the_jvm(spark, data_root):
    sf = f"{data_root.rstrip('/')}/sf0.01"
    for df in [jobs.arr_snapshot(spark, sf), jobs.arr_movements(spark, sf), jobs.arr_by_segment(spark, sf)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_scan_prunes_columns(spark, data_root):
    sf = f"{data_root.rstrip('/')}/sf0.01"
    plan = _plan(jobs.arr_over_time(spark, sf))
    assert "ReadSchema: struct<subscription_line_id" not in plan
    assert "PushedFilters" in plan


def test_churn_model_beats_chance(spark, data_root):
    sf = f"{data_root.rstrip('/')}/sf0.01"
    p = Pipeline.read(spark, sf, names=ARR_ACCOUNT_SOURCES)
    feats = churn.churn_features(p.balances, p.arr_movements, p.arr_lines, p.cfg).cache()
    assert churn.held_out_auc(feats) > 0.7
    scores = churn.churn_risk_scores(feats).collect()
    assert scores and all(0.0 <= r["churn_probability"] <= 1.0 for r in scores)


def test_planted_bad_rows_fail_the_declared_tests(spark):
    """One row of NULLs in every model, and keys that have no parent."""
    s = make_sources(spark)
    empty = Pipeline(s, GOLDEN_CFG)

    def one(df):
        return spark.createDataFrame([(None,) * len(df.columns)], StructType([StructField(x.name, x.dataType) for x in df.schema]))

    blank = {name: one(df) for name, df in s.as_dict().items()}
    days = spark.createDataFrame([(None,)], "date_day date")
    month_ends = spark.createDataFrame([(None,)], "snapshot_date date")
    snapshot = one(empty.arr_snapshot).union(spark.createDataFrame([(d("2025-01-31"), "A", "S", "F", m(1))], ARR_SNAPSHOT))
    tests = build.data_tests(Sources(blank), one(empty.arr_lines), snapshot, one(empty.arr_movements), one(s.accounts), GOLDEN_CFG,
                             days, month_ends)
    wanted = [f"not_null_{model}_{c}" for model, columns in build.MODEL_NOT_NULL.items() for c in columns.split()]
    wanted += ["relationships_arr_snapshot_snapshot_date", "relationships_arr_snapshot_account_id"]
    assert {name: tests[name].count() for name in wanted} == dict.fromkeys(wanted, 1)
