"""The data tests declared on the built models, one result per test."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrcraft.operators import arr, checks, dimensions, movements
from arrcraft.plans.build import MODEL_NOT_NULL
from arrcraft.plans.incremental import LINE_COLUMNS
from arrcraft.plans.pipeline import Pipeline
from arrcraft.session import cut_lineage


def _result(model: str, column: str, test: str, failures: DataFrame) -> DataFrame:
    """One row from ``failures``, a table of one row and column."""
    return failures.toDF("failures").select(
        F.lit(model).alias("model_name"), F.lit(column).alias("column_name"), F.lit(test).alias("test_type"), "failures")


def _null_counts(model: str, df: DataFrame) -> DataFrame:
    """All not-NULL tests of one model in one pass over it."""
    counts = [F.struct(F.lit(c).alias("column_name"), F.lit("not_null").alias("test_type"),
                       F.count_if(F.col(c).isNull()).alias("failures")) for c in MODEL_NOT_NULL[model].split()]
    return df.agg(F.array(*counts).alias("tests")).select(F.lit(model).alias("model_name"), F.inline("tests"))


def declared_model_tests(p: Pipeline) -> DataFrame:
    """Number of failures of each declared test: rows for not_null and
    relationships, values for unique and accepted_values. The models are built
    once, in the checkpoint folder, and all tests read them there; of the ARR lines
    only the columns that are tested or make up the snapshot."""
    s, rows = p.sources, F.count(F.lit(1))
    needed = dict.fromkeys([*MODEL_NOT_NULL["arr_lines"].split(), *LINE_COLUMNS])
    lines_arr = cut_lineage(p.arr_lines.select(*needed))
    # A task sums up its months twice, before and after it has all rows of a key, hence half as many lines.
    dealt = arr.spread_lines(lines_arr, 2 * s.subscription_lines.count())
    snapshot = cut_lineage(arr.arr_snapshot(dealt, p.cfg))
    accounts = dimensions.account_dimension(s.accounts)
    # Each task hashes its few account ids; otherwise it would sort all its balances for the join as well.
    moves = cut_lineage(movements.arr_movements(snapshot, accounts.hint("shuffle_hash"), p.cfg))
    days = dimensions.daily_calendar(p.spark, p.cfg)
    models = {
        "arr_lines": lines_arr, "arr_snapshot": snapshot, "account_dimension": accounts,
        "arr_movements": moves, "daily_calendar": days, "month_end_calendar": dimensions.month_end_calendar(days),
        "subscriptions": s.subscriptions, "subscription_lines": s.subscription_lines,
    }
    tests = [_null_counts(name, models[name]) for name in MODEL_NOT_NULL]
    for model, column in [("arr_lines", "subscription_line_id"), ("account_dimension", "account_id"),
                          ("daily_calendar", "date_day"), ("month_end_calendar", "snapshot_date")]:
        tests.append(_result(model, column, "unique", checks.check_unique(models[model], column).agg(rows)))
    for model, column, parent in [("arr_snapshot", "snapshot_date", "month_end_calendar"),
                                  ("arr_snapshot", "account_id", "account_dimension"),
                                  ("arr_movements", "account_id", "account_dimension")]:
        orphans = checks.check_relationship(models[model], column, models[parent], column)
        tests.append(_result(model, column, "relationships", orphans.agg(F.coalesce(F.sum("n_records"), F.lit(0)))))
    unknown = checks.check_accepted_values(models["arr_movements"], "movement_type", movements.MOVEMENT_TYPES)
    tests.append(_result("arr_movements", "movement_type", "accepted_values", unknown.agg(rows)))
    return reduce(DataFrame.unionByName, tests).withColumn("passed", F.col("failures") == 0)
