"""The scheduled build: load, stage, publish every model, run every test.

Downstream models read the published tables back instead of re-planning
from the sources: the snapshot is computed once, and the movements, quality
reports and tests start from its files, so a lost executor late in the build
never recomputes the month explosion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrcraft.config import DEFAULT_CONFIG, ArrConfig
from arrcraft.operators import arr, checks, dimensions, movements, quality
from arrcraft.plans import incremental
from arrcraft.schemas import ARR_MOVEMENTS, SOURCES
from arrcraft.session import scratch_path
from arrcraft.sources.raw import Sources, read_source, source_path
from arrcraft.sources.sinks import publish_table, publish_view, publish_with_contract
from arrcraft.sources.tables import read_table

# Columns of each model that must be filled.
MODEL_NOT_NULL = {
    "subscriptions": "start_date end_date",
    "subscription_lines": "line_start_date line_end_date net_amount_per_period",
    "arr_lines": "subscription_line_id subscription_id account_id product_id is_arr_eligible line_arr",
    "arr_snapshot": "snapshot_date account_id subscription_id product_family ending_arr",
    "arr_movements": "snapshot_date account_id beginning_arr ending_arr movement_amount",
    "account_dimension": "account_id account_name segment region",
    "daily_calendar": "date_day",
    "month_end_calendar": "snapshot_date",
}

RESULT_SCHEMA = "step string, model string, row_count bigint, status string"


def load_raw_sources(spark: SparkSession, source_dir: str, target_dir: str | None = None,
                     fmt: str = "parquet", line_breaks: bool = True) -> DataFrame:
    """Read the eight sources under their declared schemas and write them as
    raw tables, each replaced whole. Every source is checked before the first
    write, so a mismatch anywhere writes nothing. Returns (table_name,
    row_count) counted from the written tables."""
    target = target_dir or scratch_path(spark, "raw")
    frames = {name: read_source(spark, source_path(source_dir, name, fmt), name, fmt, line_breaks) for name in SOURCES}
    for name, df in frames.items():
        publish_table(df, f"{target.rstrip('/')}/{name}")
    counts = [
        read_table(spark, f"{target.rstrip('/')}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in SOURCES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def _paths(target: str) -> dict[str, str]:
    t = target.rstrip("/")
    names = ["raw", "staging", "arr_lines", "account_dimension", "arr_snapshot", "arr_movements",
             "dq_completeness", "dq_validity", "dq_duplicates", "dq_referential_integrity", "dq_coverage",
             "dq_summary", "calendar"]
    return {n: f"{t}/{n}" for n in names}


def full_build(spark: SparkSession, source_dir: str, target_dir: str | None = None,
               cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run the whole build and return one row per step: models published
    with their row counts, and data tests with the number of failing rows
    (status 'pass' or 'fail'; a failing test does not stop the build, as the
    reports are informational)."""
    cfg.validate_for_movements()
    target = target_dir or scratch_path(spark, "build")
    p = _paths(target)
    results: list[tuple[str, str, int, str]] = []

    def published(model: str, path: str) -> DataFrame:
        df = read_table(spark, path)
        results.append(("model", model, df.count(), "published"))
        return df

    # Load: raw tables written once; staging reads them back with declared types.
    raw_counts = load_raw_sources(spark, source_dir, p["raw"])
    for row in raw_counts.collect():
        results.append(("load", row["table_name"], row["row_count"], "loaded"))
    staged = Sources({
        name: publish_view(dimensions.stage_source(read_table(spark, f"{p['raw']}/{name}"), name), f"stg_{name}")
        for name in SOURCES
    })

    days = dimensions.daily_calendar(spark, cfg)
    publish_table(dimensions.month_end_calendar(days), p["calendar"])
    month_ends = published("month_end_calendar", p["calendar"])

    publish_table(dimensions.account_dimension(staged.accounts), p["account_dimension"])
    accounts = published("account_dimension", p["account_dimension"])

    publish_table(arr.arr_lines(staged.subscription_lines, staged.subscriptions, staged.products, cfg),
                  p["arr_lines"])
    lines_arr = published("arr_lines", p["arr_lines"])

    incremental.publish_snapshot(lines_arr, p["arr_snapshot"], cfg)
    snapshot = published("arr_snapshot", p["arr_snapshot"])

    moves = movements.arr_movements(snapshot, accounts, cfg)
    publish_with_contract(moves, ARR_MOVEMENTS, p["arr_movements"], "arr_movements", ["snapshot_date"])
    moves = published("arr_movements", p["arr_movements"])

    completeness, validity = quality.completeness_and_validity(staged.subscriptions, staged.subscription_lines, cfg)
    reports = {
        "dq_completeness": completeness,
        "dq_validity": validity,
        "dq_duplicates": quality.dq_duplicates(staged),
        "dq_referential_integrity": quality.dq_referential_integrity(staged),
        "dq_coverage": quality.dq_coverage(staged.subscriptions, staged.subscription_lines, snapshot, cfg),
    }
    for name, df in reports.items():
        publish_table(df, p[name])
    read = {name: read_table(spark, p[name]) for name in reports}
    summary = quality.dq_summary(read["dq_completeness"], read["dq_validity"], read["dq_duplicates"],
                                 read["dq_referential_integrity"], read["dq_coverage"])
    publish_table(summary, p["dq_summary"])
    for name in [*reports, "dq_summary"]:
        published(name, p[name])

    # All tests as one union of counts: one action, and Spark schedules the
    # independent test scans side by side. One row per test reaches the driver.
    tests = data_tests(staged, lines_arr, snapshot, moves, accounts, cfg, days, month_ends)
    counts = None
    for name, violations in tests.items():
        c = violations.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("test"), "n")
        counts = c if counts is None else counts.unionByName(c)
    found = {r["test"]: r["n"] for r in counts.collect()}
    for name in tests:
        results.append(("test", name, found[name], "pass" if found[name] == 0 else "fail"))
    return spark.createDataFrame(results, RESULT_SCHEMA)


def refresh_snapshot(spark: SparkSession, source_dir: str, target_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bring the snapshot of a full build under ``target_dir`` up to date with
    the sources. Returns the month-ends that were restated."""
    s = Sources.read(spark, source_dir)
    lines_arr = arr.arr_lines(s.subscription_lines, s.subscriptions, s.products, cfg)
    return incremental.refresh_snapshot(spark, lines_arr, _paths(target_dir)["arr_snapshot"], cfg)


def data_tests(s: Sources, lines_arr: DataFrame, snapshot: DataFrame, moves: DataFrame,
               accounts: DataFrame, cfg: ArrConfig, days: DataFrame, month_ends: DataFrame) -> dict[str, DataFrame]:
    """Every declared data test, by name, as a DataFrame of offending rows."""
    frames = s.as_dict()
    tests: dict[str, DataFrame] = {}
    for t, c in checks.DECLARED_NOT_NULL:
        tests[f"not_null_{t}_{c}"] = checks.check_not_null(frames[t], c)
    for t, c in checks.DECLARED_UNIQUE:
        tests[f"unique_{t}_{c}"] = checks.check_unique(frames[t], c)
    for t, c, values in checks.DECLARED_ACCEPTED_VALUES:
        tests[f"accepted_values_{t}_{c}"] = checks.check_accepted_values(frames[t], c, values)
    for ct, cc, pt, pc in checks.DECLARED_RELATIONSHIPS:
        tests[f"relationships_{ct}_{cc}"] = checks.check_relationship(frames[ct], cc, frames[pt], pc)
    models = {"subscriptions": s.subscriptions, "subscription_lines": s.subscription_lines, "arr_lines": lines_arr,
              "arr_snapshot": snapshot, "arr_movements": moves, "account_dimension": accounts, "daily_calendar": days,
              "month_end_calendar": month_ends}
    for model, columns in MODEL_NOT_NULL.items():
        for c in columns.split():
            tests[f"not_null_{model}_{c}"] = checks.check_not_null(models[model], c)
    for model, c in [("account_dimension", "account_id"), ("daily_calendar", "date_day"), ("month_end_calendar", "snapshot_date")]:
        tests[f"unique_{model}_{c}"] = checks.check_unique(models[model], c)
    tests["relationships_arr_snapshot_snapshot_date"] = checks.check_relationship(
        snapshot, "snapshot_date", month_ends, "snapshot_date")
    tests["relationships_arr_snapshot_account_id"] = checks.check_relationship(snapshot, "account_id", accounts, "account_id")
    tests["unique_arr_lines_subscription_line_id"] = checks.check_unique(lines_arr, "subscription_line_id")
    tests["accepted_values_arr_movements_movement_type"] = checks.check_accepted_values(
        moves, "movement_type", movements.MOVEMENT_TYPES)
    tests["relationships_arr_movements_account_id"] = checks.check_relationship(
        moves, "account_id", accounts, "account_id")
    # Both checks go by subscription, so they share one shuffle of the snapshot, and lines travel instead of their months.
    # A task holds the months twice, from the snapshot and from the lines, hence half as many lines.
    count = 2 * lines_arr.count()
    dealt = arr.spread_lines(snapshot, count)
    tests["snapshot_grain"] = checks.snapshot_grain_violations(dealt)
    tests["ending_arr_non_negative"] = checks.negative_arr_rows(snapshot)
    tests["ineligible_lines_excluded"] = checks.ineligible_lines_with_arr(lines_arr)
    tests["line_dates_within_subscription"] = checks.line_dates_outside_subscription(lines_arr)
    tests["pricing_math"] = checks.pricing_math_violations(s.subscription_lines, cfg)
    tests["snapshot_only_contains_active_lines"] = checks.snapshot_rows_without_active_line(
        dealt, arr.spread_lines(lines_arr, count), cfg)
    tests["snapshot_only_contains_active_subscriptions"] = checks.snapshot_rows_outside_subscription_term(
        snapshot, s.subscriptions)
    return tests

