"""Semantic validation: can the published facts answer metric questions
safely? Four checks, each one aggregate over the facts; only four booleans
reach the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrcraft.config import DEFAULT_CONFIG, ArrConfig
from arrcraft.operators import checks, metrics, movements
from arrcraft.plans.pipeline import ARR_ACCOUNT_SOURCES, Pipeline
from arrcraft.session import cut_lineage
from arrcraft.sources.sinks import publish_table
from arrcraft.sources.tables import read_table


class ValidationFailed(AssertionError):
    """Raised when a semantic check fails."""


def semantic_checks(snapshot: DataFrame, moves: DataFrame, accounts: DataFrame) -> DataFrame:
    """(check_name, passed) for the four checks, as a lazy DataFrame."""
    arr_ok = checks.join_keeps_arr(snapshot, accounts).agg(
        (F.count(F.lit(1)) == 0).alias("passed")).select(F.lit("arr_join_preserved").alias("check_name"), "passed")
    mov_ok = checks.join_keeps_movement(moves, accounts).agg(
        (F.count(F.lit(1)) == 0).alias("passed")).select(F.lit("movement_join_preserved").alias("check_name"), "passed")
    slices = metrics.arr_by_segment_region(snapshot, accounts).limit(1).agg(
        (F.count(F.lit(1)) > 0).alias("passed")).select(F.lit("segment_region_nonempty").alias("check_name"), "passed")
    latest = checks.latest_balance_check(snapshot).select(F.lit("latest_not_summed").alias("check_name"), "passed")
    return arr_ok.unionByName(mov_ok).unionByName(slices).unionByName(latest)


def semantic_contract_results(spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """The four check results, without failing."""
    p = Pipeline.read(spark, source_dir, cfg, names=ARR_ACCOUNT_SOURCES)
    cfg.validate_for_movements()
    # All four checks work on balances per account, so the lines are read once.
    balances = cut_lineage(metrics.arr_by_account(p.arr_rows))
    return semantic_checks(balances, movements.arr_movements(balances, p.sources.accounts, cfg), p.sources.accounts)


def semantic_contract_validation(spark: SparkSession, source_dir: str, output_path: str,
                                 cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write the four results to ``output_path``, then raise if any failed."""
    publish_table(semantic_contract_results(spark, source_dir, cfg), output_path)
    written = read_table(spark, output_path)
    failed = [r["check_name"] for r in written.where(~F.col("passed")).collect()]
    if failed:
        raise ValidationFailed(f"semantic checks failed: {failed}")
    return written
