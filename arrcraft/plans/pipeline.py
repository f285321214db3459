"""The pipeline as one object: sources in, every model as a lazy DataFrame out.

Each property builds its model from the ones it depends on, once per
pipeline object, so a job that needs the snapshot and the movements plans
the snapshot a single time (Spark then reuses the shared exchange).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from arrcraft.config import DEFAULT_CONFIG, ArrConfig
from arrcraft.operators import arr, movements
from arrcraft.sources.raw import Sources


class Pipeline:
    def __init__(self, sources: Sources, cfg: ArrConfig = DEFAULT_CONFIG):
        self.sources = sources
        self.cfg = cfg

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str, cfg: ArrConfig = DEFAULT_CONFIG,
             names=None, fmt: str = "parquet") -> "Pipeline":
        return cls(Sources.read(spark, source_dir, fmt=fmt, names=names), cfg)

    @property
    def spark(self) -> SparkSession:
        return self.sources.accounts.sparkSession

    @cached_property
    def arr_lines(self) -> DataFrame:
        s = self.sources
        return arr.arr_lines(s.subscription_lines, s.subscriptions, s.products, self.cfg)

    @cached_property
    def spread_lines(self) -> DataFrame:
        """The ARR lines for jobs that keep a row per subscription and month-end."""
        return arr.spread_lines(self.arr_lines, self.sources.subscription_lines.count())

    @cached_property
    def arr_snapshot(self) -> DataFrame:
        return arr.arr_snapshot(self.spread_lines, self.cfg)

    @cached_property
    def arr_rows(self) -> DataFrame:
        """The snapshot before its grain aggregation: one row per active line
        and month-end after the policy, with the line's value as
        ``ending_arr``. Any sum of the snapshot over a coarser key (date,
        account, family...) equals the same sum over these rows, NULLs
        included, and the same (date, key) pairs are present. Metric queries
        sum these directly, so each task pre-aggregates to the answer's own
        grain before anything is shuffled."""
        rows = arr.active_month_rows(
            self.arr_lines, self.cfg, ["account_id", "subscription_id", "product_family", "line_arr"]
        )
        return rows.where(~rows["policy_excluded"]).select(
            *arr.SNAPSHOT_GRAIN, rows["line_arr"].alias("ending_arr")
        )

    @cached_property
    def balances(self) -> DataFrame:
        """Non-zero balances of known accounts, summed from the active line
        months directly (equal to summing the snapshot per account)."""
        kept = self.arr_rows.withColumnRenamed("ending_arr", "line_arr")
        return movements.balances_from_active_rows(kept, self.sources.accounts)

    @cached_property
    def arr_movements(self) -> DataFrame:
        self.cfg.validate_for_movements()
        return movements.movements_from_balances(self.balances, self.cfg)


# Sources each family of jobs reads.
ARR_SOURCES = ("subscription_lines", "subscriptions", "products")
ARR_ACCOUNT_SOURCES = ARR_SOURCES + ("accounts",)
