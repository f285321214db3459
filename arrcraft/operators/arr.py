"""ARR lines and the certified month-end snapshot.

The snapshot asks, for every month-end, which eligible lines are active. A
join of lines to the calendar on a date range has no equality key, so Spark
can only run it as a nested loop (lines x months). Instead each line
generates exactly the month-ends it is active on (``explode`` of a month
sequence over its clipped interval), which costs only the active months and
keeps the whole step inside one map stage before the grain aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrcraft.config import DEFAULT_CONFIG, ArrConfig
from arrcraft.functions.columns import (
    annualize,
    cents,
    date_lit,
    money,
    money_from_cents,
    month_end_from_index,
    month_end_indexes_between,
)

ARR_LINE_COLUMNS = [
    "subscription_line_id", "subscription_id", "account_id", "contract_id", "product_id",
    "product_name", "product_family", "charge_type", "prior_subscription_line_id",
    "amendment_action", "line_start_date", "line_end_date", "billing_interval_months",
    "quantity", "list_unit_price", "discount_percent", "net_amount_per_period",
    "subscription_status", "subscription_start_date", "subscription_end_date", "currency",
    "is_arr_eligible", "line_arr",
]

SNAPSHOT_GRAIN = ["snapshot_date", "account_id", "subscription_id", "product_family"]

LINES_PER_TASK = 100_000
# A task that writes a file for each month-end takes more lines, which keeps the files fewer.
LINES_PER_WRITER = 250_000


def arr_lines(lines: DataFrame, subscriptions: DataFrame, products: DataFrame,
              cfg: ArrConfig = DEFAULT_CONFIG, keep: list[str] = ()) -> DataFrame:
    """Every line with its subscription and product, its eligibility and its
    annual value.

    Inner joins on exact ids: a line without a parent is dropped and a parent
    id present k times yields k rows. Spark picks the join strategy from the
    sizes: a catalog under the broadcast threshold is shipped to every task;
    larger sides are shuffled, and adaptive execution splits the partition
    of a product or subscription that carries a large share of all lines. Eligibility is three-valued (product
    flag AND currency equals the configured one); ``line_arr`` is the
    annualized net amount, rounded per line, for eligible lines, NULL when it
    cannot be computed, and 0.00 otherwise. ``keep`` names further columns of
    the lines to carry along.
    """
    subs = subscriptions.select(
        "subscription_id", "account_id", "contract_id", "subscription_status",
        F.col("start_date").alias("subscription_start_date"),
        F.col("end_date").alias("subscription_end_date"),
        "currency",
    )
    prods = products.select(
        "product_id", "product_name", "product_family", "charge_type",
        F.col("is_arr_eligible").alias("product_is_arr_eligible"),
    )
    joined = lines.join(prods, "product_id").join(subs, "subscription_id")
    eligible = F.col("product_is_arr_eligible") & (F.col("currency") == F.lit(cfg.currency))
    return joined.select(
        *[c for c in ARR_LINE_COLUMNS if c not in ("is_arr_eligible", "line_arr")],
        eligible.alias("is_arr_eligible"),
        F.when(eligible, annualize(F.col("net_amount_per_period"), F.col("billing_interval_months")))
        .otherwise(money(F.lit(0)))
        .alias("line_arr"),
        *keep,
    )


def excluded_lines(lines_arr: DataFrame) -> DataFrame:
    """Audit list of lines kept out of ARR because they are not eligible.
    Lines with unknown (NULL) eligibility are in neither this list nor ARR."""
    return (
        lines_arr.where(F.col("is_arr_eligible") == F.lit(False))
        .select("subscription_line_id", "product_family", "charge_type", "is_arr_eligible", "line_arr")
        .orderBy("subscription_line_id")
    )


def active_month_rows(lines_arr: DataFrame, cfg: ArrConfig, carry: list[str]) -> DataFrame:
    """One row per eligible line and month-end it is active on, with the
    flag ``policy_excluded`` for rows the paused-subscription policy drops.

    Active means both the subscription and the line cover the month-end, both
    ends included; a NULL among the four dates means never active.
    """
    cal_lo, cal_hi = date_lit(cfg.history_start), date_lit(cfg.reporting_end)
    s_lo, s_hi = F.col("subscription_start_date"), F.col("subscription_end_date")
    l_lo, l_hi = F.col("line_start_date"), F.col("line_end_date")
    lo = F.greatest(s_lo, l_lo, cal_lo)
    hi = F.least(s_hi, l_hi, cal_hi)
    eligible = lines_arr.where(
        F.col("is_arr_eligible")
        & s_lo.isNotNull() & s_hi.isNotNull() & l_lo.isNotNull() & l_hi.isNotNull()
    )
    needed = sorted(set(carry) | {"subscription_status"})
    months = eligible.where(lo <= hi).select(
        *needed, F.explode(month_end_indexes_between(lo, hi)).alias("_month")
    ).select(*needed, month_end_from_index(F.col("_month")).alias("snapshot_date"))
    status = F.col("subscription_status")
    excluded = (F.col("snapshot_date") >= date_lit(cfg.policy_date)) & (
        status.isNull() | (status == F.lit("paused"))
    )
    return months.withColumn("policy_excluded", excluded)


def active_line_months(lines_arr: DataFrame, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Drill-down of the snapshot: each eligible line at each month-end it
    counts towards, after the paused-subscription policy."""
    cols = ["subscription_line_id", "subscription_id", "account_id", "product_family", "line_arr"]
    rows = active_month_rows(lines_arr, cfg, cols)
    return rows.where(~F.col("policy_excluded")).select("snapshot_date", *cols)


def spread_lines(lines_arr: DataFrame, count: int, by: str | list[str] = "subscription_id",
                 write: bool = False) -> DataFrame:
    """The lines dealt out by subscription, about ``LINES_PER_TASK`` of ``count``
    to a task. Spark sizes tasks by the bytes they read, but a line turns into a
    row for each month: the more lines there are, the more rows a task would hold.
    Whatever is then grouped or joined by subscription, or by the columns ``by``,
    stays in its task; a join does so only if it goes by all of them and no others. With ``write``, the tasks are fewer and hold about
    ``LINES_PER_WRITER`` lines."""
    by = [by] if isinstance(by, str) else by
    if write:
        return lines_arr.repartition(1 + count // LINES_PER_WRITER, *by)
    tasks = max(1 + count // LINES_PER_TASK, lines_arr.sparkSession.sparkContext.defaultParallelism)
    return lines_arr.repartition(tasks, *by)


def arr_snapshot(lines_arr: DataFrame, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """The certified fact: Ending ARR per month-end, account, subscription and
    product family. Sparse (no zero rows); each line is rounded before the
    sum. The grain includes the subscription, so no single account, however
    large, lands in one task. Sums run over whole cents (fixed-width longs,
    the fast aggregation path) and are turned back into money once."""
    rows = active_month_rows(lines_arr, cfg, ["account_id", "subscription_id", "product_family", "line_arr"])
    return (
        rows.where(~F.col("policy_excluded"))
        .groupBy(*SNAPSHOT_GRAIN)
        .agg(money_from_cents(F.sum(cents(F.col("line_arr")))).alias("ending_arr"))
    )


def signed_sums(lines_arr: DataFrame, cfg: ArrConfig = DEFAULT_CONFIG, per: list[str] = ()) -> DataFrame:
    """What lines with signed ``copies`` add to each snapshot key: rows, rows
    with a value, and whole cents. A snapshot row exists while its rows sum to
    more than 0, and is NULL while none of them has a value. ``per`` names
    further columns to group by."""
    rows = active_month_rows(lines_arr, cfg, [*SNAPSHOT_GRAIN[1:], "line_arr", "copies", *per])
    has_value = F.col("line_arr").isNotNull()
    return rows.where(~F.col("policy_excluded")).groupBy(*SNAPSHOT_GRAIN, *per).agg(
        F.sum("copies").alias("line_rows"),
        F.sum(F.when(has_value, F.col("copies")).otherwise(0)).alias("valued_rows"),
        F.coalesce(F.sum(cents(F.col("line_arr")) * F.col("copies")), F.lit(0)).alias("arr_cents"),
    ).where("line_rows <> 0 OR valued_rows <> 0 OR arr_cents <> 0")


def policy_totals(lines_arr: DataFrame, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly totals under both definitions in one pass over the active rows:
    ``ending_arr_before_policy`` counts every active row and
    ``ending_arr_after_policy`` only those the policy keeps (NULL when none)."""
    rows = active_month_rows(lines_arr, cfg, ["line_arr"])
    kept = ~F.col("policy_excluded")
    return rows.groupBy("snapshot_date").agg(
        money(F.sum("line_arr")).alias("ending_arr_before_policy"),
        money(F.sum(F.when(kept, F.col("line_arr")))).alias("ending_arr_after_policy"),
    )


def arr_before_policy(lines_arr: DataFrame, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly Ending ARR under the old definition: status is ignored."""
    rows = active_month_rows(lines_arr, cfg, ["line_arr"])
    return rows.groupBy("snapshot_date").agg(money(F.sum("line_arr")).alias("ending_arr_before_policy"))


def policy_change_impact(lines_arr: DataFrame, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Before and after the paused-subscription policy, and before minus
    after (removed ARR is positive). Every active month has a before value;
    the after value is NULL in a month whose only active ARR is paused."""
    t = policy_totals(lines_arr, cfg)
    return t.select(
        "snapshot_date", "ending_arr_before_policy", "ending_arr_after_policy",
        money(F.col("ending_arr_before_policy") - F.col("ending_arr_after_policy")).alias("policy_impact_amount"),
    )


def policy_impact_by_account(lines_arr: DataFrame, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """ARR each account loses to the policy, per month-end from the policy date."""
    rows = active_month_rows(lines_arr, cfg, ["account_id", "line_arr"])
    return (
        rows.where(F.col("policy_excluded"))
        .groupBy("snapshot_date", "account_id")
        .agg(money(F.sum("line_arr")).alias("removed_arr"))
    )
