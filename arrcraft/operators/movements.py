"""Month-over-month ARR movements per account.

The textbook plan crosses every account with every month-end and looks one
month back. That grid grows as accounts x months, and most of its cells are
zero. Here only non-zero balances are kept; one window pass per account finds
the previous month's balance, whether any earlier balance was positive, and
where a run of balances stops. A run that stops emits one extra zero-balance
row for the month after it, which is exactly where a churn (or a move from a
negative balance back to zero) lands. Months where the balance is zero on
both sides move nothing and produce nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrcraft.config import DEFAULT_CONFIG, ArrConfig
from arrcraft.functions.columns import cents, date_lit, money, money_from_cents, month_index

MOVEMENT_TYPES = ["new", "expansion", "contraction", "churn", "reactivation"]


def account_balances(snapshot: DataFrame, accounts: DataFrame) -> DataFrame:
    """Non-zero account balances B(a, d) per month-end, for accounts listed in
    ``accounts`` only. A missing or NULL balance is 0 and is not stored.

    The snapshot is first summed per (account, month-end), so even an account
    holding a third of all subscriptions reaches the window with at most one
    row per month.
    """
    bal = (
        snapshot.groupBy("account_id", "snapshot_date")
        .agg(money(F.sum("ending_arr")).alias("balance"))
        .where(F.col("balance").isNotNull() & (F.col("balance") != 0))
    )
    return bal.join(accounts.select("account_id").distinct(), "account_id", "left_semi")


def balances_from_active_rows(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account balances straight from the active line-month rows (after the
    policy), skipping the snapshot grain: an account's balance is the sum of
    its lines' annual values, so one shuffle of per-task partial sums keyed
    by (account, month-end) replaces two."""
    bal = (
        rows.groupBy("account_id", "snapshot_date")
        .agg(money_from_cents(F.sum(cents(F.col("line_arr")))).alias("balance"))
        .where(F.col("balance").isNotNull() & (F.col("balance") != 0))
    )
    return bal.join(accounts.select("account_id").distinct(), "account_id", "left_semi")


def labelled_changes(balances: DataFrame, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """(account_id, snapshot_date, b, e, movement_type) for every month-end
    where an account's balance is non-zero or just stopped being so, over the
    whole calendar. ``b`` is the previous month-end's balance, ``e`` this
    one's; ``movement_type`` is NULL when they are equal. Summed per date,
    ``b`` and ``e`` give the total opening and closing balance, since every
    account with a non-zero balance on either side has exactly one row.
    """
    w = Window.partitionBy("account_id").orderBy("snapshot_date")
    mi = month_index(F.col("snapshot_date"))
    positive = F.when(F.col("balance") > 0, 1).otherwise(0)
    last_me = date_lit(cfg.last_month_end)
    staged = balances.select(
        "account_id", "snapshot_date", "balance",
        F.lag(mi).over(w).alias("prev_mi"),
        F.lag("balance").over(w).alias("prev_balance"),
        F.lead(mi).over(w).alias("next_mi"),
        F.coalesce(F.max(positive).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("positive_before"),
    )
    zero = money(F.lit(0))
    here = F.struct(
        F.col("snapshot_date").alias("snapshot_date"),
        F.when(F.col("prev_mi") == mi - 1, F.col("prev_balance")).otherwise(zero).alias("b"),
        F.col("balance").alias("e"),
        F.col("positive_before").alias("h"),
    )
    next_me = F.last_day(F.add_months(F.trunc("snapshot_date", "month"), 1))
    stops = (F.col("next_mi").isNull() | (F.col("next_mi") > mi + 1)) & (F.col("snapshot_date") < last_me)
    after = F.struct(
        next_me.alias("snapshot_date"),
        F.col("balance").alias("b"),
        zero.alias("e"),
        F.greatest(F.col("positive_before"), positive).alias("h"),
    )
    rows = staged.select(
        "account_id",
        F.explode(F.when(stops, F.array(here, after)).otherwise(F.array(here))).alias("m"),
    ).select("account_id", "m.*")
    b, e, h = F.col("b"), F.col("e"), F.col("h")
    label = (
        F.when((b == 0) & (e > 0) & (h > 0), "reactivation")
        .when((b == 0) & (e > 0), "new")
        .when((b > 0) & (e == 0), "churn")
        .when(e > b, "expansion")
        .when(e < b, "contraction")
    )
    return rows.select("account_id", "snapshot_date", "b", "e", label.alias("movement_type"))


def movements_from_balances(balances: DataFrame, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Label the change of each account's balance from the previous month-end.

    First match wins: reactivation (from 0 to positive after an earlier
    positive balance), new (from 0 to positive), churn (from positive to 0),
    expansion (up), contraction (down); no change gives no row. Previous and
    earlier balances are taken over the whole calendar before the reporting
    start is applied, so an account that existed before it is not new.
    """
    b, e = F.col("b"), F.col("e")
    return (
        labelled_changes(balances, cfg)
        .where((F.col("snapshot_date") >= date_lit(cfg.first_reported_month_end)) & F.col("movement_type").isNotNull())
        .select(
            "snapshot_date", "account_id",
            money(b).alias("beginning_arr"),
            money(e).alias("ending_arr"),
            money(e - b).alias("movement_amount"),
            "movement_type",
        )
    )


def arr_movements(snapshot: DataFrame, accounts: DataFrame, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """The movement fact: one row per known account and month-end whose balance
    changed, from the reporting start on."""
    cfg.validate_for_movements()
    return movements_from_balances(account_balances(snapshot, accounts), cfg)
