"""What stands behind Ending ARR: how concentrated it is, what discounts cost,
how customer cohorts hold it, what is earned of it, which orders back it, and
where a replaced line still counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrcraft.config import DEFAULT_CONFIG, ArrConfig
from arrcraft.functions.columns import date_lit, money, money_from_cents, month_end_from_index, month_index
from arrcraft.operators.arr import active_month_rows, spread_lines
from arrcraft.operators.metrics import arr_by_account, at_latest_date
from arrcraft.session import cut_lineage

TOP_ACCOUNTS = (1, 10, 100)


def _active(lines_arr: DataFrame, cfg: ArrConfig, carry: list[str]) -> DataFrame:
    return active_month_rows(lines_arr, cfg, carry).where(~F.col("policy_excluded"))


def arr_concentration(snapshot: DataFrame, tops: tuple[int, ...] = TOP_ACCOUNTS) -> DataFrame:
    """Share of Ending ARR that the largest accounts of each month-end hold.
    ARR without an account counts towards the total alone. Every task keeps only
    its own largest balances of a date before they are compared."""
    balances = cut_lineage(arr_by_account(snapshot))
    place = F.row_number().over(Window.partitionBy("snapshot_date").orderBy(F.col("ending_arr").desc()))
    largest = balances.where("account_id IS NOT NULL AND ending_arr IS NOT NULL").withColumn("place", place).where(
        F.col("place") <= max(tops))
    held = largest.groupBy("snapshot_date").agg(
        *[F.sum(F.when(F.col("place") <= n, F.col("ending_arr"))).alias(f"top_{n}") for n in tops])
    totals = balances.groupBy("snapshot_date").agg(money(F.sum("ending_arr")).alias("ending_arr"))
    share = lambda n: F.try_divide(F.coalesce(f"top_{n}", F.lit(0)).cast("double"), F.col("ending_arr").cast("double"))
    return totals.join(held, "snapshot_date", "left").select(
        "snapshot_date", "ending_arr", *[share(n).alias(f"top_{n}_share") for n in tops])


def _list_value(quantity: Column, price: Column, months: Column) -> Column:
    """Yearly value at list price, in whole cents with halves away from zero.
    Integer arithmetic, so nothing is rounded twice."""
    whole = lambda amount: (amount * 100).cast("decimal(19,0)")
    product = (whole(quantity) * whole(price)).cast("decimal(36,0)") * 12
    divisor = F.nullif(months.cast("long") * 100, F.lit(0))
    size = F.abs(divisor).cast("decimal(15,0)")
    above = F.abs(product) + (size / 2).cast("decimal(15,0)")
    return F.sign(product).cast("long") * F.sign(divisor).cast("long") * F.floor((above - above % size) / size).cast("long")


def discount_leakage(lines: DataFrame, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """ARR given away by discounts per month-end and product family: the yearly
    value of the active lines at list price against what they are sold for.
    Lines without one of the two values are left out."""
    valued = lines.withColumn("list_cents", _list_value(
        F.col("quantity"), F.col("list_unit_price"), F.col("billing_interval_months")))
    rows = _active(valued.where("list_cents IS NOT NULL AND line_arr IS NOT NULL"), cfg,
                   ["product_family", "list_cents", "line_arr"])
    sums = rows.groupBy("snapshot_date", "product_family").agg(
        money_from_cents(F.sum("list_cents")).alias("list_arr"), money(F.sum("line_arr")).alias("net_arr"))
    given = F.col("list_arr") - F.col("net_arr")
    return sums.select("*", money(given).alias("discount_arr"), F.try_divide(
        given.cast("double"), F.col("list_arr").cast("double")).alias("discount_rate"))


def superseded_lines_in_arr(lines_arr: DataFrame, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """ARR counted twice: lines that still run at a month-end at which a line
    that names them as its predecessor runs too."""
    replacing = lines_arr.where("prior_subscription_line_id <> subscription_line_id")
    pairs = _active(replacing, cfg, ["prior_subscription_line_id", "subscription_line_id"]).select(
        "snapshot_date", "prior_subscription_line_id", "subscription_line_id").distinct()
    replaced = pairs.groupBy("snapshot_date", F.col("prior_subscription_line_id").alias("subscription_line_id")).agg(
        F.count("*").alias("replacing_lines"))
    # Only lines that another one names are expanded.
    named = lines_arr.join(
        replacing.select(F.col("prior_subscription_line_id").alias("subscription_line_id")), "subscription_line_id", "left_semi")
    own = _active(named, cfg, ["subscription_line_id", "line_arr"]).groupBy("snapshot_date", "subscription_line_id").agg(
        money(F.sum("line_arr")).alias("double_counted_arr"))
    return replaced.join(own, ["snapshot_date", "subscription_line_id"])


def cohort_arr_retention(balances: DataFrame, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """How much of their first ARR, and how many of them, the customers won in
    each month still have in every later month. ``balances`` are the non-zero
    balances of the accounts; one with no positive balance is in no cohort."""
    paying = F.col("balance") > 0
    first = F.min(F.when(paying, F.col("snapshot_date"))).over(Window.partitionBy("account_id"))
    held = balances.withColumn("cohort_month", first).where("snapshot_date >= cohort_month").groupBy(
        "cohort_month", "snapshot_date").agg(F.count_if(paying).alias("active_accounts"), F.sum("balance").alias("ending_arr"))
    # From here on there is one row per pair of month-ends at most.
    starts = held.where("snapshot_date = cohort_month").select(
        "cohort_month", F.col("active_accounts").alias("cohort_accounts"), F.col("ending_arr").alias("starting_arr"),
        F.explode(F.array(*[date_lit(d) for d in cfg.month_ends()])).alias("snapshot_date"))
    grid = starts.where("snapshot_date >= cohort_month").join(held, ["cohort_month", "snapshot_date"], "left")
    active, ending = F.coalesce("active_accounts", F.lit(0)), F.coalesce("ending_arr", F.lit(0))
    return grid.select(
        "cohort_month", "snapshot_date", "cohort_accounts", active.alias("active_accounts"),
        money(F.col("starting_arr")).alias("starting_arr"), money(ending).alias("ending_arr"),
        (ending.cast("double") / F.col("starting_arr").cast("double")).alias("arr_retention"),
        (active / F.col("cohort_accounts")).alias("account_retention"))


def arr_to_earned_revenue(lines_arr: DataFrame, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """From a twelfth of Ending ARR to the revenue earned day by day: without
    the days on which lines that run at the month-end did not run yet, and with
    what lines earned that ended before it. A line is expanded into the months
    in which it and its subscription run for at least a day."""
    starts, ends = ["subscription_start_date", "line_start_date"], ["subscription_end_date", "line_end_date"]
    known = lines_arr.where(" AND ".join(f"{c} IS NOT NULL" for c in ["line_arr", *starts, *ends])).where("is_arr_eligible")
    runs = known.select(
        "line_arr", "subscription_status", F.greatest(*starts, date_lit(cfg.history_start)).alias("first_day"),
        F.least(*ends, date_lit(cfg.last_month_end)).alias("last_day")).where("first_day <= last_day")
    spans = F.sequence(month_index(F.col("first_day")), month_index(F.col("last_day")))
    months = runs.select("*", F.explode(spans).alias("month")).withColumn("snapshot_date", month_end_from_index(F.col("month")))
    counted = months.where((F.col("snapshot_date") < date_lit(cfg.policy_date)) | (F.col("subscription_status") != "paused"))
    day = F.col("snapshot_date")
    days = F.datediff(F.least("last_day", day), F.greatest("first_day", F.trunc(day, "month"))) + 1
    valued = counted.select(
        "snapshot_date", (F.col("last_day") >= day).alias("runs_at_end"), money(F.col("line_arr") / 12).alias("monthly"),
        money(F.col("line_arr") * days / (F.dayofmonth(day) * 12)).alias("earned"))
    total = lambda value, when: money(F.coalesce(F.sum(F.when(when, value)), F.lit(0)))
    at_end, monthly, earned = F.col("runs_at_end"), F.col("monthly"), F.col("earned")
    return valued.groupBy("snapshot_date").agg(
        total(monthly, at_end).alias("monthly_arr"), total(monthly - earned, at_end).alias("not_earned"),
        total(earned, ~at_end).alias("ended_lines"), total(earned, F.lit(True)).alias("earned_revenue"))


# The best evidence that a line was sold, from none to the strongest.
_EVIDENCE = ["no_order", "other_order", "activated_order", "won_opportunity"]


def lines_with_evidence(lines_arr: DataFrame, order_lines: DataFrame, order_headers: DataFrame,
                        opportunities: DataFrame) -> DataFrame:
    """The lines that can have ARR, with the best evidence among the orders that
    booked each line."""
    won = opportunities.where("stage_name = 'Closed Won'").select("opportunity_id").distinct().withColumn("won", F.lit(True))
    activated = F.col("order_status") == "activated"
    orders = order_headers.join(won, "opportunity_id", "left").select(
        "order_id", F.when(activated & F.col("won"), 3).when(activated, 2).otherwise(1).alias("rank"))
    booked = order_lines.select("order_id", "subscription_line_id").distinct().join(orders, "order_id").groupBy(
        "subscription_line_id").agg(F.max("rank").alias("rank"))
    found = F.element_at(F.array(*[F.lit(e) for e in _EVIDENCE]), F.coalesce("rank", F.lit(0)) + 1)
    return lines_arr.where("is_arr_eligible").join(booked, "subscription_line_id", "left").select(
        "subscription_line_id", "account_id", "line_arr", "is_arr_eligible", "subscription_status", "subscription_start_date",
        "subscription_end_date", "line_start_date", "line_end_date", found.alias("evidence"))


def unbacked_lines(lines: DataFrame, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """ARR of the lines active at the latest month-end that no activated order
    backs. ``lines`` come with their evidence."""
    keys = ["subscription_line_id", "account_id", "evidence"]
    latest = at_latest_date(_active(lines, cfg, [*keys, "line_arr"]))
    return latest.where(F.col("evidence").isin("no_order", "other_order")).groupBy("snapshot_date", *keys).agg(
        money(F.sum("line_arr")).alias("ending_arr"))


def arr_backed_by_orders(lines: DataFrame, count: int, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ending ARR per month-end by the evidence behind it, from about ``count``
    lines with their evidence. All rows of a line meet in one task before they
    are expanded, so its months are never sent on."""
    spread = spread_lines(lines, count, by="subscription_line_id")
    # A repeated line, or one with a repeated subscription, counts once.
    per_line = _active(spread, cfg, ["subscription_line_id", "evidence", "line_arr"]).groupBy(
        "snapshot_date", "evidence", "subscription_line_id").agg(F.sum("line_arr").alias("arr"))
    return per_line.groupBy("snapshot_date", "evidence").agg(
        F.count("*").alias("lines"), money(F.sum("arr")).alias("ending_arr"))
