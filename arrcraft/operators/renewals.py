"""Renewals, won deals and bookings: what becomes of subscription terms and
opportunities, and how late orders book their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrcraft.config import DEFAULT_CONFIG, ArrConfig
from arrcraft.functions.columns import date_lit, money
from arrcraft.operators.arr import active_month_rows


def _quarter_start(day: str):
    return F.trunc(day, "quarter").alias("quarter_start")


def renewal_rate_by_quarter(subscriptions: DataFrame, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of the terms ending in each quarter that another term renews from
    the next day on. Terms that end on the last day of the calendar or later
    are left out, as their renewals cannot be known yet."""
    terms = subscriptions.groupBy("subscription_id").agg(F.max("end_date").alias("end_date")).where(
        F.col("end_date") < date_lit(cfg.reporting_end))
    renewed = subscriptions.where(F.col("subscription_id") != F.col("renewed_from_subscription_id")).select(
        F.col("renewed_from_subscription_id").alias("subscription_id"), F.date_sub("start_date", 1).alias("end_date"),
    ).distinct().withColumn("renewed", F.lit(1))
    return terms.join(renewed, ["subscription_id", "end_date"], "left").groupBy(_quarter_start("end_date")).agg(
        F.count(F.lit(1)).alias("ending_terms"), F.count("renewed").alias("renewed_terms"),
    ).withColumn("renewal_rate", F.col("renewed_terms") / F.col("ending_terms"))


def arr_up_for_renewal(lines_arr: DataFrame, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ending ARR at the latest month-end by the quarter in which the
    subscription term ends."""
    rows = active_month_rows(lines_arr, cfg, ["subscription_id", "subscription_end_date", "line_arr"])
    quarters = rows.where(~F.col("policy_excluded")).groupBy("snapshot_date", _quarter_start("subscription_end_date")).agg(
        F.countDistinct("subscription_id").alias("subscriptions"), money(F.sum("line_arr")).alias("ending_arr"))
    # A month-end has a few dozen quarters at most, so they fit one row.
    months = quarters.groupBy("snapshot_date").agg(
        F.collect_list(F.struct("quarter_start", "subscriptions", "ending_arr")).alias("quarters"))
    return months.agg(F.max_by("quarters", "snapshot_date").alias("quarters")).select(F.inline("quarters"))


def opportunity_to_arr_conversion(opportunities: DataFrame, lines_arr: DataFrame,
                                  cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of won opportunities whose contract has ARR at one of the first
    three month-ends from the close date on, per close quarter. Opportunities
    whose three month-ends the calendar does not cover are left out."""
    won = opportunities.where(F.col("stage_name") == "Closed Won").groupBy("opportunity_id").agg(
        F.max("close_date").alias("close_date"), F.max("contract_id").alias("contract_id"))
    month_ends = [F.last_day(F.add_months(F.trunc("close_date", "month"), n)) for n in range(3)]
    covered = won.where((month_ends[0] >= date_lit(cfg.first_month_end)) & (month_ends[2] <= date_lit(cfg.last_month_end)))
    paying = active_month_rows(lines_arr, cfg, ["contract_id", "line_arr"]).where(~F.col("policy_excluded")).groupBy(
        "contract_id", "snapshot_date").agg(F.sum("line_arr").alias("balance")).where(F.col("balance") > 0)
    checked = covered.withColumn("snapshot_date", F.explode(F.array(*month_ends))).join(
        paying, ["contract_id", "snapshot_date"], "left")
    each = checked.groupBy("opportunity_id", F.trunc("close_date", "quarter").alias("close_quarter")).agg(
        F.max(F.col("balance").isNotNull().cast("int")).alias("converted"))
    return each.groupBy("close_quarter").agg(
        F.count(F.lit(1)).alias("won_opportunities"), F.sum("converted").alias("converted_opportunities"),
    ).withColumn("conversion_rate", F.col("converted_opportunities") / F.col("won_opportunities"))


def order_booking_lag(order_lines: DataFrame, order_headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Days from a line's start to the day its order took effect, as an exact
    distribution per order type. Bookings are counted per lag first, so the
    percentiles come from as many rows as there are different lags."""
    booked = order_lines.select("order_id", "subscription_line_id").distinct()
    orders = order_headers.where(F.col("effective_date").isNotNull()).select(
        "order_id", "order_type", "effective_date").distinct()
    starts = lines.where(F.col("line_start_date").isNotNull()).select("subscription_line_id", "line_start_date").distinct()
    lag = F.datediff("effective_date", "line_start_date").alias("lag")
    counts = booked.join(orders, "order_id").join(starts, "subscription_line_id").groupBy("order_type", lag).agg(
        F.count(F.lit(1)).alias("n"))
    by_type = Window.partitionBy("order_type")
    ranked = counts.withColumn("up_to", F.sum("n").over(by_type.orderBy("lag"))).withColumn("all", F.sum("n").over(by_type))
    percentile = lambda p: F.min(F.when(F.col("up_to") * 100 >= F.col("all") * p, F.col("lag")))
    return ranked.groupBy("order_type").agg(
        F.sum("n").alias("bookings"), F.coalesce(F.sum(F.when(F.col("lag") > 0, F.col("n"))), F.lit(0)).alias("late_bookings"),
        F.min("lag").alias("min_lag_days"), percentile(10).alias("p10_lag_days"), percentile(50).alias("median_lag_days"),
        percentile(90).alias("p90_lag_days"), percentile(99).alias("p99_lag_days"), F.max("lag").alias("max_lag_days"))
