"""Ending ARR of the months ahead, from running terms and past renewals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrcraft.config import DEFAULT_CONFIG, ArrConfig, last_day
from arrcraft.functions.columns import date_lit, money
from arrcraft.operators.arr import active_month_rows
from arrcraft.operators.metrics import join_accounts

# Terms that ended in this many months before the forecast tell how many renew.
OBSERVED_MONTHS = 24


def month_ends_after(day: dt.date, months: int) -> list[dt.date]:
    """The next month-ends after a month-end."""
    found = [day]
    for _ in range(months):
        found.append(last_day(found[-1] + dt.timedelta(days=1)))
    return found[1:]


def _renewed_terms(subscriptions: DataFrame) -> DataFrame:
    """Terms that another one continues from the next day on."""
    return subscriptions.where("subscription_id <> renewed_from_subscription_id").select(
        F.col("renewed_from_subscription_id").alias("subscription_id"), F.date_sub("start_date", 1).alias("end_date"),
    ).distinct().withColumn("renewed", F.lit(1))


def renewal_rates(subscriptions: DataFrame, accounts: DataFrame, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of recently ended terms that were renewed, per customer segment."""
    until = date_lit(cfg.last_month_end)
    ended = subscriptions.where((F.col("end_date") < until) & (F.col("end_date") >= F.add_months(until, -OBSERVED_MONTHS)))
    terms = ended.select("subscription_id", "end_date", "account_id").distinct().join(
        _renewed_terms(subscriptions), ["subscription_id", "end_date"], "left")
    counts = terms.groupBy("account_id").agg(F.count("*").alias("terms"), F.count("renewed").alias("renewed"))
    return join_accounts(counts, accounts, ["segment"]).groupBy("segment").agg(
        (F.sum(F.col("renewed") * F.col("copies")) / F.sum(F.col("terms") * F.col("copies"))).alias("renewal_rate"))


def arr_forecast(lines_arr: DataFrame, subscriptions: DataFrame, accounts: DataFrame, cfg: ArrConfig = DEFAULT_CONFIG,
                 months: int = 12) -> DataFrame:
    """Expected Ending ARR per customer segment for the ``months`` month-ends
    after the calendar, without new customers.

    ``committed_arr`` is what signed terms hold on the day, future ones included.
    A term that ends before without a signed renewal counts with its last ARR
    times the segment's ``renewal_rate``; the renewal is taken to last as long as
    the term did, and to be renewed at the same rate. A segment without recently
    ended terms has no rate, and only its committed ARR counts."""
    ahead = month_ends_after(cfg.last_month_end, months)
    first_day = cfg.last_month_end + dt.timedelta(days=1)
    future = cfg.with_(history_start=first_day, reporting_start=first_day, reporting_end=ahead[-1])
    committed = active_month_rows(lines_arr, future, ["account_id", "line_arr"]).where(~F.col("policy_excluded")).groupBy(
        "snapshot_date", "account_id").agg(F.sum("line_arr").alias("committed"))

    # Lines that run to the end of a term which nothing signed continues.
    start, end = F.col("subscription_start_date"), F.col("subscription_end_date")
    last_lines = lines_arr.where(
        F.col("is_arr_eligible") & (F.col("subscription_status") != "paused") & (start <= end)
        & (end >= date_lit(cfg.last_month_end)) & (end < date_lit(ahead[-1]))
        & (F.col("line_start_date") <= end) & (F.col("line_end_date") >= end))
    renewed = _renewed_terms(subscriptions).withColumnRenamed("end_date", "subscription_end_date")
    open_terms = last_lines.join(renewed, ["subscription_id", "subscription_end_date"], "left_anti")
    restart = F.date_add("subscription_end_date", 1)
    length = F.greatest(F.round(F.months_between(restart, "subscription_start_date")).cast("int"), F.lit(1))
    due = open_terms.groupBy("account_id", restart.alias("restart"), length.alias("length")).agg(F.sum("line_arr").alias("arr")).select(
        "*", F.explode(F.array(*[date_lit(d) for d in ahead])).alias("snapshot_date")).where("snapshot_date >= restart")
    renewals = 1 + F.floor(F.floor(F.months_between("snapshot_date", "restart")) / F.col("length"))
    expected = due.groupBy("snapshot_date", "account_id", renewals.cast("int").alias("renewals")).agg(F.sum("arr").alias("due"))

    parts = committed.withColumns({"renewals": F.lit(0), "due": money(F.lit(0))}).unionByName(
        expected.withColumn("committed", money(F.lit(0))))
    by_segment = join_accounts(parts, accounts, ["segment"]).groupBy("snapshot_date", "segment", "renewals").agg(
        F.sum(F.col("committed") * F.col("copies")).alias("committed"), F.sum(F.col("due") * F.col("copies")).alias("due"))
    # A few rows per month-end and segment are left.
    rates = renewal_rates(subscriptions, accounts, cfg)
    rated = by_segment.join(rates.withColumnRenamed("segment", "_segment"), F.col("segment").eqNullSafe(F.col("_segment")), "left")
    chance = F.pow(F.coalesce("renewal_rate", F.lit(0.0)), F.col("renewals"))
    return rated.groupBy("snapshot_date", "segment", "renewal_rate").agg(
        money(F.coalesce(F.sum("committed"), F.lit(0))).alias("committed_arr"),
        money(F.coalesce(F.sum(F.when(F.col("renewals") > 0, F.col("due") * chance)), F.lit(0.0))).alias("expected_renewal_arr"),
    ).select("snapshot_date", "segment", "renewal_rate", "committed_arr", "expected_renewal_arr",
             money(F.col("committed_arr") + F.col("expected_renewal_arr")).alias("forecast_arr"))
