"""What was true when: the dated account attributes, and the subscription
lines and Ending ARR as each load of changes left them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrcraft.config import DEFAULT_CONFIG, ArrConfig
from arrcraft.functions.columns import cents, date_lit, money, money_from_cents
from arrcraft.operators import arr
from arrcraft.operators.arr import signed_sums
from arrcraft.schemas import SUBSCRIPTION_LINES

_LINE_COLUMNS = SUBSCRIPTION_LINES.fieldNames()
# Of two changes of a line, the greater of these counts.
_CHANGE_ORDER = ["line_version", "load_date", "change_id"]


def account_history(versions: DataFrame) -> DataFrame:
    """Segment and region of each account with the days they held.

    Versions without a date are left out; of several on one day the last one
    counts; a version that changes neither value continues the period before.
    Periods of an account follow each other without gaps.
    """
    daily = versions.where(F.col("effective_date").isNotNull()).groupBy("account_id", "effective_date").agg(
        F.max_by(F.struct("segment", "region"), F.struct("version_number", "account_version_id")).alias("now"))
    w = Window.partitionBy("account_id").orderBy("effective_date")
    starts = daily.withColumn("before", F.lag("now").over(w)).where(
        F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before")))
    following = F.lead("effective_date").over(w)
    return starts.select(
        "account_id", "now.segment", "now.region", F.col("effective_date").alias("valid_from"),
        F.date_sub(following, 1).alias("valid_to"), following.isNull().alias("is_current"))


def arr_by_historical_segment(snapshot: DataFrame, versions: DataFrame) -> DataFrame:
    """Ending ARR per month-end and the segment each account had on that day
    (NULL where none is known), so a later change does not relabel history."""
    totals = snapshot.groupBy("snapshot_date", "account_id").agg(money(F.sum("ending_arr")).alias("ending_arr"))
    held = account_history(versions).select(F.col("account_id").alias("held_by"), "segment", "valid_from", "valid_to")
    day = F.col("snapshot_date")
    in_period = (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day <= F.col("valid_to")))
    return totals.join(held, (F.col("account_id") == F.col("held_by")) & in_period, "left").groupBy(
        "snapshot_date", "segment").agg(money(F.sum("ending_arr")).alias("ending_arr"))


def apply_line_changes(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """The subscription lines after all changes. A line's latest change, by
    version, replaces all its rows or deletes them; lines without a change stay
    as they are. The order in which changes arrived, and repeated ones, make no
    difference. Changes without a line id apply to nothing."""
    latest = changes.where(F.col("subscription_line_id").isNotNull()).groupBy("subscription_line_id").agg(
        F.max_by(F.struct("operation", *_LINE_COLUMNS[1:]), F.struct(*_CHANGE_ORDER)).alias("change"))
    written = latest.where(~F.col("change.operation").eqNullSafe("delete")).select(
        "subscription_line_id", *[f"change.{c}" for c in _LINE_COLUMNS[1:]])
    untouched = lines.join(latest.select("subscription_line_id"), "subscription_line_id", "left_anti")
    return untouched.select(*_LINE_COLUMNS).unionByName(written)


def signed_line_steps(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """The extract's lines and what each load took away from them or added, as
    rows with a ``load_date`` (NULL for the extract) and a ``sign`` of 1 or -1.

    The lines are not rebuilt per load: those up to a load, summed by sign, are
    the lines as that load left them. Repeated changes make no difference, and
    a change that arrives after a later version of its line changes nothing."""
    per_load = changes.where(F.col("subscription_line_id").isNotNull() & F.col("load_date").isNotNull()).groupBy(
        "subscription_line_id", "load_date",
    ).agg(F.max(F.struct(*_CHANGE_ORDER, "operation", *_LINE_COLUMNS[1:])).alias("change"))
    w = Window.partitionBy("subscription_line_id").orderBy("load_date")
    turns = per_load.select(
        "subscription_line_id", "load_date",
        F.max("change").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("now"),
        F.max("change").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
    ).where(F.col("before").isNull() | (F.col("now") > F.col("before")))

    def signed(state: str, sign: int) -> DataFrame:
        return turns.where(F.col(state).isNotNull() & ~F.col(f"{state}.operation").eqNullSafe("delete")).select(
            "load_date", F.lit(sign).alias("sign"), "subscription_line_id", *[f"{state}.{c}" for c in _LINE_COLUMNS[1:]])

    first = turns.where(F.col("before").isNull()).select("subscription_line_id", "load_date")
    extract = lines.select(F.lit(None).cast("date").alias("load_date"), F.lit(1).alias("sign"), *_LINE_COLUMNS)
    replaced = lines.join(first, "subscription_line_id").select("load_date", F.lit(-1).alias("sign"), *_LINE_COLUMNS)
    return extract.unionByName(replaced).unionByName(signed("before", -1)).unionByName(signed("now", 1))


def arr_restatements(lines: DataFrame, changes: DataFrame, subscriptions: DataFrame, products: DataFrame,
                     cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """How each load of changes restated the Ending ARR of each month-end. Only
    what a load takes away or adds is valued beside the extract, and running
    sums give the totals after each load."""
    steps = signed_line_steps(lines, changes)
    valued = arr.arr_lines(steps, subscriptions, products, cfg, keep=["load_date", "sign"])
    months = arr.active_month_rows(valued, cfg, ["load_date", "sign", "line_arr"]).where(~F.col("policy_excluded"))
    restated = months.groupBy("snapshot_date", "load_date").agg(
        F.coalesce(F.sum(cents(F.col("line_arr")) * F.col("sign")), F.lit(0)).alias("change"))
    # At most one row per month-end and load is left here.
    after = F.sum("change").over(Window.partitionBy("snapshot_date").orderBy(F.col("load_date").asc_nulls_first()))
    return restated.withColumn("after", after).where(F.col("load_date").isNotNull() & (F.col("change") != 0)).select(
        "load_date", "snapshot_date", money_from_cents(F.col("after") - F.col("change")).alias("arr_before"),
        money_from_cents(F.col("after")).alias("arr_after"), money_from_cents(F.col("change")).alias("restated_amount"))


def arr_snapshot_versions(lines: DataFrame, changes: DataFrame, subscriptions: DataFrame, products: DataFrame,
                          cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every row that the published snapshot ever had, with the load that
    brought it (``published_on``, NULL for the extract) and the load that
    changed or removed it (``replaced_on``, NULL while it holds).

    A snapshot key has one row per load that touches it, so the window over a
    key is as short as the list of loads, however many lines a key has."""
    valued = arr.arr_lines(signed_line_steps(lines, changes), subscriptions, products, cfg, keep=["load_date", "sign"])
    spread = arr.spread_lines(valued, lines.count() + changes.count())
    sums = signed_sums(spread.withColumnRenamed("sign", "copies"), cfg, per=["load_date"])
    by_load = Window.partitionBy(*arr.SNAPSHOT_GRAIN).orderBy(F.col("load_date").asc_nulls_first())
    after = by_load.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = sums.select(
        *arr.SNAPSHOT_GRAIN, "load_date",
        F.struct(
            (F.sum("line_rows").over(after) > 0).alias("present"),
            F.when(F.sum("valued_rows").over(after) > 0, money_from_cents(F.sum("arr_cents").over(after))).alias("ending_arr"),
        ).alias("state"))
    before = F.lag("state").over(by_load)
    turns = states.withColumn("before", before).where(
        F.when(F.col("before").isNull(), F.col("state.present")).otherwise(~F.col("state").eqNullSafe(F.col("before"))))
    return turns.withColumn("replaced_on", F.lead("load_date").over(by_load)).where("state.present").select(
        *arr.SNAPSHOT_GRAIN, F.col("load_date").alias("published_on"), "replaced_on", "state.ending_arr")


def snapshot_after_load(versions: DataFrame, load_date: dt.date | None) -> DataFrame:
    """The snapshot as it was published after the loads up to ``load_date``, or
    before any load for None."""
    if load_date is None:
        held = F.col("published_on").isNull()
    else:
        day = date_lit(load_date)
        held = (F.col("published_on").isNull() | (F.col("published_on") <= day)) & (
            F.col("replaced_on").isNull() | (F.col("replaced_on") > day))
    return versions.where(held).select(*arr.SNAPSHOT_GRAIN, "ending_arr")
