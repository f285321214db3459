"""Metric queries over the two facts.

Ending ARR is a balance: it adds up across accounts, subscriptions and
families on one date, never across dates. A question over a time range takes
the balance at the latest snapshot of each period. Net ARR movement is a
flow and adds up over anything.

Joins to accounts happen after the fact is summed to (date, account), so the
join moves at most one row per account and month, whatever the skew of the
fact itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arrcraft.config import DEFAULT_CONFIG, ArrConfig
from arrcraft.functions.columns import date_lit, entity_key, money, period_end
from arrcraft.operators.arr import active_month_rows
from arrcraft.operators.movements import MOVEMENT_TYPES, labelled_changes
from arrcraft.session import cut_lineage

ACCOUNT_ATTRIBUTES = ["account_name", "segment", "region"]


def _sum_arr(df: DataFrame, by: list[str], col: str = "ending_arr", alias: str | None = None) -> DataFrame:
    return df.groupBy(*by).agg(money(F.sum(col)).alias(alias or col))


def arr_over_time(snapshot: DataFrame) -> DataFrame:
    """Ending ARR per month-end; dates without snapshot rows have no row."""
    return _sum_arr(snapshot, ["snapshot_date"])


def arr_by_account(snapshot: DataFrame) -> DataFrame:
    """Ending ARR per month-end and account, with no zero fill."""
    return _sum_arr(snapshot, ["snapshot_date", "account_id"])


def arr_by_subscription(snapshot: DataFrame) -> DataFrame:
    return _sum_arr(snapshot, ["snapshot_date", "subscription_id"])


def arr_by_product_family(snapshot: DataFrame) -> DataFrame:
    return _sum_arr(snapshot, ["snapshot_date", "product_family"])


def join_accounts(fact_by_account: DataFrame, accounts: DataFrame, attributes: list[str]) -> DataFrame:
    """Inner join to the account dimension on the exact id: an unknown account
    drops out and an id listed k times counts k times.

    The dimension is first collapsed to one row per (id, attributes) with its
    number of ``copies``; callers multiply their measures by it. Repeated
    account rows, however many, never multiply rows inside the join.
    """
    dim = accounts.groupBy("account_id", *attributes).agg(F.count(F.lit(1)).alias("copies"))
    return fact_by_account.join(dim, "account_id")


def arr_by_account_attributes(snapshot: DataFrame, accounts: DataFrame, attributes: list[str],
                              fact_keys: list[str] = ()) -> DataFrame:
    """Ending ARR per month-end, the given account attributes and fact columns
    (such as product_family). Values are grouped as stored; NULL is a group."""
    keys = ["snapshot_date", "account_id", *fact_keys]
    pre = _sum_arr(snapshot, keys)
    joined = join_accounts(pre, accounts, attributes)
    return joined.groupBy("snapshot_date", *attributes, *fact_keys).agg(
        money(F.sum(F.col("ending_arr") * F.col("copies"))).alias("ending_arr"))


def arr_by_segment(snapshot: DataFrame, accounts: DataFrame) -> DataFrame:
    return arr_by_account_attributes(snapshot, accounts, ["segment"])


def arr_by_segment_region(snapshot: DataFrame, accounts: DataFrame) -> DataFrame:
    return arr_by_account_attributes(snapshot, accounts, ["segment", "region"])


def arr_by_region_family(snapshot: DataFrame, accounts: DataFrame) -> DataFrame:
    df = arr_by_account_attributes(snapshot, accounts, ["region"], ["product_family"])
    return df.select("snapshot_date", "region", "product_family", "ending_arr")


def latest_snapshot_date(snapshot: DataFrame) -> DataFrame:
    """One row holding the greatest snapshot date (none when empty)."""
    return snapshot.agg(F.max("snapshot_date").alias("snapshot_date")).where(
        F.col("snapshot_date").isNotNull()
    )


def at_latest_date(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows of the single latest date. The date is chosen over all
    rows, before any join or grouping, as a scalar subquery: Spark runs it
    once and filters with the value (on a published, date-partitioned
    snapshot the filter prunes partitions)."""
    latest = snapshot.agg(F.max("snapshot_date")).scalar()
    return snapshot.where(F.col("snapshot_date") == latest)


def arr_latest_total(snapshot: DataFrame) -> DataFrame:
    """Ending ARR asked for without a date: the total at the latest snapshot."""
    totals = _sum_arr(snapshot, ["snapshot_date"])
    latest = totals.agg(F.max(F.struct("snapshot_date", "ending_arr")).alias("latest"))
    return latest.where("latest.snapshot_date is not null").select("latest.*")


def latest_arr_by_segment(snapshot: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ending ARR per segment at the latest snapshot. The date is picked from
    the totals per date and segment, while they still hold unknown accounts."""
    segments = accounts.groupBy("account_id", "segment").agg(F.count(F.lit(1)).alias("copies"))
    totals = (
        _sum_arr(snapshot, ["snapshot_date", "account_id"]).join(segments, "account_id", "left")
        .groupBy("snapshot_date", "segment", F.col("copies").isNotNull().alias("known"))
        .agg(money(F.sum(F.col("ending_arr") * F.col("copies"))).alias("ending_arr"))
    )
    latest = F.max("snapshot_date").over(Window.partitionBy())
    return totals.withColumn("_latest", latest).where("known and snapshot_date = _latest").select("segment", "ending_arr")


def period_end_dates(snapshot: DataFrame, grain: str) -> DataFrame:
    """(period_end, snapshot_date): the latest snapshot date of each period
    that has one. At most one row per calendar month."""
    dates = snapshot.select("snapshot_date").distinct()
    return dates.groupBy(period_end(F.col("snapshot_date"), grain).alias("period_end")).agg(
        F.max("snapshot_date").alias("snapshot_date")
    )


def arr_period_end(snapshot: DataFrame, grain: str) -> DataFrame:
    """Semi-additive Ending ARR per period: the balance at its last snapshot.
    The monthly totals (one row per month-end) carry everything: each
    period's last date is picked from them with a window, so the fact is
    aggregated once."""
    totals = arr_over_time(snapshot).withColumn("period_end", period_end(F.col("snapshot_date"), grain))
    last = F.max("snapshot_date").over(Window.partitionBy("period_end"))
    return totals.withColumn("_last", last).where(F.col("snapshot_date") == F.col("_last")).select(
        "period_end", "snapshot_date", "ending_arr")


def arr_period_end_by_quarter(snapshot: DataFrame) -> DataFrame:
    return arr_period_end(snapshot, "quarter").withColumnRenamed("period_end", "quarter_end")


def arr_period_end_by_year(snapshot: DataFrame) -> DataFrame:
    return arr_period_end(snapshot, "year").withColumnRenamed("period_end", "year_end")


def net_movement(movements: DataFrame, grain: str) -> DataFrame:
    return movements.groupBy(period_end(F.col("snapshot_date"), grain).alias("period_end")).agg(
        money(F.sum("movement_amount")).alias("net_arr_movement")
    )


def net_movement_by_quarter(movements: DataFrame) -> DataFrame:
    return net_movement(movements, "quarter").withColumnRenamed("period_end", "quarter_end")


def net_movement_by_segment(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    pre = movements.groupBy("snapshot_date", "account_id").agg(F.sum("movement_amount").alias("m"))
    return join_accounts(pre, accounts, ["segment"]).groupBy("snapshot_date", "segment").agg(
        money(F.sum(F.col("m") * F.col("copies"))).alias("net_arr_movement")
    )


def movement_by_type(movements: DataFrame) -> DataFrame:
    return movements.groupBy("snapshot_date", "movement_type").agg(
        money(F.sum("movement_amount")).alias("net_arr_movement")
    )


def movement_counts_by_type(movements: DataFrame) -> DataFrame:
    return movements.groupBy("snapshot_date", "movement_type").agg(F.count(F.lit(1)).alias("account_count"))


def quarterly_arr_and_net_movement(snapshot: DataFrame, movements: DataFrame) -> DataFrame:
    """Quarter-end balance beside the quarter's net movement."""
    arr = arr_period_end_by_quarter(snapshot).select("quarter_end", "ending_arr")
    mov = net_movement_by_quarter(movements)
    return arr.join(mov, "quarter_end", "full").select("quarter_end", "ending_arr", "net_arr_movement")


def arr_bridge(balances: DataFrame, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly waterfall over the known accounts: opening balance, each movement
    type and closing balance, for every reported month-end (zeros when nothing
    moves). One aggregate over the labelled changes gives all of it, so
    opening + the five flows = closing holds by construction. ``balances``
    are the non-zero account balances."""
    spark = balances.sparkSession
    months = spark.createDataFrame(
        [(d,) for d in cfg.month_ends() if d >= cfg.first_reported_month_end], "snapshot_date date"
    )
    changes = labelled_changes(balances, cfg).where(
        F.col("snapshot_date") >= date_lit(cfg.first_reported_month_end))
    flow = F.col("e") - F.col("b")
    agg = changes.groupBy("snapshot_date").agg(
        F.sum("b").alias("opening"),
        *[F.sum(F.when(F.col("movement_type") == t, flow)).alias(t) for t in MOVEMENT_TYPES],
        F.sum("e").alias("closing"),
    )
    zero = money(F.lit(0))
    out = months.join(agg, "snapshot_date", "left")
    return out.select(
        "snapshot_date",
        F.coalesce(money(F.col("opening")), zero).alias("beginning_arr"),
        *[F.coalesce(money(F.col(t)), zero).alias(f"{t}_arr")
          for t in ["new", "expansion", "reactivation", "contraction", "churn"]],
        F.coalesce(money(F.col("closing")), zero).alias("ending_arr"),
    )


def arr_by_contract_status(lines_arr: DataFrame, contracts: DataFrame, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Ending ARR per month-end and current status of the contract behind it;
    NULL where the contract is unknown."""
    rows = active_month_rows(lines_arr, cfg, ["contract_id", "line_arr"]).where(~F.col("policy_excluded"))
    totals = _sum_arr(rows, ["snapshot_date", "contract_id"], "line_arr", "ending_arr")
    statuses = contracts.groupBy("contract_id").agg(F.max("contract_status").alias("contract_status"))
    return _sum_arr(totals.join(statuses, "contract_id", "left"), ["snapshot_date", "contract_status"])


def movement_waterfall_by_segment(balances: DataFrame, accounts: DataFrame, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """The monthly bridge within each customer segment, for every reported
    month-end, with zeros where nothing moves. An account listed k times counts
    k times, in the segment of each row."""
    start, b, e = date_lit(cfg.first_reported_month_end), F.col("b"), F.col("e")
    changes = labelled_changes(balances, cfg).where(F.col("snapshot_date") >= start)
    moved = join_accounts(changes, accounts, ["segment"]).select(
        "snapshot_date", "segment", "movement_type", (b * F.col("copies")).alias("b"), (e * F.col("copies")).alias("e"))
    month_ends = F.array(*[date_lit(d) for d in cfg.month_ends() if d >= cfg.first_reported_month_end])
    still = accounts.select("segment").distinct().select(
        F.explode(month_ends).alias("snapshot_date"), "segment", F.lit(None).cast("string").alias("movement_type"),
        money(F.lit(0)).alias("b"), money(F.lit(0)).alias("e"))
    flow = lambda t: F.sum(F.when(F.col("movement_type") == t, e - b).otherwise(0))
    return moved.unionByName(still).groupBy("snapshot_date", "segment").agg(
        money(F.sum("b")).alias("beginning_arr"),
        *[money(flow(t)).alias(f"{t}_arr") for t in ["new", "expansion", "reactivation", "contraction", "churn"]],
        money(F.sum("e")).alias("ending_arr"),
    )


def movement_drivers(snapshot: DataFrame, movements: DataFrame) -> DataFrame:
    """The subscriptions and product families behind each account movement.
    Every snapshot value stands once at its own month-end and once as the
    opening value of the next, so no row has to look for its neighbour."""
    zero, value = money(F.lit(0)), F.coalesce("ending_arr", money(F.lit(0)))
    following = F.last_day(F.date_add("snapshot_date", 1))
    keys = ["snapshot_date", "account_id", "subscription_id", "product_family"]
    sides = snapshot.select("account_id", "subscription_id", "product_family", F.inline(F.array(
        F.struct(F.col("snapshot_date").alias("snapshot_date"), zero.alias("b"), value.alias("e")),
        F.struct(following.alias("snapshot_date"), value.alias("b"), zero.alias("e")))))
    changed = sides.groupBy(*keys).agg(money(F.sum("b")).alias("beginning_arr"), money(F.sum("e")).alias("ending_arr")).where(
        F.col("beginning_arr") != F.col("ending_arr"))
    return changed.join(movements.select("snapshot_date", "account_id", "movement_type"), ["snapshot_date", "account_id"]).select(
        *keys, "movement_type", "beginning_arr", "ending_arr",
        money(F.col("ending_arr") - F.col("beginning_arr")).alias("change_amount"))


def arr_entity_keys(snapshot: DataFrame) -> DataFrame:
    return snapshot.withColumn(
        "arr_snapshot_key",
        entity_key(F.col("snapshot_date"), F.col("account_id"), F.col("subscription_id"), F.col("product_family")),
    )


def movement_entity_keys(movements: DataFrame) -> DataFrame:
    return movements.withColumn("arr_movement_key", entity_key(F.col("snapshot_date"), F.col("account_id")))


def snapshot_detail(snapshot: DataFrame) -> DataFrame:
    """All certified rows in grain order (NULLs last), for inspection."""
    return snapshot.orderBy(*[F.col(c).asc_nulls_last() for c in
                              ["snapshot_date", "account_id", "subscription_id", "product_family"]])


def movement_detail(movements: DataFrame) -> DataFrame:
    """All movements by date and account (NULLs last)."""
    return movements.orderBy(F.col("snapshot_date").asc_nulls_last(), F.col("account_id").asc_nulls_last())


def top_accounts_by_latest_arr(snapshot: DataFrame, n: int = 10) -> DataFrame:
    """The n largest accounts by Ending ARR at the latest snapshot date; rank is
    1 + the number of accounts with a strictly greater balance, so ties at the
    boundary may give more than n rows.

    The fact is read once, into balances per date and account. Nothing sorts it:
    a partial top-n per task gives the n-th
    largest balance, every account at or above it is a candidate, and ranks
    are computed over the candidates' distinct balances, of which there are
    at most n.
    """
    latest = at_latest_date(cut_lineage(arr_by_account(snapshot))).where(
        F.col("account_id").isNotNull() & F.col("ending_arr").isNotNull()
    )
    top = latest.select("ending_arr").orderBy(F.col("ending_arr").desc()).limit(n)
    cand = latest.where(F.col("ending_arr") >= top.agg(F.min("ending_arr")).scalar())
    values = cand.groupBy("ending_arr").agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.col("ending_arr").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = values.select(
        "ending_arr", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).cast("int").alias("arr_rank")
    )
    return cand.join(F.broadcast(ranks), "ending_arr").where(F.col("arr_rank") <= n).select(
        "account_id", "ending_arr", "arr_rank"
    )


def active_account_counts(snapshot: DataFrame) -> DataFrame:
    """Paying customers per month-end: accounts with a positive balance. The
    per-account sums hold one row per (date, account), so a count of ids is a
    distinct count without a second shuffle."""
    acc = arr_by_account(snapshot)
    return acc.groupBy("snapshot_date").agg(
        F.count(F.when(F.col("ending_arr") > 0, F.col("account_id"))).alias("active_accounts")
    )


def approx_active_accounts_by_month(snapshot: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct accounts per month-end from HyperLogLog++ sketches: one small
    sketch per date and task, merged, instead of a shuffle of every id."""
    return snapshot.groupBy("snapshot_date").agg(
        F.approx_count_distinct("account_id", rsd).cast("double").alias("accounts_estimate")
    )


def approx_account_arr_quantiles(snapshot: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of account balances per month-end from
    mergeable quantile sketches (rank error about n / accuracy)."""
    acc = arr_by_account(snapshot).where(F.col("ending_arr").isNotNull())
    q = F.percentile_approx("ending_arr", [0.5, 0.9, 0.99], accuracy)
    return acc.groupBy("snapshot_date").agg(q.alias("q")).select(
        "snapshot_date",
        money(F.col("q")[0]).alias("p50_arr"),
        money(F.col("q")[1]).alias("p90_arr"),
        money(F.col("q")[2]).alias("p99_arr"),
    )


def _retention_pairs(balances: DataFrame, cfg: ArrConfig) -> DataFrame:
    """(account, month-end, balance twelve months earlier, balance now) for
    every known account with a positive balance twelve months earlier."""
    first, last = cfg.first_reported_month_end, cfg.last_month_end
    start = balances.where(F.col("balance") > 0).select(
        "account_id",
        F.last_day(F.add_months(F.trunc("snapshot_date", "month"), 12)).alias("snapshot_date"),
        F.col("balance").alias("start_balance"),
    ).where(F.col("snapshot_date").between(date_lit(first), date_lit(last)))
    now = balances.select("account_id", "snapshot_date", F.col("balance").alias("now_balance"))
    return start.join(now, ["account_id", "snapshot_date"], "left").withColumn(
        "now_balance", F.coalesce(F.col("now_balance"), money(F.lit(0)))
    )


def _retention(pairs: DataFrame, keys: list[str]) -> DataFrame:
    k = F.col("copies") if "copies" in pairs.columns else F.lit(1)
    agg = pairs.groupBy(*keys).agg(
        F.sum(k).cast("long").alias("cohort_accounts"),
        F.sum(F.col("start_balance") * k).alias("s"),
        F.sum(F.col("now_balance") * k).alias("r"),
        F.sum(F.least("now_balance", "start_balance") * k).alias("g"),
    )
    return agg.select(
        *keys, "cohort_accounts",
        money(F.col("s")).alias("starting_arr"),
        money(F.col("r")).alias("retained_arr"),
        (F.col("r").cast("double") / F.col("s").cast("double")).alias("nrr"),
        (F.col("g").cast("double") / F.col("s").cast("double")).alias("grr"),
    )


def net_revenue_retention(balances: DataFrame, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Trailing twelve-month net and gross retention per month-end.

    The cohort of month-end d is every known account with a positive balance
    twelve months earlier. Each cohort row is matched to the same account's
    balance at d by an equi-join on (account, month-end).
    """
    return _retention(_retention_pairs(balances, cfg), ["snapshot_date"])


def net_revenue_retention_by_segment(balances: DataFrame, accounts: DataFrame,
                                     cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Retention per month-end and customer segment (as stored; an account id
    listed k times counts k times, like every account join)."""
    pairs = join_accounts(_retention_pairs(balances, cfg), accounts, ["segment"])
    return _retention(pairs, ["snapshot_date", "segment"])
