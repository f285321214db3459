"""A small metric service over the two facts.

Two governed metrics: ``ending_arr`` (a balance, semi-additive over time)
and ``net_arr_movement`` (a flow, fully additive). Callers name dimensions,
filters, a date range and a time grain, by column name or by any approved
synonym; the service picks the fact, applies the date range, keeps only the
last snapshot of each period for the balance, joins accounts only when an
account attribute is asked for, and aggregates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrcraft.functions.columns import date_lit, money, period_end
from arrcraft.operators.metrics import period_end_dates
from arrcraft.session import cut_lineage

# Approved names: metric or dimension -> (facts it is valid for, synonyms).
METRICS = {
    "ending_arr": ("snapshot", ["certified_ending_arr", "arr", "annual recurring revenue", "board arr"]),
    "net_arr_movement": ("movements", ["net arr change", "arr movement"]),
}

DIMENSIONS = {
    "snapshot_date": ({"snapshot", "movements"}, ["reporting_date", "movement_date", "month end", "reporting date",
                                                  "period end", "movement month", "change month"]),
    "subscription_id": ({"snapshot"}, ["subscription", "contract"]),
    "product_family": ({"snapshot"}, ["arr_product_family", "product", "product line"]),
    "movement_type": ({"movements"}, ["arr_movement_type", "arr movement type", "change type"]),
    "account_id": ({"snapshot", "movements"}, ["customer_id", "customer id", "company id"]),
    "account_name": ({"snapshot", "movements"}, ["customer_name", "account", "customer", "company"]),
    "segment": ({"snapshot", "movements"}, ["customer_segment", "customer segment", "market segment"]),
    "region": ({"snapshot", "movements"}, ["customer_region", "territory", "geography"]),
}

ACCOUNT_ATTRIBUTES = {"account_name", "segment", "region"}
GRAINS = ("month", "quarter", "year")


def _lookup(name: str, table: dict) -> str:
    key = name.strip().lower()
    for canonical, (_, synonyms) in table.items():
        if key == canonical or key in synonyms:
            return canonical
    raise ValueError(f"unknown name {name!r}; approved: {sorted(table)}")


def resolve_metric(name: str) -> str:
    return _lookup(name, METRICS)


def resolve_dimension(name: str, fact: str) -> str:
    dim = _lookup(name, DIMENSIONS)
    if fact not in DIMENSIONS[dim][0]:
        raise ValueError(f"dimension {dim!r} is not approved for the {fact} fact")
    return dim


@dataclass(frozen=True)
class MetricQuery:
    metric: str = "ending_arr"
    by: tuple[str, ...] = ()
    where: dict[str, object] | None = None
    start: dt.date | None = None
    end: dt.date | None = None
    grain: str | None = None


def _filter(df: DataFrame, where: dict[str, object], fact: str) -> DataFrame:
    for name, value in where.items():
        c = F.col(resolve_dimension(name, fact))
        cond: Column = c.isin(list(value)) if isinstance(value, (list, tuple, set)) else (c == F.lit(value))
        df = df.where(cond)
    return df


def query_metric(snapshot: DataFrame, movements: DataFrame, accounts: DataFrame, q: MetricQuery) -> DataFrame:
    """Answer one metric question; returns the asked dimensions (with the time
    bucket as ``period_end`` when a grain is given) and the metric."""
    metric = resolve_metric(q.metric)
    fact_name = METRICS[metric][0]
    fact = snapshot if fact_name == "snapshot" else movements
    if q.grain is not None and q.grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    by = [resolve_dimension(b, fact_name) for b in q.by]
    where = q.where or {}
    wanted = set(by) | {resolve_dimension(w, fact_name) for w in where}

    # A date picks balances, so it narrows the range before the latest is chosen.
    dates = {name: value for name, value in where.items() if resolve_dimension(name, fact_name) == "snapshot_date"}
    fact = _filter(fact, dates, fact_name)
    if q.start is not None:
        fact = fact.where(F.col("snapshot_date") >= date_lit(q.start))
    if q.end is not None:
        fact = fact.where(F.col("snapshot_date") <= date_lit(q.end))

    balance = metric == "ending_arr"
    measure = "ending_arr" if balance else "movement_amount"
    keys = [c for c in ["snapshot_date", "account_id", "subscription_id", "product_family", "movement_type"]
            if c in fact.columns and (c in wanted or c == "snapshot_date" or (c == "account_id" and wanted & ACCOUNT_ATTRIBUTES))]
    pre = fact.groupBy(*keys).agg(F.sum(measure).alias("_m"))
    if balance and (q.grain is not None or "snapshot_date" not in by):
        # A balance: keep each period's last snapshot, chosen after the dates
        # asked for and before any other filter or grouping, so slices add up to
        # totals. The dates come from the sums, so the fact itself is read once.
        pre = cut_lineage(pre)
        ends = pre.agg(F.max("snapshot_date").alias("snapshot_date")) if q.grain is None else (
            period_end_dates(pre, q.grain).select("snapshot_date"))
        pre = pre.join(F.broadcast(ends), "snapshot_date", "left_semi")
    if wanted & ACCOUNT_ATTRIBUTES:
        attrs = sorted(wanted & ACCOUNT_ATTRIBUTES)
        dim = accounts.groupBy("account_id", *attrs).agg(F.count(F.lit(1)).alias("_copies"))
        pre = pre.join(dim, "account_id").withColumn("_m", F.col("_m") * F.col("_copies"))
    pre = _filter(pre, where, fact_name)

    group = list(by)
    if q.grain is not None:
        pre = pre.withColumn("period_end", period_end(F.col("snapshot_date"), q.grain))
        group = ["period_end"] + [b for b in group if b != "snapshot_date"]
    return pre.groupBy(*group).agg(money(F.sum("_m")).alias(metric))
