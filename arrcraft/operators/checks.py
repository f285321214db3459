"""Assertions on data: each returns the offending rows, and an empty result
means the check passes. They run on every build, against the real tables.

Column tests (not NULL, unique, accepted values, relationships) are generic;
the ``DECLARED_*`` lists hold the tests declared on the CRM sources. The
singular tests check the invariants of the ARR facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from arrcraft.config import DEFAULT_CONFIG, ArrConfig
from arrcraft.functions.columns import date_lit, last_month_end_on_or_before, money
from arrcraft.operators.quality import orphan_keys
from arrcraft.schemas import FACT_CONTRACTS, schema_mismatches
from arrcraft.sources.raw import Sources

# Generic column tests ---------------------------------------------------------------

def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("id_value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
        .where(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Non-NULL values outside the list, as text, with their row counts."""
    c = F.col(column)
    return (
        df.where(c.isNotNull() & ~c.isin(values))
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_relationship(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Non-NULL child keys without a parent, with their row counts."""
    return orphan_keys(child.where(F.col(fk).isNotNull()), fk, parent, pk).withColumnRenamed("key", "missing_key")


def check_grain(df: DataFrame, keys: list[str]) -> DataFrame:
    """Composite keys held by more than one row (NULL is its own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


# Declared tests on the sources ---------------------------------------------------------

DECLARED_NOT_NULL = [
    ("accounts", "account_id"), ("products", "product_id"), ("products", "is_arr_eligible"),
    ("contracts", "contract_id"), ("opportunities", "opportunity_id"),
    ("subscriptions", "subscription_id"), ("subscriptions", "account_id"),
    ("subscription_lines", "subscription_line_id"), ("order_headers", "order_id"),
    ("order_lines", "order_line_id"),
]

DECLARED_UNIQUE = [
    ("accounts", "account_id"), ("products", "product_id"), ("contracts", "contract_id"),
    ("opportunities", "opportunity_id"), ("subscriptions", "subscription_id"),
    ("subscription_lines", "subscription_line_id"), ("order_headers", "order_id"),
    ("order_lines", "order_line_id"),
]

# Allowed values per source column, compared exactly.
DECLARED_ACCEPTED_VALUES = [
    ("products", "charge_type", ["recurring", "services", "one_time"]),
    ("subscriptions", "subscription_status", ["active", "cancelled", "expired", "paused"]),
    ("subscriptions", "currency", ["EUR"]),
    ("subscription_lines", "amendment_action", ["new", "expand", "contract", "renew", "reactivate", "pause"]),
    ("subscription_lines", "billing_interval_months", [1, 3, 12]),
]

# Foreign keys: (child table, child column, parent table, parent column).
DECLARED_RELATIONSHIPS = [
    ("contracts", "account_id", "accounts", "account_id"),
    ("opportunities", "account_id", "accounts", "account_id"),
    ("subscriptions", "account_id", "accounts", "account_id"),
    ("opportunities", "contract_id", "contracts", "contract_id"),
    ("subscriptions", "contract_id", "contracts", "contract_id"),
    ("subscription_lines", "subscription_id", "subscriptions", "subscription_id"),
    ("subscription_lines", "product_id", "products", "product_id"),
    ("order_headers", "opportunity_id", "opportunities", "opportunity_id"),
    ("order_headers", "subscription_id", "subscriptions", "subscription_id"),
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_lines", "subscription_line_id", "subscription_lines", "subscription_line_id"),
]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_violations(s: Sources, tests=DECLARED_NOT_NULL) -> DataFrame:
    """One row per declared test with its NULL count; one aggregate per table."""
    frames = s.as_dict()
    by_table: dict[str, list[str]] = {}
    for table, column in tests:
        by_table.setdefault(table, []).append(column)
    parts = []
    for table, columns in by_table.items():
        agg = frames[table].agg(*[
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}") for i, c in enumerate(columns)
        ])
        for i, c in enumerate(columns):
            parts.append(agg.select(
                F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("null_rows"), (F.col(f"n{i}") == 0).alias("passed"),
            ))
    return _union(parts)


def unique_violations(s: Sources, tests=DECLARED_UNIQUE) -> DataFrame:
    frames = s.as_dict()
    return _union([
        check_unique(frames[t], c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "id_value", "n_records"
        )
        for t, c in tests
    ])


def accepted_value_violations(s: Sources, tests=DECLARED_ACCEPTED_VALUES) -> DataFrame:
    frames = s.as_dict()
    return _union([
        check_accepted_values(frames[t], c, values).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "n_records"
        )
        for t, c, values in tests
    ])


def relationship_violations(s: Sources, tests=DECLARED_RELATIONSHIPS) -> DataFrame:
    frames = s.as_dict()
    return _union([
        check_relationship(frames[ct], cc, frames[pt], pc).select(
            F.lit(ct).alias("child_table"), F.lit(cc).alias("child_column"), "missing_key", "n_records"
        )
        for ct, cc, pt, pc in tests
    ])


# Singular tests on the ARR facts -----------------------------------------------------

SNAPSHOT_GRAIN = ["snapshot_date", "account_id", "subscription_id", "product_family"]
# A line covers a snapshot row only if these are equal.
COVERAGE_KEYS = SNAPSHOT_GRAIN[1:]


def snapshot_grain_violations(snapshot: DataFrame) -> DataFrame:
    return check_grain(snapshot, SNAPSHOT_GRAIN)


def negative_arr_rows(snapshot: DataFrame) -> DataFrame:
    return snapshot.where(F.col("ending_arr") < 0)


def ineligible_lines_with_arr(lines_arr: DataFrame) -> DataFrame:
    return lines_arr.where((F.col("is_arr_eligible") == F.lit(False)) & (F.col("line_arr") != 0)).select(
        "subscription_line_id", "subscription_id", "is_arr_eligible", "line_arr"
    )


def line_dates_outside_subscription(lines_arr: DataFrame) -> DataFrame:
    c = F.col
    bad = (
        (c("line_start_date") < c("subscription_start_date"))
        | (c("line_end_date") > c("subscription_end_date"))
        | (c("line_start_date") > c("line_end_date"))
    )
    return lines_arr.where(bad).select(
        "subscription_line_id", "subscription_id", "line_start_date", "line_end_date",
        "subscription_start_date", "subscription_end_date",
    )


def pricing_math_violations(lines: DataFrame, cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Lines whose net amount is more than the tolerance away from quantity x
    price x (1 - discount / 100). Both sides are scaled by 100, so every term
    is an exact decimal with at most six places; a difference of exactly the
    tolerance passes, and a NULL operand never reports."""
    c = F.col
    scaled_net = c("net_amount_per_period") * F.lit(100)
    scaled_expected = c("quantity") * c("list_unit_price") * (F.lit(100) - c("discount_percent"))
    limit = F.lit(cfg.tolerance * 100).cast("decimal(20,2)")
    return lines.where(F.abs(scaled_net - scaled_expected) > limit).select(
        "subscription_line_id", "quantity", "list_unit_price", "discount_percent", "net_amount_per_period"
    )


def snapshot_rows_without_active_line(snapshot: DataFrame, lines_arr: DataFrame,
                                      cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """Snapshot rows that no eligible line of the same account, subscription
    and family covers on that date (plain equality: NULL keys never match;
    subscription dates are not consulted).

    Each eligible line covers a range of calendar month-ends, from the first to
    the last within its own dates. Of the ranges of a key that start alike only
    the longest is kept, so a row is compared with one range per month of the
    calendar at most, however many lines its subscription has.
    """
    lo = F.greatest(F.col("line_start_date"), date_lit(cfg.history_start))
    hi = F.least(F.col("line_end_date"), date_lit(cfg.reporting_end))
    coverage = (
        lines_arr.where(F.col("is_arr_eligible") & F.col("line_start_date").isNotNull()
                        & F.col("line_end_date").isNotNull() & (lo <= hi))
        .groupBy(*COVERAGE_KEYS, F.last_day(lo).alias("covered_from"))
        .agg(F.max(last_month_end_on_or_before(hi)).alias("covered_to"))
    )
    date = snapshot["snapshot_date"]
    covered = date.between(coverage["covered_from"], coverage["covered_to"]) & (date == F.last_day(date))
    same_key = [snapshot[k] == coverage[k] for k in COVERAGE_KEYS]
    return snapshot.join(coverage, [*same_key, covered], "left_anti")


def snapshot_rows_outside_subscription_term(snapshot: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Snapshot rows dated outside the term of their subscription, once per
    matching subscription row. Subscription rows are collapsed to distinct
    terms with a copy count before the join, and only offending rows are
    repeated afterwards."""
    terms = subscriptions.groupBy(
        "subscription_id", F.col("start_date").alias("s_start"), F.col("end_date").alias("s_end")
    ).agg(F.count(F.lit(1)).alias("copies"))
    j = snapshot.join(terms, "subscription_id")
    bad = j.where((F.col("snapshot_date") < F.col("s_start")) | (F.col("snapshot_date") > F.col("s_end")))
    return bad.select(*snapshot.columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy")) \
        .select(*snapshot.columns)


def schema_contract_check(spark: SparkSession, facts: dict[str, DataFrame],
                          contracts: dict[str, StructType] = FACT_CONTRACTS) -> DataFrame:
    """One row per declared-but-missing, undeclared or mistyped column of each
    fact. Compares plan schemas only; no data is read."""
    rows = []
    for name, df in facts.items():
        for column, declared, actual in schema_mismatches(df.schema, contracts[name]):
            rows.append((name, column, declared, actual))
    return spark.createDataFrame(
        rows, "model_name string, column_name string, declared_type string, actual_type string"
    )


# Semantic checks ------------------------------------------------------------------------

def _account_copies(accounts: DataFrame) -> DataFrame:
    """One row per account id with the number of rows listing it."""
    return accounts.groupBy("account_id").agg(F.count(F.lit(1)).alias("copies"))


def join_keeps_arr(snapshot: DataFrame, accounts: DataFrame) -> DataFrame:
    """Month-ends where joining the snapshot to accounts loses or multiplies
    ARR. The snapshot is summed per (date, account) before the join."""
    certified = snapshot.groupBy("snapshot_date").agg(money(F.sum("ending_arr")).alias("certified_ending_arr"))
    per_acc = snapshot.groupBy("snapshot_date", "account_id").agg(F.sum("ending_arr").alias("a"))
    joined = per_acc.join(_account_copies(accounts), "account_id").groupBy("snapshot_date").agg(
        money(F.sum(F.col("a") * F.col("copies"))).alias("joined_ending_arr")
    )
    j = certified.join(joined, "snapshot_date", "full")
    return j.where(~F.col("certified_ending_arr").eqNullSafe(F.col("joined_ending_arr")))


def join_keeps_movement(movements: DataFrame, accounts: DataFrame) -> DataFrame:
    certified = movements.groupBy("snapshot_date").agg(
        money(F.sum("movement_amount")).alias("certified_movement_amount")
    )
    per_acc = movements.groupBy("snapshot_date", "account_id").agg(F.sum("movement_amount").alias("m"))
    joined = per_acc.join(_account_copies(accounts), "account_id").groupBy("snapshot_date").agg(
        money(F.sum(F.col("m") * F.col("copies"))).alias("joined_movement_amount")
    )
    j = certified.join(joined, "snapshot_date", "full")
    return j.where(~F.col("certified_movement_amount").eqNullSafe(F.col("joined_movement_amount")))


def latest_balance_check(snapshot: DataFrame) -> DataFrame:
    """One row: the latest date's total, the (invalid) sum over all dates, the
    number of dates, and whether asking without a date avoids the sum."""
    totals = snapshot.groupBy("snapshot_date").agg(F.sum("ending_arr").alias("t"))
    agg = totals.agg(
        F.max("snapshot_date").alias("latest_snapshot_date"),
        F.max_by("t", "snapshot_date").alias("latest"),
        F.sum("t").alias("all_sum"),
        F.count(F.lit(1)).alias("snapshot_dates"),
    )
    return agg.select(
        "latest_snapshot_date",
        money(F.col("latest")).alias("latest_ending_arr"),
        money(F.col("all_sum")).alias("all_dates_sum"),
        "snapshot_dates",
        ((F.col("snapshot_dates") <= 1) | ~F.col("latest").eqNullSafe(F.col("all_sum"))).alias("passed"),
    )


def movement_balance_consistency(movements: DataFrame, balances: DataFrame, accounts: DataFrame,
                                 cfg: ArrConfig = DEFAULT_CONFIG) -> DataFrame:
    """(account, month-end) pairs where the account's movements since the
    reporting start do not add up to its change in balance.

    Both sides are step functions of the month: cumulative movement changes
    only on movement dates, the balance only on a month with a balance or the
    month after one. Movements, balances and "balance stops" markers are
    unioned and summed per (account, month-end) in one aggregate; one window
    per account then evaluates the difference at those event months and a
    non-zero difference is spread over the months up to the next event. No
    accounts x months grid is built.
    """
    first, last = cfg.first_reported_month_end, cfg.last_month_end
    opening_me = cfg.first_reported_month_end.replace(day=1) - dt.timedelta(days=1)
    none = F.lit(None).cast("decimal(18,2)")
    zero = money(F.lit(0))
    d = F.col("snapshot_date")
    next_me = F.last_day(F.add_months(F.trunc("snapshot_date", "month"), 1))
    mov = movements.join(accounts.select("account_id"), "account_id", "left_semi")
    events = (
        mov.select("account_id", "snapshot_date", F.col("movement_amount").alias("mv"), none.alias("bal"))
        .unionByName(balances.select("account_id", "snapshot_date", zero.alias("mv"), F.col("balance").alias("bal")))
        .unionByName(balances.select("account_id", next_me.alias("snapshot_date"), zero.alias("mv"), none.alias("bal")))
        .where(d.between(date_lit(first), date_lit(last)) | (d == date_lit(opening_me)))
        .groupBy("account_id", "snapshot_date")
        .agg(F.sum("mv").alias("mv"), F.sum("bal").alias("bal"))
    )
    by_account = Window.partitionBy("account_id")
    w = by_account.orderBy("snapshot_date")
    staged = events.select(
        "account_id", "snapshot_date", "mv", "bal",
        F.max(F.when(d == date_lit(opening_me), F.col("bal"))).over(by_account).alias("b0"),
    ).where(d >= date_lit(first))
    diffs = staged.select(
        "account_id", "snapshot_date",
        F.sum("mv").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        (F.coalesce("bal", zero) - F.coalesce("b0", zero)).alias("change"),
        F.lead("snapshot_date").over(w).alias("next_event"),
    ).where(F.col("cum") != F.col("change"))
    until = F.coalesce(F.date_sub(F.col("next_event"), 1), date_lit(last))
    months = F.sequence(F.trunc("snapshot_date", "month"), F.trunc(until, "month"), F.expr("interval 1 month"))
    return diffs.select(
        "account_id", F.explode(months).alias("m"),
        money(F.col("cum")).alias("cumulative_movement"), money(F.col("change")).alias("balance_change"),
        until.alias("until"),
    ).select(
        "account_id", F.last_day("m").alias("snapshot_date"), "cumulative_movement", "balance_change", "until",
    ).where(F.col("snapshot_date") <= F.col("until")).drop("until")
