"""Where lines go astray: lines dropped or multiplied by their parents,
backdated bookings, and the renewal and amendment chains behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrcraft.functions.columns import month_ends_up_to
from arrcraft.session import cut_lineage


def dropped_lines(lines: DataFrame, subscriptions: DataFrame, products: DataFrame) -> DataFrame:
    """Lines that never reach ARR because their subscription or product id
    matches no parent (exactly; a NULL id matches nothing), with the reason.

    Parent ids are de-duplicated first, so the left joins cannot multiply
    lines; the lines keep their repeats.
    """
    subs = subscriptions.select("subscription_id").distinct().withColumn("has_subscription", F.lit(True))
    prods = products.select("product_id").distinct().withColumn("has_product", F.lit(True))
    j = lines.select("subscription_line_id", "subscription_id", "product_id").join(
        prods, "product_id", "left"
    ).join(subs, "subscription_id", "left")
    no_sub, no_prod = F.col("has_subscription").isNull(), F.col("has_product").isNull()
    reason = (
        F.when(no_sub & no_prod, "missing_both")
        .when(no_sub, "missing_subscription")
        .when(no_prod, "missing_product")
    )
    return j.select("subscription_line_id", "subscription_id", "product_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def fanned_out_lines(lines: DataFrame, subscriptions: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose parent ids appear on several parent rows: they yield
    s x p rows of ARR lines. Parents are counted per id before the join."""
    s = subscriptions.groupBy("subscription_id").agg(F.count(F.lit(1)).alias("s"))
    p = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("p"))
    j = lines.select("subscription_line_id", "subscription_id", "product_id").join(p, "product_id").join(
        s, "subscription_id"
    )
    return j.select(
        "subscription_line_id", "subscription_id", "product_id",
        (F.col("s") * F.col("p")).cast("long").alias("output_rows"),
    ).where(F.col("output_rows") > 1)


def backdated_line_bookings(order_lines: DataFrame, order_headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Order lines booked by orders that took effect after their subscription
    line had started: the published month-ends in between were restated.

    ``restated_month_ends`` counts month-ends m with start <= m < effective
    date, in closed form from month indexes (no calendar join).
    """
    heads = order_headers.select("order_id", "effective_date")
    ls = lines.select("subscription_line_id", "line_start_date")
    j = order_lines.select("order_line_id", "order_id", "subscription_line_id").join(heads, "order_id").join(
        ls, "subscription_line_id"
    )
    eff, start = F.col("effective_date"), F.col("line_start_date")
    return j.where(eff > start).select(
        "order_line_id", "order_id", "subscription_line_id", "line_start_date", "effective_date",
        F.datediff(eff, start).cast("int").alias("days_late"),
        (month_ends_up_to(F.date_sub(eff, 1)) - month_ends_up_to(F.date_sub(start, 1))).cast("int")
        .alias("restated_month_ends"),
    )


def resolve_chains(edges: DataFrame, node: str, pointer: str) -> DataFrame:
    """Follow pointer links from every node back to the start of its chain.

    ``edges`` has one or more rows per node id (``node``) with the id it
    points to (``pointer``). A walk follows links while the pointer is
    non-NULL and names an existing node. It yields (node, root, depth):
    root is the last node reached and depth the number of links followed.
    Root and depth are NULL when the walk meets a node whose rows disagree on
    the pointer, or runs into a cycle.

    Pointer jumping: every round, each unresolved node replaces its pointer
    by its pointer's pointer and adds up the distance, so a chain of length n
    resolves in about log2(n) rounds of one equi-join each. A round where no
    node resolves proves that all remaining nodes lead into a cycle. Each
    round's state is checkpointed to the shared checkpoint folder, so lost
    executors recompute one round, not the whole walk.
    """
    rows = edges.select(F.col(node).alias("id"), F.col(pointer).alias("ptr"))
    # Per id: the pointer and whether all its rows agree (NULL is a value too).
    per_id = rows.groupBy("id").agg(
        F.count_distinct(F.coalesce(F.col("ptr"), F.lit("\u0000null"))).alias("variants"),
        F.first("ptr", ignorenulls=True).alias("ptr"),
    )
    ids = per_id.select(F.col("id").alias("ptr"), F.lit(True).alias("ptr_exists"))
    # State: status 0 = active (walking), 1 = resolved, 2 = poisoned.
    state = per_id.join(ids, "ptr", "left").select(
        "id",
        F.when(F.col("variants") > 1, F.lit(None)).otherwise(F.col("ptr")).alias("ptr"),
        F.when(F.col("variants") > 1, 2)
        .when(F.col("ptr").isNull() | F.col("ptr_exists").isNull(), 1)
        .otherwise(0).alias("status"),
    ).select(
        "id",
        F.when(F.col("status") == 1, F.col("id")).otherwise(F.col("ptr")).alias("ptr"),
        F.when(F.col("status") == 1, 0).when(F.col("status") == 0, 1).alias("depth"),
        "status",
    )
    # Resolved nodes never change again, so a round writes the walking ones only.
    state = cut_lineage(state)
    resolved, walking = state.where("status <> 0"), state.where("status = 0")
    left = walking.count()
    while left:
        following = resolved.unionByName(walking).select(
            F.col("id").alias("ptr"), F.col("ptr").alias("n_ptr"), F.col("depth").alias("n_depth"), F.col("status").alias("n_status"))
        stepped = cut_lineage(walking.join(following, "ptr", "left").select(
            "id",
            F.col("n_ptr").alias("ptr"),
            F.when(F.col("n_status") == 2, F.lit(None)).otherwise(F.col("depth") + F.col("n_depth")).alias("depth"),
            F.col("n_status").alias("status"),
        ))
        resolved, walking = resolved.unionByName(stepped.where("status <> 0")), stepped.where("status = 0")
        before, left = left, walking.count()
        if left == before:
            break
    state = resolved.unionByName(walking)
    return state.select(
        F.col("id").alias(node),
        F.when(F.col("status") == 1, F.col("ptr")).alias("root"),
        F.when(F.col("status") == 1, F.col("depth")).cast("int").alias("depth"),
    )


def subscription_renewal_chains(subscriptions: DataFrame) -> DataFrame:
    """Each subscription's renewal chain resolved to its first term, compared
    with the stored original id (copied only when all its rows agree)."""
    chains = resolve_chains(subscriptions, "subscription_id", "renewed_from_subscription_id")
    original = subscriptions.groupBy("subscription_id").agg(
        F.count_distinct(F.coalesce(F.col("original_subscription_id"), F.lit("\u0000null"))).alias("v"),
        F.first("original_subscription_id", ignorenulls=True).alias("o"),
    ).select("subscription_id", F.when(F.col("v") == 1, F.col("o")).alias("original_subscription_id"))
    j = chains.join(original, "subscription_id")
    return j.select(
        "subscription_id",
        F.col("root").alias("chain_root_id"),
        F.col("depth").alias("chain_depth"),
        "original_subscription_id",
        (F.col("root") == F.col("original_subscription_id")).alias("root_matches_original"),
    )


def line_amendment_chains(lines: DataFrame) -> DataFrame:
    """Each line's amendment history resolved to the line that started it."""
    chains = resolve_chains(lines, "subscription_line_id", "prior_subscription_line_id")
    return chains.select(
        "subscription_line_id", F.col("root").alias("first_line_id"), F.col("depth").alias("amendment_depth")
    )
