"""Declared schemas of the eight CRM sources and of the two published facts."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(18, 2)
SCORE = DecimalType(5, 2)


def _schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in cols])


S, D = StringType(), DateType()

ACCOUNTS = _schema(("account_id", S), ("account_name", S), ("segment", S), ("region", S))

PRODUCTS = _schema(
    ("product_id", S), ("product_name", S), ("product_family", S), ("charge_type", S),
    ("is_arr_eligible", BooleanType()),
)

CONTRACTS = _schema(
    ("contract_id", S), ("account_id", S), ("contract_status", S), ("start_date", D), ("end_date", D),
)

OPPORTUNITIES = _schema(
    ("opportunity_id", S), ("account_id", S), ("opportunity_type", S), ("stage_name", S),
    ("close_date", D), ("contract_id", S),
)

SUBSCRIPTIONS = _schema(
    ("subscription_id", S), ("account_id", S), ("contract_id", S), ("original_subscription_id", S),
    ("renewed_from_subscription_id", S), ("subscription_status", S), ("start_date", D),
    ("end_date", D), ("currency", S),
)

SUBSCRIPTION_LINES = _schema(
    ("subscription_line_id", S), ("subscription_id", S), ("product_id", S),
    ("prior_subscription_line_id", S), ("amendment_action", S), ("line_start_date", D),
    ("line_end_date", D), ("billing_interval_months", IntegerType()), ("quantity", MONEY),
    ("list_unit_price", MONEY), ("discount_percent", MONEY), ("net_amount_per_period", MONEY),
)

ORDER_HEADERS = _schema(
    ("order_id", S), ("account_id", S), ("contract_id", S), ("opportunity_id", S),
    ("subscription_id", S), ("order_type", S), ("order_status", S), ("effective_date", D),
)

ORDER_LINES = _schema(
    ("order_line_id", S), ("order_id", S), ("product_id", S), ("subscription_line_id", S),
    ("order_action", S),
)

# Source table name -> declared schema, in load order.
SOURCES: dict[str, StructType] = {
    "accounts": ACCOUNTS,
    "products": PRODUCTS,
    "contracts": CONTRACTS,
    "opportunities": OPPORTUNITIES,
    "subscriptions": SUBSCRIPTIONS,
    "subscription_lines": SUBSCRIPTION_LINES,
    "order_headers": ORDER_HEADERS,
    "order_lines": ORDER_LINES,
}

# What is loaded beside the extract: past account attributes and line changes.
ACCOUNT_VERSIONS = _schema(
    ("account_version_id", S), ("account_id", S), ("version_number", IntegerType()), ("segment", S), ("region", S),
    ("effective_date", D),
)

SUBSCRIPTION_LINE_CHANGES = StructType(
    _schema(("change_id", S), ("load_date", D), ("line_version", IntegerType()), ("operation", S)).fields
    + SUBSCRIPTION_LINES.fields
)

TABLES: dict[str, StructType] = {
    **SOURCES, "account_versions": ACCOUNT_VERSIONS, "subscription_line_changes": SUBSCRIPTION_LINE_CHANGES,
}

# Published facts: the names and types their consumers rely on.
ARR_SNAPSHOT = _schema(
    ("snapshot_date", D), ("account_id", S), ("subscription_id", S), ("product_family", S),
    ("ending_arr", MONEY),
)

ARR_MOVEMENTS = _schema(
    ("snapshot_date", D), ("account_id", S), ("beginning_arr", MONEY), ("ending_arr", MONEY),
    ("movement_amount", MONEY), ("movement_type", S),
)

FACT_CONTRACTS: dict[str, StructType] = {
    "arr_snapshot": ARR_SNAPSHOT,
    "arr_movements": ARR_MOVEMENTS,
}


def schema_mismatches(actual: StructType, declared: StructType) -> list[tuple[str, str | None, str | None]]:
    """(column, declared type, actual type) for each difference; nullability is ignored."""
    act = {f.name: f.dataType.simpleString() for f in actual.fields}
    dec = {f.name: f.dataType.simpleString() for f in declared.fields}
    out = []
    for name, typ in dec.items():
        if act.get(name) != typ:
            out.append((name, typ, act.get(name)))
    for name, typ in act.items():
        if name not in dec:
            out.append((name, None, typ))
    return out
