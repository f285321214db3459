"""Reference SQL (DuckDB dialect) for the data-quality reports. Scores are
rounded in integer hundredths, halves away from zero."""

from __future__ import annotations

from arrcraft.config import DEFAULT_CONFIG
from arrcraft.operators.arr_sql import with_models
from arrcraft.operators.quality import coverage_note

_cfg = DEFAULT_CONFIG


def _score(num: str, den: str) -> str:
    return (f"CASE WHEN ({den}) = 0 THEN CAST(100 AS DECIMAL(5, 2)) ELSE CAST(CAST((CAST({num} AS HUGEINT) * 20000 "
            f"+ ({den})) // (2 * ({den})) AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(5, 2)) END")


def _nulls(cols: list[str]) -> str:
    return " + ".join(f"CASE WHEN {c} IS NULL THEN 1 ELSE 0 END" for c in cols)


_SUB_REQ = ["subscription_id", "account_id", "contract_id", "subscription_status", "start_date", "end_date", "currency"]
_LINE_REQ = ["subscription_line_id", "subscription_id", "product_id", "line_start_date", "line_end_date",
             "billing_interval_months", "quantity", "list_unit_price", "net_amount_per_period"]


def _completeness(model: str, table: str, req: list[str]) -> str:
    k = len(req)
    return f"""
SELECT 'Record Completeness' AS quality_dimension, '{model}' AS source_model,
       CAST(n AS BIGINT) AS total_records, CAST({k} AS BIGINT) AS required_fields_checked,
       CAST(m AS BIGINT) AS missing_required_values,
       {_score(f'n * {k} - m', f'n * {k}')} AS completeness_score,
       CASE WHEN m = 0 THEN 'pass' ELSE 'fail' END AS quality_status
FROM (SELECT count(*) AS n, SUM({_nulls(req)}) AS m FROM {table})"""


DQ_COMPLETENESS_SQL = (_completeness("subscriptions", "subscriptions", _SUB_REQ) + "\nUNION ALL\n"
                       + _completeness("subscription_lines", "subscription_lines", _LINE_REQ))

_C = ["invalid_date_ranges", "invalid_billing_intervals", "invalid_quantities", "invalid_prices",
      "invalid_discounts", "invalid_currency_records", "invalid_status_records"]


def _validity(model: str, table: str, rules: dict[str, str]) -> str:
    k = len(rules)
    cols = ", ".join(
        f"CAST(SUM(CASE WHEN {rules[c]} THEN 1 ELSE 0 END) AS BIGINT) AS {c}" if c in rules
        else f"CAST(0 AS BIGINT) AS {c}" for c in _C)
    total = " + ".join(_C)
    return f"""
SELECT 'Value Validity' AS quality_dimension, '{model}' AS source_model, total_records, {", ".join(_C)},
       {_score(f'total_records * {k} - ({total})', f'total_records * {k}')} AS validity_score,
       CASE WHEN ({total}) = 0 THEN 'pass' ELSE 'fail' END AS quality_status
FROM (SELECT CAST(count(*) AS BIGINT) AS total_records, {cols} FROM {table})"""


DQ_VALIDITY_SQL = _validity("subscriptions", "subscriptions", {
    "invalid_date_ranges": "start_date > end_date",
    "invalid_currency_records": f"currency <> '{_cfg.currency}'",
    "invalid_status_records": "subscription_status NOT IN ('active', 'cancelled', 'expired', 'paused')",
}) + "\nUNION ALL\n" + _validity("subscription_lines", "subscription_lines", {
    "invalid_date_ranges": "line_start_date > line_end_date",
    "invalid_billing_intervals": "billing_interval_months <= 0",
    "invalid_quantities": "quantity <= 0",
    "invalid_prices": "list_unit_price < 0 OR net_amount_per_period < 0",
    "invalid_discounts": "discount_percent < 0 OR discount_percent > 100",
})

_ENTITIES = [("accounts", "accounts", "account_id"), ("subscriptions", "subscriptions", "subscription_id"),
             ("subscription_lines", "subscription_lines", "subscription_line_id"),
             ("products", "products", "product_id"), ("contracts", "contracts", "contract_id"),
             ("orders", "order_headers", "order_id"), ("order_lines", "order_lines", "order_line_id")]

DQ_DUPLICATES_SQL = "\nUNION ALL\n".join(f"""
SELECT 'Duplicate Risk' AS quality_dimension, '{e}' AS entity_name, n AS total_records, u AS unique_ids,
       n - u AS duplicate_records, {_score('u', 'n')} AS uniqueness_pct,
       CASE WHEN n = u THEN 'pass' ELSE 'fail' END AS quality_status
FROM (SELECT CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT {c}) AS BIGINT) AS u FROM {t})"""
                                         for e, t, c in _ENTITIES)

_EDGES = [
    ("subscription_lines_to_subscriptions", "subscription_lines", "subscription_id", "subscriptions", "subscription_id"),
    ("subscription_lines_to_products", "subscription_lines", "product_id", "products", "product_id"),
    ("subscriptions_to_accounts", "subscriptions", "account_id", "accounts", "account_id"),
    ("subscriptions_to_contracts", "subscriptions", "contract_id", "contracts", "contract_id"),
    ("order_lines_to_subscription_lines", "order_lines", "subscription_line_id", "subscription_lines", "subscription_line_id"),
    ("order_lines_to_products", "order_lines", "product_id", "products", "product_id"),
    ("contracts_to_accounts", "contracts", "account_id", "accounts", "account_id"),
]

DQ_REFERENTIAL_INTEGRITY_SQL = "\nUNION ALL\n".join(f"""
SELECT 'Referential Integrity' AS quality_dimension, '{r}' AS relationship_name, '{ct}' AS child_model,
       '{pt}' AS parent_model, CAST(o AS BIGINT) AS orphan_records,
       CASE WHEN o = 0 THEN 'pass' ELSE 'fail' END AS integrity_status
FROM (SELECT count(*) AS o FROM {ct} c WHERE NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pc} = c.{cc}))"""
                                                    for r, ct, cc, pt, pc in _EDGES)

DQ_COVERAGE_SQL = with_models(f"""
SELECT 'Freshness/Coverage' AS quality_dimension, 'arr_fixture_business_dates' AS dataset,
  CASE WHEN s_lo IS NULL THEN l_lo WHEN l_lo IS NULL THEN s_lo ELSE least(s_lo, l_lo) END AS earliest_business_date,
  CASE WHEN s_hi IS NULL THEN l_hi WHEN l_hi IS NULL THEN s_hi ELSE greatest(s_hi, l_hi) END AS latest_business_date,
  latest_snapshot_date,
  CASE WHEN s_lo <= DATE '{_cfg.reporting_start}' AND has_end THEN 'pass' ELSE 'fail' END AS coverage_status,
  '{coverage_note(_cfg)}' AS notes
FROM (SELECT (SELECT min(start_date) FROM subscriptions) AS s_lo, (SELECT max(end_date) FROM subscriptions) AS s_hi,
             (SELECT min(line_start_date) FROM subscription_lines) AS l_lo,
             (SELECT max(line_end_date) FROM subscription_lines) AS l_hi,
             (SELECT max(snapshot_date) FROM snap) AS latest_snapshot_date,
             EXISTS (SELECT 1 FROM snap WHERE snapshot_date = DATE '{_cfg.reporting_end}') AS has_end)""")

DATA_QUALITY_REPORT_SQL = with_models(f"""
, st AS (
  SELECT 'Completeness' AS quality_area, quality_status AS s FROM ({DQ_COMPLETENESS_SQL})
  UNION ALL SELECT 'Validity', quality_status FROM ({DQ_VALIDITY_SQL})
  UNION ALL SELECT 'Duplicates', quality_status FROM ({DQ_DUPLICATES_SQL})
  UNION ALL SELECT 'Referential Integrity', integrity_status FROM ({DQ_REFERENTIAL_INTEGRITY_SQL})
  UNION ALL SELECT 'Freshness/Coverage', CASE WHEN (SELECT min(start_date) FROM subscriptions) <= DATE '{_cfg.reporting_start}'
     AND EXISTS (SELECT 1 FROM snap WHERE snapshot_date = DATE '{_cfg.reporting_end}') THEN 'pass' ELSE 'fail' END)
SELECT quality_area, CAST(count(*) AS BIGINT) AS total_checks,
  CAST(count(*) FILTER (WHERE s = 'pass') AS BIGINT) AS passing_checks,
  CAST(count(*) FILTER (WHERE s = 'warn') AS BIGINT) AS warning_checks,
  CAST(count(*) FILTER (WHERE s = 'fail') AS BIGINT) AS failing_checks,
  {_score("count(*) FILTER (WHERE s = 'pass')", "count(*)")} AS quality_score,
  CASE WHEN count(*) FILTER (WHERE s = 'fail') > 0 THEN 'fail'
       WHEN count(*) FILTER (WHERE s = 'warn') > 0 THEN 'warn' ELSE 'pass' END AS quality_status
FROM st GROUP BY 1""")
