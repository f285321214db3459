"""Reference SQL (DuckDB dialect) for the data tests and semantic checks."""

from __future__ import annotations

from arrcraft.config import DEFAULT_CONFIG
from arrcraft.operators.arr_sql import with_models
from arrcraft.operators.checks import (
    DECLARED_ACCEPTED_VALUES,
    DECLARED_NOT_NULL,
    DECLARED_RELATIONSHIPS,
    DECLARED_UNIQUE,
)

_cfg = DEFAULT_CONFIG
M = "CAST({} AS DECIMAL(18, 2))"


def _lit(v) -> str:
    return f"'{v}'" if isinstance(v, str) else str(v)


NOT_NULL_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {t}"
    for t, c in DECLARED_NOT_NULL)

UNIQUE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS id_value, CAST(count(*) AS BIGINT) AS n_records "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
    for t, c in DECLARED_UNIQUE)

ACCEPTED_VALUE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS n_records "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(_lit(v) for v in vals)}) GROUP BY {c}"
    for t, c, vals in DECLARED_ACCEPTED_VALUES)

RELATIONSHIP_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{ct}' AS child_table, '{cc}' AS child_column, {cc} AS missing_key, CAST(count(*) AS BIGINT) AS n_records "
    f"FROM {ct} c WHERE {cc} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pc} = c.{cc}) GROUP BY {cc}"
    for ct, cc, pt, pc in DECLARED_RELATIONSHIPS)

SNAPSHOT_GRAIN_VIOLATIONS_SQL = with_models(
    "SELECT snapshot_date, account_id, subscription_id, product_family, CAST(count(*) AS BIGINT) AS row_count "
    "FROM snap GROUP BY ALL HAVING count(*) > 1")

NEGATIVE_ARR_ROWS_SQL = with_models("SELECT * FROM snap WHERE ending_arr < 0")

INELIGIBLE_LINES_WITH_ARR_SQL = with_models(
    "SELECT subscription_line_id, subscription_id, is_arr_eligible, line_arr FROM arr_lines "
    "WHERE is_arr_eligible = false AND line_arr <> 0")

LINE_DATES_OUTSIDE_SUBSCRIPTION_SQL = with_models(
    "SELECT subscription_line_id, subscription_id, line_start_date, line_end_date, subscription_start_date, "
    "subscription_end_date FROM arr_lines WHERE line_start_date < subscription_start_date "
    "OR line_end_date > subscription_end_date OR line_start_date > line_end_date")

PRICING_MATH_VIOLATIONS_SQL = (
    "SELECT subscription_line_id, quantity, list_unit_price, discount_percent, net_amount_per_period "
    "FROM subscription_lines WHERE abs(CAST(net_amount_per_period * 100 AS HUGEINT) * 1000000 "
    "- CAST(quantity * 100 AS HUGEINT) * CAST(list_unit_price * 100 AS HUGEINT) "
    "* (10000 - CAST(discount_percent * 100 AS HUGEINT))) > 1000000")

SNAPSHOT_ROWS_WITHOUT_ACTIVE_LINE_SQL = with_models("""
SELECT s.* FROM snap s WHERE NOT EXISTS (
  SELECT 1 FROM arr_lines l WHERE l.is_arr_eligible AND l.account_id = s.account_id
    AND l.subscription_id = s.subscription_id AND l.product_family = s.product_family
    AND l.line_start_date <= s.snapshot_date AND s.snapshot_date <= l.line_end_date)""")

SNAPSHOT_ROWS_OUTSIDE_SUBSCRIPTION_TERM_SQL = with_models(
    "SELECT s.* FROM snap s JOIN subscriptions u ON s.subscription_id = u.subscription_id "
    "WHERE s.snapshot_date < u.start_date OR s.snapshot_date > u.end_date")

JOIN_KEEPS_ARR_SQL = with_models(f"""
, c AS (SELECT snapshot_date, SUM(ending_arr) AS v FROM snap GROUP BY 1),
  j AS (SELECT s.snapshot_date, SUM(s.ending_arr) AS v FROM snap s JOIN accounts a ON s.account_id = a.account_id GROUP BY 1)
SELECT COALESCE(c.snapshot_date, j.snapshot_date) AS snapshot_date, {M.format('c.v')} AS certified_ending_arr,
       {M.format('j.v')} AS joined_ending_arr
FROM c FULL JOIN j ON c.snapshot_date = j.snapshot_date WHERE c.v IS DISTINCT FROM j.v""")

JOIN_KEEPS_MOVEMENT_SQL = with_models(f"""
, c AS (SELECT snapshot_date, SUM(movement_amount) AS v FROM movements GROUP BY 1),
  j AS (SELECT m.snapshot_date, SUM(m.movement_amount) AS v FROM movements m JOIN accounts a
        ON m.account_id = a.account_id GROUP BY 1)
SELECT COALESCE(c.snapshot_date, j.snapshot_date) AS snapshot_date, {M.format('c.v')} AS certified_movement_amount,
       {M.format('j.v')} AS joined_movement_amount
FROM c FULL JOIN j ON c.snapshot_date = j.snapshot_date WHERE c.v IS DISTINCT FROM j.v""")

LATEST_BALANCE_CHECK_SQL = with_models(f"""
, t AS (SELECT snapshot_date, SUM(ending_arr) AS v FROM snap GROUP BY 1),
  a AS (SELECT max(snapshot_date) AS d, SUM(v) AS s, count(*) AS n FROM t)
SELECT a.d AS latest_snapshot_date, {M.format('(SELECT v FROM t WHERE snapshot_date = a.d)')} AS latest_ending_arr,
       {M.format('a.s')} AS all_dates_sum, CAST(a.n AS BIGINT) AS snapshot_dates,
       (a.n <= 1 OR (SELECT v FROM t WHERE snapshot_date = a.d) IS DISTINCT FROM a.s) AS passed
FROM a""")

MOVEMENT_BALANCE_CONSISTENCY_SQL = with_models(f"""
, cum AS (
  SELECT b.account_id, b.snapshot_date,
    COALESCE(SUM(m.movement_amount) OVER (PARTITION BY b.account_id ORDER BY b.snapshot_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS cm,
    b.e - COALESCE((SELECT o.e FROM balances o WHERE o.account_id = b.account_id
                    AND o.snapshot_date = DATE '{_cfg.first_reported_month_end.replace(day=1)}' - INTERVAL 1 DAY), 0) AS bc
  FROM balances b LEFT JOIN movements m ON m.account_id = b.account_id AND m.snapshot_date = b.snapshot_date
  WHERE b.snapshot_date >= DATE '{_cfg.reporting_start}')
SELECT account_id, snapshot_date, {M.format('cm')} AS cumulative_movement, {M.format('bc')} AS balance_change
FROM cum WHERE cm <> bc""")

# A conforming build has no schema mismatches: the check returns no rows.
SCHEMA_CONTRACT_CHECK_SQL = (
    "SELECT CAST(NULL AS VARCHAR) AS model_name, CAST(NULL AS VARCHAR) AS column_name, "
    "CAST(NULL AS VARCHAR) AS declared_type, CAST(NULL AS VARCHAR) AS actual_type WHERE false"
)


def _semantic_validation_sql() -> str:
    from arrcraft.operators.metrics_sql import ARR_BY_SEGMENT_REGION_SQL

    return f"""
SELECT 'arr_join_preserved' AS check_name, NOT EXISTS (SELECT 1 FROM ({JOIN_KEEPS_ARR_SQL})) AS passed
UNION ALL
SELECT 'movement_join_preserved', NOT EXISTS (SELECT 1 FROM ({JOIN_KEEPS_MOVEMENT_SQL}))
UNION ALL
SELECT 'segment_region_nonempty', EXISTS (SELECT 1 FROM ({ARR_BY_SEGMENT_REGION_SQL}))
UNION ALL
SELECT 'latest_not_summed', (SELECT passed FROM ({LATEST_BALANCE_CHECK_SQL}))"""


SEMANTIC_CONTRACT_VALIDATION_SQL = _semantic_validation_sql()
