"""Reference SQL (DuckDB dialect) for the lineage reports. Chains are
walked with a recursive CTE, one link per step."""

from __future__ import annotations

DROPPED_LINES_SQL = """
SELECT subscription_line_id, subscription_id, product_id,
  CASE WHEN NOT hs AND NOT hp THEN 'missing_both' WHEN NOT hs THEN 'missing_subscription'
       ELSE 'missing_product' END AS reason
FROM (SELECT l.*, EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscription_id = l.subscription_id) AS hs,
             EXISTS (SELECT 1 FROM products p WHERE p.product_id = l.product_id) AS hp
      FROM subscription_lines l)
WHERE NOT hs OR NOT hp"""

FANNED_OUT_LINES_SQL = """
SELECT l.subscription_line_id, l.subscription_id, l.product_id, CAST(s.n * p.n AS BIGINT) AS output_rows
FROM subscription_lines l
JOIN (SELECT subscription_id, count(*) AS n FROM subscriptions GROUP BY 1) s ON s.subscription_id = l.subscription_id
JOIN (SELECT product_id, count(*) AS n FROM products GROUP BY 1) p ON p.product_id = l.product_id
WHERE s.n * p.n > 1"""

BACKDATED_LINE_BOOKINGS_SQL = """
SELECT ol.order_line_id, ol.order_id, ol.subscription_line_id, l.line_start_date, h.effective_date,
  CAST(h.effective_date - l.line_start_date AS INTEGER) AS days_late,
  CAST((SELECT count(*) FROM generate_series(l.line_start_date, h.effective_date - 1, INTERVAL 1 DAY) t(x)
        WHERE CAST(x AS DATE) = last_day(CAST(x AS DATE))) AS INTEGER) AS restated_month_ends
FROM order_lines ol JOIN order_headers h ON ol.order_id = h.order_id
JOIN subscription_lines l ON ol.subscription_line_id = l.subscription_line_id
WHERE h.effective_date > l.line_start_date"""


def chains_sql(table: str, node: str, pointer: str) -> str:
    """(node, root, depth) per distinct node, NULL on a conflicting node or a
    cycle on the walk."""
    return f"""
WITH RECURSIVE per AS (
  SELECT {node} AS id, count(DISTINCT COALESCE({pointer}, chr(0) || 'null')) AS v, max({pointer}) AS ptr
  FROM {table} GROUP BY 1),
walk AS (
  SELECT id AS start, id AS cur, 0 AS depth, [id] AS seen, false AS bad FROM per
  UNION ALL
  SELECT w.start, p2.id, w.depth + 1, list_append(w.seen, p2.id),
         list_contains(w.seen, p2.id)
  FROM walk w JOIN per p ON p.id = w.cur JOIN per p2 ON p2.id = p.ptr
  WHERE NOT w.bad AND p.v = 1 AND p.ptr IS NOT NULL
),
last AS (SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth, bool_or(bad) AS cyc FROM walk GROUP BY 1),
poisoned AS (SELECT DISTINCT w.start FROM walk w JOIN per p ON p.id = w.cur WHERE p.v > 1)
SELECT l.start AS {node},
  CASE WHEN l.cyc OR l.start IN (SELECT start FROM poisoned) THEN NULL ELSE l.cur END AS root,
  CAST(CASE WHEN l.cyc OR l.start IN (SELECT start FROM poisoned) THEN NULL ELSE l.depth END AS INTEGER) AS depth
FROM last l"""


SUBSCRIPTION_RENEWAL_CHAINS_SQL = f"""
WITH c AS ({chains_sql('subscriptions', 'subscription_id', 'renewed_from_subscription_id')}),
o AS (SELECT subscription_id, CASE WHEN count(DISTINCT COALESCE(original_subscription_id, chr(0) || 'null')) = 1
             THEN max(original_subscription_id) END AS original_subscription_id FROM subscriptions GROUP BY 1)
SELECT c.subscription_id, c.root AS chain_root_id, c.depth AS chain_depth, o.original_subscription_id,
       c.root = o.original_subscription_id AS root_matches_original
FROM c JOIN o ON c.subscription_id = o.subscription_id"""

LINE_AMENDMENT_CHAINS_SQL = f"""
WITH c AS ({chains_sql('subscription_lines', 'subscription_line_id', 'prior_subscription_line_id')})
SELECT subscription_line_id, root AS first_line_id, depth AS amendment_depth FROM c"""
