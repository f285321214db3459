"""Reference SQL (DuckDB dialect) for :mod:`arrcraft.operators.insights`, over
the models of :mod:`arrcraft.operators.arr_sql`."""

from __future__ import annotations

from arrcraft.config import DEFAULT_CONFIG
from arrcraft.operators.arr_sql import with_models

ARR_CONCENTRATION_SQL = with_models("""
, total AS (SELECT snapshot_date, CAST(SUM(ending_arr) AS DECIMAL(18, 2)) AS ending_arr FROM snap GROUP BY ALL),
ranked AS (
  SELECT snapshot_date, b, row_number() OVER (PARTITION BY snapshot_date ORDER BY b DESC) AS place
  FROM (SELECT snapshot_date, account_id, SUM(ending_arr) AS b FROM snap WHERE account_id IS NOT NULL GROUP BY ALL)
  WHERE b IS NOT NULL
)
SELECT t.snapshot_date, any_value(t.ending_arr) AS ending_arr,
  CAST(COALESCE(SUM(b) FILTER (place <= 1), 0) AS DOUBLE) / NULLIF(any_value(t.ending_arr), 0) AS top_1_share,
  CAST(COALESCE(SUM(b) FILTER (place <= 10), 0) AS DOUBLE) / NULLIF(any_value(t.ending_arr), 0) AS top_10_share,
  CAST(COALESCE(SUM(b) FILTER (place <= 100), 0) AS DOUBLE) / NULLIF(any_value(t.ending_arr), 0) AS top_100_share
FROM total t LEFT JOIN ranked r ON r.snapshot_date = t.snapshot_date GROUP BY t.snapshot_date
""".lstrip())

DISCOUNT_LEAKAGE_SQL = with_models("""
, listed AS (
  SELECT snapshot_date, product_family, line_arr,
    CAST(quantity * 100 AS HUGEINT) * CAST(list_unit_price * 100 AS HUGEINT) * 12 AS n,
    CAST(NULLIF(billing_interval_months, 0) AS HUGEINT) * 100 AS d
  FROM active WHERE NOT policy_excluded
),
valued AS (
  SELECT snapshot_date, product_family, line_arr, sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d))) AS list_cents
  FROM listed WHERE n IS NOT NULL AND d IS NOT NULL AND line_arr IS NOT NULL
),
sums AS (
  SELECT snapshot_date, product_family, CAST(CAST(SUM(list_cents) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2)) AS list_arr,
         CAST(SUM(line_arr) AS DECIMAL(18, 2)) AS net_arr
  FROM valued GROUP BY ALL
)
SELECT *, CAST(list_arr - net_arr AS DECIMAL(18, 2)) AS discount_arr,
  CAST(list_arr - net_arr AS DOUBLE) / NULLIF(CAST(list_arr AS DOUBLE), 0) AS discount_rate
FROM sums
""".lstrip())

SUPERSEDED_LINES_IN_ARR_SQL = with_models("""
, counted AS (SELECT * FROM active WHERE NOT policy_excluded)
SELECT old.snapshot_date, old.subscription_line_id, any_value(new.n) AS replacing_lines,
  CAST(SUM(old.line_arr) AS DECIMAL(18, 2)) AS double_counted_arr
FROM counted old JOIN (
  SELECT snapshot_date, prior_subscription_line_id AS id, COUNT(DISTINCT subscription_line_id) AS n
  FROM counted WHERE prior_subscription_line_id <> subscription_line_id GROUP BY ALL
) new ON new.snapshot_date = old.snapshot_date AND new.id = old.subscription_line_id
GROUP BY ALL
""".lstrip())

COHORT_ARR_RETENTION_SQL = with_models("""
, cohorts AS (SELECT account_id, min(snapshot_date) AS cohort_month FROM balances WHERE e > 0 GROUP BY account_id)
SELECT c.cohort_month, b.snapshot_date, COUNT(*) AS cohort_accounts, COUNT(*) FILTER (b.e > 0) AS active_accounts,
  CAST(SUM(f.e) AS DECIMAL(18, 2)) AS starting_arr, CAST(SUM(b.e) AS DECIMAL(18, 2)) AS ending_arr,
  CAST(SUM(b.e) AS DOUBLE) / CAST(SUM(f.e) AS DOUBLE) AS arr_retention,
  COUNT(*) FILTER (b.e > 0) / COUNT(*) AS account_retention
FROM cohorts c
JOIN balances b ON b.account_id = c.account_id AND b.snapshot_date >= c.cohort_month
JOIN balances f ON f.account_id = c.account_id AND f.snapshot_date = c.cohort_month
GROUP BY ALL
""".lstrip())

ARR_TO_EARNED_REVENUE_SQL = with_models(f"""
, days AS (SELECT CAST(t.d AS DATE) AS d FROM generate_series(DATE '{DEFAULT_CONFIG.history_start}',
                                                              DATE '{DEFAULT_CONFIG.last_month_end}', INTERVAL 1 DAY) AS t(d)),
months AS (
  SELECT m.snapshot_date, l.line_arr, day(m.snapshot_date) AS length,
    (SELECT COUNT(*) FROM days WHERE date_trunc('month', d) = date_trunc('month', m.snapshot_date)
       AND d BETWEEN l.subscription_start_date AND l.subscription_end_date
       AND d BETWEEN l.line_start_date AND l.line_end_date) AS n,
    (m.snapshot_date BETWEEN l.subscription_start_date AND l.subscription_end_date
     AND m.snapshot_date BETWEEN l.line_start_date AND l.line_end_date) AS at_end
  FROM arr_lines l CROSS JOIN month_ends m
  WHERE l.is_arr_eligible AND l.line_arr IS NOT NULL
    AND (m.snapshot_date < DATE '{DEFAULT_CONFIG.policy_date}' OR l.subscription_status <> 'paused')
),
cents AS (
  SELECT snapshot_date, at_end, CAST(line_arr * 100 AS BIGINT) AS c, n, 12 * length AS d FROM months WHERE n > 0
),
valued AS (
  SELECT snapshot_date, at_end, sign(c) * ((2 * abs(c) + 12) // 24) AS monthly, sign(c) * ((2 * abs(c) * n + d) // (2 * d)) AS earned
  FROM cents
)
SELECT snapshot_date,
  CAST(COALESCE(SUM(monthly) FILTER (at_end), 0) * 0.01 AS DECIMAL(18, 2)) AS monthly_arr,
  CAST(COALESCE(SUM(monthly - earned) FILTER (at_end), 0) * 0.01 AS DECIMAL(18, 2)) AS not_earned,
  CAST(COALESCE(SUM(earned) FILTER (NOT at_end), 0) * 0.01 AS DECIMAL(18, 2)) AS ended_lines,
  CAST(SUM(earned) * 0.01 AS DECIMAL(18, 2)) AS earned_revenue
FROM valued GROUP BY snapshot_date
""".lstrip())

ARR_BACKED_BY_ORDERS_SQL = with_models("""
, orders AS (
  SELECT ol.subscription_line_id AS id, bool_or(h.order_status = 'activated') AS activated,
    bool_or(h.order_status = 'activated' AND h.opportunity_id IN (
      SELECT opportunity_id FROM opportunities WHERE stage_name = 'Closed Won')) AS won
  FROM order_lines ol JOIN order_headers h ON h.order_id = ol.order_id GROUP BY ALL
)
SELECT a.snapshot_date,
  CASE WHEN o.won THEN 'won_opportunity' WHEN o.activated THEN 'activated_order'
       WHEN o.id IS NOT NULL THEN 'other_order' ELSE 'no_order' END AS evidence,
  COUNT(DISTINCT a.subscription_line_id) AS lines, CAST(SUM(a.line_arr) AS DECIMAL(18, 2)) AS ending_arr
FROM active a LEFT JOIN orders o ON o.id = a.subscription_line_id
WHERE NOT a.policy_excluded GROUP BY ALL
""".lstrip())
