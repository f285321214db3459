"""Reference SQL (DuckDB dialect) for the ARR models, written the plain way:
a range join of lines to the month-end calendar and a dense account x month
grid for movements. It states what the Spark operators must return, so tests
compare the two over the same tables (registered as views by name).

Money is kept exact: a line's annual value is computed in integer cents and
rounded half away from zero, as Spark's decimal arithmetic does.
"""

from __future__ import annotations

from arrcraft.config import DEFAULT_CONFIG, ArrConfig


def month_ends_sql(cfg: ArrConfig = DEFAULT_CONFIG) -> str:
    first, last = cfg.first_month_end, cfg.last_month_end
    return (
        "SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS snapshot_date "
        f"FROM generate_series(DATE '{first.replace(day=1)}', DATE '{last.replace(day=1)}', "
        "INTERVAL 1 MONTH) AS t(m)"
    )


def arr_lines_sql(cfg: ArrConfig = DEFAULT_CONFIG) -> str:
    return f"""
SELECT
  l.subscription_line_id, l.subscription_id, s.account_id, s.contract_id, l.product_id,
  p.product_name, p.product_family, p.charge_type, l.prior_subscription_line_id,
  l.amendment_action, l.line_start_date, l.line_end_date, l.billing_interval_months,
  l.quantity, l.list_unit_price, l.discount_percent, l.net_amount_per_period,
  s.subscription_status, s.start_date AS subscription_start_date,
  s.end_date AS subscription_end_date, s.currency,
  (p.is_arr_eligible AND s.currency = '{cfg.currency}') AS is_arr_eligible,
  CASE
    WHEN (p.is_arr_eligible AND s.currency = '{cfg.currency}') THEN
      CASE WHEN l.billing_interval_months = 0 THEN NULL ELSE
        CAST(
          CAST(sign(CAST(l.net_amount_per_period * 100 AS BIGINT)) * sign(l.billing_interval_months)
               * ((abs(CAST(l.net_amount_per_period * 100 AS BIGINT)) * 24 + abs(l.billing_interval_months))
                  // (2 * abs(l.billing_interval_months))) AS DECIMAL(18, 0)) * 0.01
        AS DECIMAL(18, 2))
      END
    ELSE CAST(0 AS DECIMAL(18, 2))
  END AS line_arr
FROM subscription_lines l
JOIN products p ON l.product_id = p.product_id
JOIN subscriptions s ON l.subscription_id = s.subscription_id
"""


def active_line_months_sql(cfg: ArrConfig = DEFAULT_CONFIG) -> str:
    return f"""
WITH arr_lines AS ({arr_lines_sql(cfg)}),
month_ends AS ({month_ends_sql(cfg)})
SELECT d.snapshot_date, l.subscription_line_id, l.subscription_id, l.account_id,
       l.product_family, l.line_arr,
       (d.snapshot_date >= DATE '{cfg.policy_date}'
        AND (l.subscription_status IS NULL OR l.subscription_status = 'paused')) AS policy_excluded
FROM arr_lines l
JOIN month_ends d
  ON d.snapshot_date BETWEEN l.subscription_start_date AND l.subscription_end_date
 AND d.snapshot_date BETWEEN l.line_start_date AND l.line_end_date
WHERE l.is_arr_eligible
"""


def arr_snapshot_sql(cfg: ArrConfig = DEFAULT_CONFIG) -> str:
    return f"""
WITH active AS ({active_line_months_sql(cfg)})
SELECT snapshot_date, account_id, subscription_id, product_family,
       CAST(SUM(line_arr) AS DECIMAL(18, 2)) AS ending_arr
FROM active
WHERE NOT policy_excluded
GROUP BY snapshot_date, account_id, subscription_id, product_family
"""


def arr_movements_sql(cfg: ArrConfig = DEFAULT_CONFIG) -> str:
    return f"""
WITH snap AS ({arr_snapshot_sql(cfg)}),
month_ends AS ({month_ends_sql(cfg)}),
bal AS (
  SELECT account_id, snapshot_date, SUM(ending_arr) AS b FROM snap GROUP BY account_id, snapshot_date
),
acc AS (SELECT DISTINCT account_id FROM accounts),
grid AS (
  SELECT a.account_id, d.snapshot_date, COALESCE(bal.b, 0) AS e
  FROM acc a CROSS JOIN month_ends d
  LEFT JOIN bal ON bal.account_id = a.account_id AND bal.snapshot_date = d.snapshot_date
),
hist AS (
  SELECT account_id, snapshot_date, e,
    COALESCE(LAG(e) OVER (PARTITION BY account_id ORDER BY snapshot_date), 0) AS b,
    COALESCE(MAX(e) OVER (PARTITION BY account_id ORDER BY snapshot_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS h
  FROM grid
),
labelled AS (
  SELECT *, CASE
      WHEN b = 0 AND e > 0 AND h > 0 THEN 'reactivation'
      WHEN b = 0 AND e > 0 THEN 'new'
      WHEN b > 0 AND e = 0 THEN 'churn'
      WHEN e > b THEN 'expansion'
      WHEN e < b THEN 'contraction'
    END AS movement_type
  FROM hist
)
SELECT snapshot_date, account_id,
       CAST(b AS DECIMAL(18, 2)) AS beginning_arr,
       CAST(e AS DECIMAL(18, 2)) AS ending_arr,
       CAST(e - b AS DECIMAL(18, 2)) AS movement_amount,
       movement_type
FROM labelled
WHERE movement_type IS NOT NULL AND snapshot_date >= DATE '{cfg.reporting_start}'
"""


def arr_over_time_sql(cfg: ArrConfig = DEFAULT_CONFIG) -> str:
    return f"""
WITH snap AS ({arr_snapshot_sql(cfg)})
SELECT snapshot_date, CAST(SUM(ending_arr) AS DECIMAL(18, 2)) AS ending_arr
FROM snap GROUP BY snapshot_date
"""


def base_ctes(cfg: ArrConfig = DEFAULT_CONFIG) -> str:
    """The ARR models as named CTEs: arr_lines, month_ends, active (eligible
    line x month-end pairs with the policy flag), snap, balances (dense, known
    accounts only) and movements."""
    return f"""
arr_lines AS ({arr_lines_sql(cfg)}),
month_ends AS ({month_ends_sql(cfg)}),
active AS (
  SELECT d.snapshot_date, l.*,
         (d.snapshot_date >= DATE '{cfg.policy_date}'
          AND (l.subscription_status IS NULL OR l.subscription_status = 'paused')) AS policy_excluded
  FROM arr_lines l
  JOIN month_ends d
    ON d.snapshot_date BETWEEN l.subscription_start_date AND l.subscription_end_date
   AND d.snapshot_date BETWEEN l.line_start_date AND l.line_end_date
  WHERE l.is_arr_eligible
),
snap AS (
  SELECT snapshot_date, account_id, subscription_id, product_family,
         CAST(SUM(line_arr) AS DECIMAL(18, 2)) AS ending_arr
  FROM active WHERE NOT policy_excluded
  GROUP BY snapshot_date, account_id, subscription_id, product_family
),
balances AS (
  SELECT a.account_id, d.snapshot_date, COALESCE(b.b, 0) AS e
  FROM (SELECT DISTINCT account_id FROM accounts) a CROSS JOIN month_ends d
  LEFT JOIN (SELECT account_id, snapshot_date, SUM(ending_arr) AS b FROM snap
             GROUP BY account_id, snapshot_date) b
    ON b.account_id = a.account_id AND b.snapshot_date = d.snapshot_date
),
hist AS (
  SELECT account_id, snapshot_date, e,
    COALESCE(LAG(e) OVER (PARTITION BY account_id ORDER BY snapshot_date), 0) AS b,
    COALESCE(MAX(e) OVER (PARTITION BY account_id ORDER BY snapshot_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS h
  FROM balances
),
movements AS (
  SELECT snapshot_date, account_id,
         CAST(b AS DECIMAL(18, 2)) AS beginning_arr, CAST(e AS DECIMAL(18, 2)) AS ending_arr,
         CAST(e - b AS DECIMAL(18, 2)) AS movement_amount,
         CASE
           WHEN b = 0 AND e > 0 AND h > 0 THEN 'reactivation'
           WHEN b = 0 AND e > 0 THEN 'new'
           WHEN b > 0 AND e = 0 THEN 'churn'
           WHEN e > b THEN 'expansion'
           WHEN e < b THEN 'contraction'
         END AS movement_type
  FROM hist
  WHERE snapshot_date >= DATE '{cfg.reporting_start}' AND e <> b
)"""


def with_models(select: str, cfg: ArrConfig = DEFAULT_CONFIG) -> str:
    """``select`` over the ARR models named in :func:`base_ctes`."""
    return f"WITH {base_ctes(cfg)}\n{select}"


ARR_LINES_SQL = arr_lines_sql()
ARR_SNAPSHOT_SQL = arr_snapshot_sql()
ARR_MOVEMENTS_SQL = arr_movements_sql()
ARR_OVER_TIME_SQL = arr_over_time_sql()
