"""Reference SQL (DuckDB dialect) for the metric queries and the policy
analysis, over the models of :mod:`arrcraft.operators.arr_sql`."""

from __future__ import annotations

from arrcraft.config import DEFAULT_CONFIG
from arrcraft.operators.arr_sql import with_models

M = "CAST({} AS DECIMAL(18, 2))"
_cfg = DEFAULT_CONFIG


def _sum(col: str = "ending_arr") -> str:
    return M.format(f"SUM({col})")


ACCOUNT_DIMENSION_SQL = "SELECT account_id, account_name, segment, region FROM accounts"

ARR_BY_ACCOUNT_SQL = with_models(
    f"SELECT snapshot_date, account_id, {_sum()} AS ending_arr FROM snap GROUP BY ALL")

ARR_BY_SUBSCRIPTION_SQL = with_models(
    f"SELECT snapshot_date, subscription_id, {_sum()} AS ending_arr FROM snap GROUP BY ALL")

ARR_BY_PRODUCT_FAMILY_SQL = with_models(
    f"SELECT snapshot_date, product_family, {_sum()} AS ending_arr FROM snap GROUP BY ALL")

ARR_BY_SEGMENT_SQL = with_models(
    f"SELECT s.snapshot_date, a.segment, {_sum('s.ending_arr')} AS ending_arr "
    "FROM snap s JOIN accounts a ON s.account_id = a.account_id GROUP BY ALL")

ARR_BY_REGION_FAMILY_SQL = with_models(
    f"SELECT s.snapshot_date, a.region, s.product_family, {_sum('s.ending_arr')} AS ending_arr "
    "FROM snap s JOIN accounts a ON s.account_id = a.account_id GROUP BY ALL")

ARR_BY_SEGMENT_REGION_SQL = with_models(
    f"SELECT s.snapshot_date, a.segment, a.region, {_sum('s.ending_arr')} AS ending_arr "
    "FROM snap s JOIN accounts a ON s.account_id = a.account_id GROUP BY ALL")

ARR_LATEST_TOTAL_SQL = with_models(
    f"SELECT snapshot_date, {_sum()} AS ending_arr FROM snap "
    "WHERE snapshot_date = (SELECT max(snapshot_date) FROM snap) GROUP BY snapshot_date")

LATEST_ARR_BY_SEGMENT_SQL = with_models(
    f"SELECT a.segment, {_sum('s.ending_arr')} AS ending_arr "
    "FROM snap s JOIN accounts a ON s.account_id = a.account_id "
    "WHERE s.snapshot_date = (SELECT max(snapshot_date) FROM snap) GROUP BY ALL")


def _period_end_sql(part: str, name: str) -> str:
    return with_models(f"""
, per AS (SELECT CAST(last_day(date_trunc('{part}', snapshot_date) + INTERVAL {'2' if part == 'quarter' else '11'} MONTH) AS DATE) AS {name},
               max(snapshot_date) AS snapshot_date FROM snap GROUP BY 1)
SELECT p.{name}, p.snapshot_date, {_sum('s.ending_arr')} AS ending_arr
FROM per p JOIN snap s ON s.snapshot_date = p.snapshot_date GROUP BY ALL""").replace("\n, per AS", ", per AS")


ARR_PERIOD_END_BY_QUARTER_SQL = _period_end_sql("quarter", "quarter_end")
ARR_PERIOD_END_BY_YEAR_SQL = _period_end_sql("year", "year_end")

NET_MOVEMENT_BY_QUARTER_SQL = with_models(
    "SELECT CAST(last_day(date_trunc('quarter', snapshot_date) + INTERVAL 2 MONTH) AS DATE) AS quarter_end, "
    f"{_sum('movement_amount')} AS net_arr_movement FROM movements GROUP BY 1")

NET_MOVEMENT_BY_SEGMENT_SQL = with_models(
    f"SELECT m.snapshot_date, a.segment, {_sum('m.movement_amount')} AS net_arr_movement "
    "FROM movements m JOIN accounts a ON m.account_id = a.account_id GROUP BY ALL")

MOVEMENT_BY_TYPE_SQL = with_models(
    f"SELECT snapshot_date, movement_type, {_sum('movement_amount')} AS net_arr_movement "
    "FROM movements GROUP BY ALL")

MOVEMENT_COUNTS_BY_TYPE_SQL = with_models(
    "SELECT snapshot_date, movement_type, CAST(count(*) AS BIGINT) AS account_count FROM movements GROUP BY ALL")

ARR_BRIDGE_SQL = with_models(f"""
, tot AS (SELECT snapshot_date, SUM(e) AS e FROM balances GROUP BY 1),
  tt AS (SELECT snapshot_date, movement_type, SUM(movement_amount) AS m FROM movements GROUP BY ALL)
SELECT d.snapshot_date,
  {M.format("COALESCE(prev.e, 0)")} AS beginning_arr,
  {M.format("COALESCE((SELECT m FROM tt WHERE tt.snapshot_date = d.snapshot_date AND movement_type = 'new'), 0)")} AS new_arr,
  {M.format("COALESCE((SELECT m FROM tt WHERE tt.snapshot_date = d.snapshot_date AND movement_type = 'expansion'), 0)")} AS expansion_arr,
  {M.format("COALESCE((SELECT m FROM tt WHERE tt.snapshot_date = d.snapshot_date AND movement_type = 'reactivation'), 0)")} AS reactivation_arr,
  {M.format("COALESCE((SELECT m FROM tt WHERE tt.snapshot_date = d.snapshot_date AND movement_type = 'contraction'), 0)")} AS contraction_arr,
  {M.format("COALESCE((SELECT m FROM tt WHERE tt.snapshot_date = d.snapshot_date AND movement_type = 'churn'), 0)")} AS churn_arr,
  {M.format("COALESCE(cur.e, 0)")} AS ending_arr
FROM month_ends d
LEFT JOIN tot cur ON cur.snapshot_date = d.snapshot_date
LEFT JOIN tot prev ON prev.snapshot_date = CAST(last_day(d.snapshot_date - INTERVAL 1 MONTH) AS DATE)
WHERE d.snapshot_date >= DATE '{_cfg.reporting_start}'""").replace("\n, tot AS", ", tot AS")

QUARTERLY_ARR_AND_NET_MOVEMENT_SQL = with_models(f"""
, per AS (SELECT CAST(last_day(date_trunc('quarter', snapshot_date) + INTERVAL 2 MONTH) AS DATE) AS quarter_end,
               max(snapshot_date) AS snapshot_date FROM snap GROUP BY 1),
  arr AS (SELECT p.quarter_end, SUM(s.ending_arr) AS ending_arr FROM per p JOIN snap s
          ON s.snapshot_date = p.snapshot_date GROUP BY 1),
  mov AS (SELECT CAST(last_day(date_trunc('quarter', snapshot_date) + INTERVAL 2 MONTH) AS DATE) AS quarter_end,
                 SUM(movement_amount) AS m FROM movements GROUP BY 1)
SELECT COALESCE(arr.quarter_end, mov.quarter_end) AS quarter_end,
       {M.format("arr.ending_arr")} AS ending_arr, {M.format("mov.m")} AS net_arr_movement
FROM arr FULL JOIN mov ON arr.quarter_end = mov.quarter_end""").replace("\n, per AS", ", per AS")

SNAPSHOT_ENTITY_KEYS_SQL = with_models(
    "SELECT *, CAST(snapshot_date AS VARCHAR) || '|' || account_id || '|' || subscription_id || '|' "
    "|| product_family AS arr_snapshot_key FROM snap")

MOVEMENT_ENTITY_KEYS_SQL = with_models(
    "SELECT *, CAST(snapshot_date AS VARCHAR) || '|' || account_id AS arr_movement_key FROM movements")

ARR_BEFORE_POLICY_SQL = with_models(
    f"SELECT snapshot_date, {_sum('line_arr')} AS ending_arr_before_policy FROM active GROUP BY 1")

POLICY_CHANGE_IMPACT_SQL = with_models(f"""
, before AS (SELECT snapshot_date, SUM(line_arr) AS b FROM active GROUP BY 1),
  after AS (SELECT snapshot_date, SUM(ending_arr) AS a FROM snap GROUP BY 1)
SELECT COALESCE(before.snapshot_date, after.snapshot_date) AS snapshot_date,
       {M.format("before.b")} AS ending_arr_before_policy, {M.format("after.a")} AS ending_arr_after_policy,
       {M.format("before.b - after.a")} AS policy_impact_amount
FROM before FULL JOIN after ON before.snapshot_date = after.snapshot_date""").replace("\n, before AS", ", before AS")

POLICY_IMPACT_BY_ACCOUNT_SQL = with_models(
    f"SELECT snapshot_date, account_id, {_sum('line_arr')} AS removed_arr FROM active "
    f"WHERE snapshot_date >= DATE '{_cfg.policy_date}' "
    "AND (subscription_status IS NULL OR subscription_status = 'paused') GROUP BY ALL")

EXCLUDED_LINES_SQL = with_models(
    "SELECT subscription_line_id, product_family, charge_type, is_arr_eligible, line_arr "
    "FROM arr_lines WHERE is_arr_eligible = false")

ACTIVE_LINE_MONTHS_SQL = with_models(
    "SELECT snapshot_date, subscription_line_id, subscription_id, account_id, product_family, line_arr "
    "FROM active WHERE NOT policy_excluded")

TOP_ACCOUNTS_BY_LATEST_ARR_SQL = with_models("""
, acc AS (SELECT account_id, SUM(ending_arr) AS ending_arr FROM snap
          WHERE snapshot_date = (SELECT max(snapshot_date) FROM snap) GROUP BY 1),
  ok AS (SELECT * FROM acc WHERE account_id IS NOT NULL AND ending_arr IS NOT NULL),
  r AS (SELECT account_id, ending_arr, CAST(rank() OVER (ORDER BY ending_arr DESC) AS INTEGER) AS arr_rank FROM ok)
SELECT account_id, CAST(ending_arr AS DECIMAL(18, 2)) AS ending_arr, arr_rank FROM r WHERE arr_rank <= 10"""
).replace("\n, acc AS", ", acc AS")

ACTIVE_ACCOUNT_COUNTS_SQL = with_models("""
, acc AS (SELECT snapshot_date, account_id, SUM(ending_arr) AS e FROM snap GROUP BY ALL)
SELECT snapshot_date, CAST(count(DISTINCT CASE WHEN e > 0 THEN account_id END) AS BIGINT) AS active_accounts
FROM acc GROUP BY 1""").replace("\n, acc AS", ", acc AS")

NET_REVENUE_RETENTION_SQL = with_models(f"""
, pairs AS (
  SELECT cur.snapshot_date, p.e AS sb, cur.e AS nb
  FROM balances cur JOIN balances p
    ON p.account_id = cur.account_id
   AND p.snapshot_date = CAST(last_day(cur.snapshot_date - INTERVAL 12 MONTH) AS DATE)
  WHERE cur.snapshot_date >= DATE '{_cfg.reporting_start}' AND p.e > 0)
SELECT snapshot_date, CAST(count(*) AS BIGINT) AS cohort_accounts,
       {M.format("SUM(sb)")} AS starting_arr, {M.format("SUM(nb)")} AS retained_arr,
       CAST(SUM(nb) AS DOUBLE) / CAST(SUM(sb) AS DOUBLE) AS nrr,
       CAST(SUM(least(nb, sb)) AS DOUBLE) / CAST(SUM(sb) AS DOUBLE) AS grr
FROM pairs GROUP BY 1""").replace("\n, pairs AS", ", pairs AS")

NET_REVENUE_RETENTION_BY_SEGMENT_SQL = with_models(f"""
, pairs AS (
  SELECT cur.snapshot_date, cur.account_id, p.e AS sb, cur.e AS nb
  FROM balances cur JOIN balances p
    ON p.account_id = cur.account_id
   AND p.snapshot_date = CAST(last_day(cur.snapshot_date - INTERVAL 12 MONTH) AS DATE)
  WHERE cur.snapshot_date >= DATE '{_cfg.reporting_start}' AND p.e > 0)
SELECT snapshot_date, a.segment, CAST(count(*) AS BIGINT) AS cohort_accounts,
       {M.format("SUM(sb)")} AS starting_arr, {M.format("SUM(nb)")} AS retained_arr,
       CAST(SUM(nb) AS DOUBLE) / CAST(SUM(sb) AS DOUBLE) AS nrr,
       CAST(SUM(least(nb, sb)) AS DOUBLE) / CAST(SUM(sb) AS DOUBLE) AS grr
FROM pairs JOIN accounts a ON a.account_id = pairs.account_id GROUP BY 1, 2""").replace("\n, pairs AS", ", pairs AS")
