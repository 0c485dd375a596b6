"""Reference SQL for the catalog queries that look back over stored history.

As in ``catalog_sql``, each constant states for DuckDB what the query of the
same name returns with its default parameters.
"""

from __future__ import annotations

from tickwise.plans.catalog_sql import PREPARED_CTE

BREADTH_INDICATORS_SQL = (
    PREPARED_CTE
    + """, priced AS (
  SELECT code, trade_date, CAST(round(close * 100) AS BIGINT) AS cents
  FROM consolidated
  WHERE trade_status = '交易' AND close IS NOT NULL AND trade_date <= DATE '2024-12-31' AND code IN (SELECT code FROM allowed)
),
looked_back AS (
  SELECT trade_date, cents, count(*) OVER year AS n_year, max(cents) OVER year AS highest, min(cents) OVER year AS lowest,
         count(*) OVER month AS n_month, sum(cents) OVER month AS total
  FROM priced
  WINDOW year AS (PARTITION BY code ORDER BY trade_date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING),
         month AS (PARTITION BY code ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
levels AS (
  SELECT trade_date, count(*) FILTER (WHERE n_year = 250 AND cents > highest) AS new_highs,
         count(*) FILTER (WHERE n_year = 250 AND cents < lowest) AS new_lows,
         avg(CASE WHEN n_month = 20 THEN CASE WHEN cents * 20 > total THEN 1 ELSE 0 END END) AS above_mean
  FROM looked_back GROUP BY trade_date
),
net AS (
  SELECT trade_date, count(*) FILTER (WHERE chg > 0) - count(*) FILTER (WHERE chg < 0) AS net FROM trading GROUP BY trade_date
)
SELECT trade_date, CAST(sum(net) OVER (ORDER BY trade_date) AS BIGINT) AS advance_decline,
       coalesce(new_highs, 0) AS new_highs, coalesce(new_lows, 0) AS new_lows, above_mean
FROM net LEFT JOIN levels USING (trade_date)"""
)

INDUSTRY_INDEX_SQL = (
    PREPARED_CTE
    + """, daily AS (
  SELECT sector, trade_date, count(*) AS members, avg(chg / (close - chg)) AS mean_return
  FROM trading JOIN industry USING (code) WHERE close - chg > 0 GROUP BY sector, trade_date
)
SELECT sector, trade_date, members, mean_return,
       100 * product(1 + mean_return) OVER (PARTITION BY sector ORDER BY trade_date) AS level
FROM daily"""
)

LIMIT_UP_REPORT_HISTORY_SQL = (
    PREPARED_CTE
    + """, ends AS (SELECT DISTINCT trade_date AS window_end FROM consolidated),
windows AS (
  SELECT window_end, code, trade_date, coalesce(limit_flag = 1, false) AS up
  FROM ends JOIN consolidated ON trade_date > window_end - 30 AND trade_date <= window_end
  WHERE code IN (SELECT code FROM allowed)
),
marked AS (
  SELECT *, count(*) FILTER (WHERE up) OVER (PARTITION BY window_end, code) AS ups,
         coalesce(lag(up) OVER near, false) OR coalesce(lead(up) OVER near, false) AS beside
  FROM windows WINDOW near AS (PARTITION BY window_end, code ORDER BY trade_date)
)
SELECT window_end, sector, count(*) AS limit_up_days, count(*) FILTER (WHERE ups = 1) AS single_days,
       count(*) FILTER (WHERE beside) AS streak_days
FROM marked JOIN industry USING (code) WHERE up GROUP BY window_end, sector"""
)

SHARED_LIMIT_UPS_SQL = (
    PREPARED_CTE
    + """, history AS (
  SELECT code, trade_date, limit_flag FROM consolidated
  WHERE trade_date > DATE '2022-12-31' AND trade_date <= DATE '2024-12-31' AND code IN (SELECT code FROM allowed)
),
ups AS (SELECT code, trade_date FROM history WHERE limit_flag = 1),
totals AS (SELECT code, count(*) AS days FROM ups GROUP BY code),
pairs AS (
  SELECT a.code AS code_a, b.code AS code_b, count(*) AS shared_days
  FROM ups a JOIN ups b ON a.trade_date = b.trade_date AND a.code < b.code GROUP BY a.code, b.code HAVING count(*) >= 3
)
SELECT code_a, code_b, a.days AS days_a, b.days AS days_b, shared_days,
       shared_days * (SELECT count(DISTINCT trade_date) FROM history) / (a.days * b.days) AS lift,
       EXISTS (SELECT 1 FROM industry x JOIN industry y ON x.sector = y.sector WHERE x.code = code_a AND y.code = code_b) AS same_industry
FROM pairs JOIN totals a ON a.code = code_a JOIN totals b ON b.code = code_b"""
)
