-- Monthly index log and simple returns after the start date, empty months 0.
WITH d AS (
  SELECT date, CASE WHEN simple_return > -1 THEN ln(1 + simple_return) END AS lr
  FROM index_daily WHERE index_code = 'VW_ALL' AND date > DATE '1970-01-01'
),
s AS (SELECT year(date) * 12 + month(date) - 1 AS m, sum(lr) AS v FROM d GROUP BY ALL),
g AS (SELECT unnest(range(min(m), max(m) + 1)) AS m FROM s),
f AS (SELECT g.m, coalesce(s.v, 0) AS log_return FROM g LEFT JOIN s USING (m))
SELECT last_day(make_date(CAST(m // 12 AS INT), CAST(m % 12 + 1 AS INT), 1)) AS month, log_return,
       exp(log_return) - 1 AS simple_return
FROM f
