-- Investable assets per formation month: lagged 12-1 signal, age and price gates.
WITH adjusted AS (
  SELECT d.asset_id, d.date, d.ret, d.price,
    CASE WHEN d.ret > -1 AND dl.dlret >= -1 THEN (1 + d.ret) * (1 + dl.dlret) - 1
         WHEN d.ret > -1 THEN d.ret
         WHEN dl.dlret >= -1 THEN dl.dlret END AS returns_total
  FROM (SELECT DISTINCT * FROM security_daily WHERE exchange_code IN (1, 2, 3) AND date >= DATE '1950-01-01') d
  LEFT JOIN (SELECT DISTINCT * FROM delistings) dl ON d.asset_id = dl.asset_id AND d.date = dl.date
),
daily AS (
  SELECT *, CASE WHEN returns_total > -1 THEN ln(1 + returns_total) END AS lr FROM adjusted
  WHERE date > DATE '1970-01-01'
),
mo AS (
  SELECT asset_id, year(date) * 12 + month(date) - 1 AS m, sum(lr) AS lr,
         arg_max(abs(price), date) FILTER (WHERE price IS NOT NULL) AS lp, min(date) AS fd
  FROM daily GROUP BY ALL
),
cal AS (SELECT min(m) AS lo, max(m) AS hi FROM mo),
firsts AS (SELECT asset_id, min(fd) AS first_listed, min(m) AS m0 FROM mo GROUP BY ALL),
grid AS (SELECT f.asset_id, f.first_listed, unnest(range(f.m0, cal.hi + 1)) AS m FROM firsts f, cal),
filled AS (
  SELECT g.asset_id, g.m, g.first_listed, mo.lr,
         last_value(mo.lp IGNORE NULLS) OVER (PARTITION BY g.asset_id ORDER BY g.m
                                              RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS month_price
  FROM grid g LEFT JOIN mo USING (asset_id, m)
),
panel AS (
  SELECT asset_id, m, last_day(make_date(CAST(m // 12 AS INT), CAST(m % 12 + 1 AS INT), 1)) AS month,
         lr AS log_return, month_price, first_listed
  FROM filled WHERE lr IS NOT NULL OR month_price IS NOT NULL
),
signal AS (
  SELECT *, CASE WHEN count(log_return) OVER w12 = 12
                 THEN sum(log_return) OVER w12 - coalesce(sum(log_return) OVER w1, 0) END AS signal
  FROM panel
  WINDOW w12 AS (PARTITION BY asset_id ORDER BY m RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING),
         w1 AS (PARTITION BY asset_id ORDER BY m RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
),
eligible AS (
  SELECT *, count(*) OVER (PARTITION BY month) AS n_eligible,
         row_number() OVER (PARTITION BY month ORDER BY round(signal, 10), asset_id) - 1 AS rnk
  FROM signal
  WHERE signal IS NOT NULL AND first_listed <= month - INTERVAL 60 MONTH
    AND month_price IS NOT NULL AND month_price >= 5.0
)
SELECT asset_id, month, signal, month_price, n_eligible FROM eligible
