-- Per-asset period sums of adjusted log returns, empty periods inside the span 0.
WITH adjusted AS (
  SELECT d.asset_id, d.date, d.ret, d.price, d.exchange_code, dl.dlret,
    CASE WHEN d.ret > -1 AND dl.dlret >= -1 THEN (1 + d.ret) * (1 + dl.dlret) - 1
         WHEN d.ret > -1 THEN d.ret
         WHEN dl.dlret >= -1 THEN dl.dlret END AS returns_total
  FROM (SELECT DISTINCT * FROM security_daily WHERE exchange_code IN (1, 2, 3) AND date >= DATE '1950-01-01') d
  LEFT JOIN (SELECT DISTINCT * FROM delistings) dl ON d.asset_id = dl.asset_id AND d.date = dl.date
),
adjusted_log AS (
  SELECT *, CASE WHEN returns_total > -1 THEN ln(1 + returns_total) END AS log_return_total FROM adjusted
),
indexed AS (SELECT *, year(date) * 12 + month(date) - 1 AS m FROM adjusted_log),
sums AS (SELECT asset_id, m AS p, coalesce(sum(log_return_total), 0) AS v FROM indexed GROUP BY ALL),
span AS (SELECT asset_id, min(p) AS lo, max(p) AS hi FROM sums GROUP BY ALL),
grid AS (SELECT asset_id, unnest(range(lo, hi + 1, 1)) AS p FROM span)
SELECT g.asset_id, last_day(make_date(CAST(g.p // 12 AS INT), CAST(g.p % 12 + 1 AS INT), 1)) AS period_end,
       coalesce(s.v, 0) AS log_return
FROM grid g LEFT JOIN sums s USING (asset_id, p)
