-- First and last adjusted date per asset after the research start.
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
)
SELECT asset_id, min(date) AS first_listed, max(date) AS last_date, count(DISTINCT date) AS n_days
FROM adjusted_log WHERE date > DATE '1970-01-01' GROUP BY asset_id
