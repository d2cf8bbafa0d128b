-- Adjusted returns of whichever asset carried the most reused ticker on each date.
WITH pick AS (
  SELECT upper(trim(ticker)) AS t FROM security_names GROUP BY 1 ORDER BY count(DISTINCT asset_id) DESC, 1 LIMIT 1
),
d AS (SELECT DISTINCT * FROM security_daily WHERE exchange_code IN (1, 2, 3) AND date >= DATE '1950-01-01'),
dl AS (SELECT DISTINCT * FROM delistings),
n AS (SELECT DISTINCT * FROM security_names WHERE upper(trim(ticker)) = (SELECT t FROM pick)),
j AS (
  SELECT d.asset_id, d.date, n.ticker, n.company_name, d.price,
    CASE WHEN d.ret > -1 AND dl.dlret >= -1 THEN (1 + d.ret) * (1 + dl.dlret) - 1
         WHEN d.ret > -1 THEN d.ret WHEN dl.dlret >= -1 THEN dl.dlret END AS returns_total
  FROM d JOIN n ON d.asset_id = n.asset_id AND d.date BETWEEN n.valid_from AND n.valid_to
  LEFT JOIN dl ON d.asset_id = dl.asset_id AND d.date = dl.date
)
SELECT asset_id, date, ticker, company_name, returns_total,
       CASE WHEN returns_total > -1 THEN ln(1 + returns_total) END AS log_return_total, price
FROM j
