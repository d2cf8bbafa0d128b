-- Geometric annual return, volatility, Sharpe and maximum drawdown per decile.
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
),
bands AS (SELECT CAST(10 * i AS DOUBLE) AS lo, CAST(10 * i + 10 AS DOUBLE) AS hi FROM range(10) t(i)),
edges AS (
  SELECT e.*, b.lo, b.hi, floor(b.lo * e.n_eligible / 100) AS s0, floor(b.hi * e.n_eligible / 100) AS e0
  FROM eligible e, bands b
),
weights AS (
  SELECT lo, hi, month, asset_id, m,
         1.0 / (CASE WHEN s0 = e0 AND e0 < n_eligible THEN s0 + 1 ELSE e0 END - s0) AS weight, n_eligible
  FROM edges
  WHERE rnk >= s0 AND rnk < CASE WHEN s0 = e0 AND e0 < n_eligible THEN s0 + 1 ELSE e0 END
),
formation AS (SELECT month, lead(month) OVER (ORDER BY month) AS held FROM (SELECT DISTINCT month FROM eligible)),
held AS (SELECT w.lo, w.hi, f.held AS month, w.asset_id, w.weight
         FROM weights w JOIN formation f USING (month) WHERE f.held IS NOT NULL),
per_band AS (
  SELECT h.lo, h.hi, h.month, sum(coalesce(h.weight * (exp(p.log_return) - 1), 0)) AS r,
         count(*) FILTER (WHERE h.weight <> 0) AS k
  FROM held h LEFT JOIN panel p ON p.asset_id = h.asset_id AND p.month = h.month GROUP BY ALL
),
months AS (SELECT last_day(make_date(CAST(m // 12 AS INT), CAST(m % 12 + 1 AS INT), 1)) AS month
           FROM (SELECT unnest(range(lo, hi + 1)) AS m FROM cal)),
full_grid AS (
  SELECT b.lo, b.hi, mo.month, coalesce(pb.r, 0) AS r, coalesce(pb.k, 0) AS k
  FROM bands b CROSS JOIN months mo LEFT JOIN per_band pb ON pb.lo = b.lo AND pb.hi = b.hi AND pb.month = mo.month
),
trimmed AS (
  SELECT * FROM (SELECT *, min(month) FILTER (WHERE r <> 0) OVER (PARTITION BY lo, hi) AS first_trade FROM full_grid)
  WHERE first_trade IS NULL OR month >= first_trade
),
logged AS (SELECT *, CASE WHEN r > -1 THEN ln(1 + r) END AS lg FROM trimmed),
cum AS (SELECT *, sum(lg) OVER (PARTITION BY lo, hi ORDER BY month ROWS UNBOUNDED PRECEDING) AS c FROM logged),
perf AS (SELECT lo, hi, month, r AS portfolio_simple_return, lg AS portfolio_log_return,
       CASE WHEN lg IS NOT NULL THEN c END AS cumulative_log_return,
       100 * exp(CASE WHEN lg IS NOT NULL THEN c END) AS index_level, k AS num_holdings
FROM cum
),
drawdown AS (
  SELECT lo, hi, month, portfolio_simple_return,
         product(1 + portfolio_simple_return) OVER w AS wealth
  FROM perf WINDOW w AS (PARTITION BY lo, hi ORDER BY month ROWS UNBOUNDED PRECEDING)
),
peaks AS (SELECT *, max(wealth) OVER (PARTITION BY lo, hi ORDER BY month ROWS UNBOUNDED PRECEDING) AS peak FROM drawdown),
agg AS (
  SELECT lo, hi, count(portfolio_simple_return) AS n_periods,
         product(1 + portfolio_simple_return) AS growth,
         stddev_samp(portfolio_simple_return) * sqrt(12) AS annual_volatility,
         min(CASE WHEN peak <> 0 THEN wealth / peak - 1 END) AS max_drawdown
  FROM peaks GROUP BY ALL
),
ann AS (SELECT *, CASE WHEN growth >= 0 THEN pow(growth, 12.0 / n_periods) - 1 END AS annual_return FROM agg)
SELECT lo, hi, n_periods, annual_return, annual_volatility,
       CASE WHEN annual_return IS NULL OR annual_volatility IS NULL THEN NULL
            WHEN annual_volatility = 0 THEN 0.0 ELSE annual_return / annual_volatility END AS sharpe,
       max_drawdown
FROM ann
