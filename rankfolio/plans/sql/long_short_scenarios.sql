-- Long/short report for four (benchmark, short weight) settings, one row each.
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
  WHERE date > DATE '2000-01-01'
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
scenarios AS (
  SELECT CAST(sid AS DOUBLE) AS sid, benchmark, kind, CAST(sw AS DOUBLE) AS sw
  FROM (VALUES (0, 'VW_ALL', 'index', -1.0), (1, 'ZMK', 'fund', -1.0), (2, 'ZMK', 'fund', -0.2), (3, 'ZMK', 'fund', 0.0))
       v(sid, benchmark, kind, sw)
),
book AS (
  SELECT s.sid AS lo, s.sid AS hi, w.month, w.asset_id,
         sum(CASE WHEN w.lo = 90 THEN 1.0 ELSE s.sw END * w.weight) AS weight
  FROM weights w, scenarios s WHERE (w.lo = 90 AND w.hi = 100) OR (w.lo = 0 AND w.hi = 10)
  GROUP BY ALL HAVING sum(CASE WHEN w.lo = 90 THEN 1.0 ELSE s.sw END * w.weight) <> 0
),
one_band AS (SELECT sid AS lo, sid AS hi FROM scenarios),
formation AS (SELECT month, lead(month) OVER (ORDER BY month) AS held FROM (SELECT DISTINCT month FROM eligible)),
held AS (SELECT w.lo, w.hi, f.held AS month, w.asset_id, w.weight
         FROM book w JOIN formation f USING (month) WHERE f.held IS NOT NULL),
per_band AS (
  SELECT h.lo, h.hi, h.month, sum(coalesce(h.weight * (exp(p.log_return) - 1), 0)) AS r,
         count(*) FILTER (WHERE h.weight <> 0) AS k
  FROM held h LEFT JOIN panel p ON p.asset_id = h.asset_id AND p.month = h.month GROUP BY ALL
),
months AS (SELECT last_day(make_date(CAST(m // 12 AS INT), CAST(m % 12 + 1 AS INT), 1)) AS month
           FROM (SELECT unnest(range(lo, hi + 1)) AS m FROM cal)),
full_grid AS (
  SELECT b.lo, b.hi, mo.month, coalesce(pb.r, 0) AS r, coalesce(pb.k, 0) AS k
  FROM one_band b CROSS JOIN months mo LEFT JOIN per_band pb ON pb.lo = b.lo AND pb.hi = b.hi AND pb.month = mo.month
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
peaks AS (
  SELECT *, max(wealth) OVER (PARTITION BY lo ORDER BY month ROWS UNBOUNDED PRECEDING) AS peak
  FROM (SELECT *, product(1 + portfolio_simple_return) OVER (PARTITION BY lo ORDER BY month ROWS UNBOUNDED PRECEDING)
               AS wealth FROM perf)
),
abs_agg AS (
  SELECT lo, count(portfolio_simple_return) AS n_periods, product(1 + portfolio_simple_return) AS growth,
         stddev_samp(portfolio_simple_return) * sqrt(12) AS annual_volatility,
         min(CASE WHEN peak <> 0 THEN wealth / peak - 1 END) AS max_drawdown
  FROM peaks GROUP BY lo
),
abs_stats AS (
  SELECT *, CASE WHEN growth >= 0 THEN pow(growth, 12.0 / n_periods) - 1 END AS annual_return FROM abs_agg
),
idx_daily AS (
  SELECT 'VW_ALL' AS benchmark, 'index' AS kind, date,
         CASE WHEN simple_return > -1 THEN ln(1 + simple_return) END AS lr
  FROM index_daily WHERE index_code = 'VW_ALL'
),
fund AS (SELECT * FROM fund_bars WHERE ticker = 'ZMK'),
fund_has AS (SELECT bool_or(adj_close IS NOT NULL) AS has_adj FROM fund),
fund_p AS (SELECT f.date, CASE WHEN h.has_adj THEN f.adj_close ELSE f.close END AS price FROM fund f, fund_has h),
fund_k AS (SELECT * FROM (SELECT CAST(date AS DATE) AS day, price,
                                 row_number() OVER (PARTITION BY CAST(date AS DATE) ORDER BY date, price NULLS LAST) AS rn
                          FROM fund_p) WHERE rn = 1),
fund_r AS (SELECT day, price, lag(price) OVER (ORDER BY day) AS prev FROM fund_k),
fund_daily AS (
  SELECT 'ZMK' AS benchmark, 'fund' AS kind, day AS date,
         CASE WHEN price IS NOT NULL AND prev IS NOT NULL AND prev <> 0 AND price / prev - 1 > -1
              THEN ln(price / prev) END AS lr
  FROM fund_r
),
bdaily AS (SELECT * FROM idx_daily UNION ALL SELECT * FROM fund_daily),
bsum AS (
  SELECT benchmark, kind, year(date) * 12 + month(date) - 1 AS m, sum(lr) AS v
  FROM bdaily WHERE date > DATE '2000-01-01' GROUP BY ALL
),
bspan AS (SELECT benchmark, kind, min(m) AS lo_m, max(m) AS hi_m FROM bsum GROUP BY ALL),
bgrid AS (SELECT benchmark, kind, unnest(range(lo_m, hi_m + 1)) AS m FROM bspan),
bench AS (
  SELECT g.benchmark, g.kind, last_day(make_date(CAST(g.m // 12 AS INT), CAST(g.m % 12 + 1 AS INT), 1)) AS month,
         exp(coalesce(s.v, 0)) - 1 AS b
  FROM bgrid g LEFT JOIN bsum s USING (benchmark, kind, m)
),
aligned AS (
  SELECT p.lo, p.portfolio_simple_return AS s, bench.b
  FROM perf p JOIN scenarios sc ON sc.sid = p.lo
  JOIN bench ON bench.benchmark = sc.benchmark AND bench.kind = sc.kind AND bench.month = p.month
  WHERE p.portfolio_simple_return IS NOT NULL AND bench.b IS NOT NULL
),
rel AS (
  SELECT lo, count(*) AS n_aligned, avg(s) AS ms, avg(b) AS mb, covar_samp(s, b) AS cov, var_samp(b) AS vb,
         var_samp(s) AS vs, stddev_samp(s - b) * sqrt(12) AS te
  FROM aligned GROUP BY lo
),
rel2 AS (
  SELECT *, pow(1 + ms, 12) - 1 AS strategy_ann, pow(1 + mb, 12) - 1 AS benchmark_ann,
         CASE WHEN vb = 0 THEN 0.0 ELSE cov / vb END AS beta
  FROM rel WHERE n_aligned >= 2
)
SELECT sc.benchmark, 90.0 AS long_lo, 100.0 AS long_hi, 0.0 AS short_lo, 10.0 AS short_hi, 1.0 AS long_weight,
       sc.sw AS short_weight, a.n_periods, a.annual_return, a.annual_volatility,
       CASE WHEN a.annual_return IS NULL OR a.annual_volatility IS NULL THEN NULL
            WHEN a.annual_volatility = 0 THEN 0.0 ELSE a.annual_return / a.annual_volatility END AS sharpe,
       a.max_drawdown, coalesce(r.n_aligned, 0) AS n_aligned, r.beta,
       CASE WHEN r.vb > 0 AND r.vs > 0 THEN r.cov / sqrt(r.vb * r.vs) END AS correlation,
       r.strategy_ann, r.benchmark_ann, r.strategy_ann - r.beta * r.benchmark_ann AS alpha, r.te AS tracking_error,
       CASE WHEN r.te = 0 THEN 0.0 ELSE (r.strategy_ann - r.benchmark_ann) / r.te END AS information_ratio
FROM abs_stats a JOIN scenarios sc ON sc.sid = a.lo LEFT JOIN rel2 r ON r.lo = a.lo
