-- Same-month reversal ranking held one month, weighted log returns.
WITH d AS (SELECT * FROM price_bars WHERE bar_interval = '1d'),
flag AS (SELECT ticker, fetched_at, chunk, bool_or(adj_close IS NOT NULL) AS has_adj FROM d GROUP BY ALL),
priced AS (SELECT d.*, CASE WHEN f.has_adj THEN d.adj_close ELSE d.close END AS price
           FROM d JOIN flag f USING (ticker, fetched_at, chunk)),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at, chunk) AS rn
                        FROM priced) WHERE rn = 1),
lagged AS (SELECT ticker, date, price, lag(price) OVER (PARTITION BY ticker ORDER BY date) AS prev FROM kept),
r AS (SELECT ticker, date, CASE WHEN price > 0 AND prev > 0 THEN ln(price / prev) END AS lr FROM lagged
      WHERE date > TIMESTAMP '1970-01-01 00:00:00'),
s AS (SELECT ticker, year(date) * 12 + month(date) - 1 AS m, coalesce(sum(lr), 0) AS v FROM r GROUP BY ALL),
cal AS (SELECT unnest(range(min(m), max(m) + 1)) AS m FROM s),
t AS (SELECT DISTINCT ticker FROM s),
panel AS (
  SELECT t.ticker, cal.m, last_day(make_date(CAST(cal.m // 12 AS INT), CAST(cal.m % 12 + 1 AS INT), 1)) AS month,
         coalesce(s.v, 0) AS log_return
  FROM t CROSS JOIN cal LEFT JOIN s ON s.ticker = t.ticker AND s.m = cal.m
),
bands AS (SELECT CAST(10 * i AS DOUBLE) AS lo, CAST(10 * i + 10 AS DOUBLE) AS hi FROM range(10) t(i)),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY m) AS n,
         row_number() OVER (PARTITION BY m ORDER BY round(log_return, 10) DESC NULLS LAST, ticker) - 1 AS rnk
  FROM panel
),
weights AS (
  SELECT b.lo, b.hi, r.m, r.month, r.ticker,
         1.0 / greatest(floor(b.hi * r.n / 100) - floor(b.lo * r.n / 100), 1) AS weight
  FROM ranked r, bands b
  WHERE r.rnk >= floor(b.lo * r.n / 100) AND r.rnk < floor(b.hi * r.n / 100)
),
formation AS (SELECT m, lead(m) OVER (ORDER BY m) AS held FROM (SELECT DISTINCT m FROM ranked)),
held AS (SELECT w.lo, w.hi, f.held AS m, w.ticker, w.weight FROM weights w JOIN formation f USING (m)
         WHERE f.held IS NOT NULL),
per_band AS (SELECT h.lo, h.hi, h.m, sum(h.weight * p.log_return) AS v
             FROM held h LEFT JOIN panel p ON p.ticker = h.ticker AND p.m = h.m GROUP BY ALL),
grid AS (SELECT b.lo, b.hi, c.m, coalesce(pb.v, 0) AS v FROM bands b CROSS JOIN cal c
         LEFT JOIN per_band pb ON pb.lo = b.lo AND pb.hi = b.hi AND pb.m = c.m),
cum AS (SELECT *, sum(v) OVER (PARTITION BY lo, hi ORDER BY m ROWS UNBOUNDED PRECEDING) AS c FROM grid)
SELECT lo, hi, last_day(make_date(CAST(m // 12 AS INT), CAST(m % 12 + 1 AS INT), 1)) AS month,
       v AS portfolio_log_return, c AS cumulative_log_return, 100 * exp(c) AS index_level
FROM cum
