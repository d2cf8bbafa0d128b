-- Daily returns from the first-fetched daily bars, adjusted close with a per-chunk close fallback.
WITH d AS (SELECT * FROM price_bars WHERE bar_interval = '1d'),
flag AS (SELECT ticker, fetched_at, chunk, bool_or(adj_close IS NOT NULL) AS has_adj FROM d GROUP BY ALL),
priced AS (SELECT d.*, CASE WHEN f.has_adj THEN d.adj_close ELSE d.close END AS price
           FROM d JOIN flag f USING (ticker, fetched_at, chunk)),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at, chunk) AS rn
                        FROM priced) WHERE rn = 1),
lagged AS (SELECT ticker, date, price, lag(price) OVER (PARTITION BY ticker ORDER BY date) AS prev FROM kept)
SELECT ticker, date, price,
       CASE WHEN price > 0 AND prev > 0 THEN price / prev - 1 END AS daily_return,
       CASE WHEN price > 0 AND prev > 0 THEN ln(price / prev) END AS log_return
FROM lagged
