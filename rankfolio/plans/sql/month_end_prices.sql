-- Last non-null price per ticker and month between its first and last bar.
WITH d AS (SELECT * FROM price_bars WHERE bar_interval = '1d'),
flag AS (SELECT ticker, fetched_at, chunk, bool_or(adj_close IS NOT NULL) AS has_adj FROM d GROUP BY ALL),
priced AS (SELECT d.*, CASE WHEN f.has_adj THEN d.adj_close ELSE d.close END AS price
           FROM d JOIN flag f USING (ticker, fetched_at, chunk)),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at, chunk) AS rn
                        FROM priced) WHERE rn = 1),
lagged AS (SELECT ticker, date, price, lag(price) OVER (PARTITION BY ticker ORDER BY date) AS prev FROM kept),
mp AS (SELECT ticker, year(date) * 12 + month(date) - 1 AS m,
              arg_max(price, date) FILTER (WHERE price IS NOT NULL) AS p FROM kept GROUP BY ALL),
span AS (SELECT ticker, min(m) AS lo, max(m) AS hi FROM mp GROUP BY ALL),
grid AS (SELECT ticker, unnest(range(lo, hi + 1)) AS m FROM span)
SELECT g.ticker, last_day(make_date(CAST(g.m // 12 AS INT), CAST(g.m % 12 + 1 AS INT), 1)) AS month, mp.p AS month_price
FROM grid g LEFT JOIN mp USING (ticker, m)
