-- Fund daily returns: adjusted close if the fund has any, earliest bar per date, smaller price on ties.
WITH f AS (SELECT * FROM fund_bars WHERE ticker = 'ZMK'),
has AS (SELECT bool_or(adj_close IS NOT NULL) AS has_adj FROM f),
p AS (SELECT f.date, CASE WHEN has.has_adj THEN f.adj_close ELSE f.close END AS price FROM f, has),
k AS (SELECT * FROM (SELECT CAST(date AS DATE) AS day, price,
                            row_number() OVER (PARTITION BY CAST(date AS DATE) ORDER BY date, price NULLS LAST) AS rn
                     FROM p) WHERE rn = 1),
r AS (SELECT day, price, lag(price) OVER (ORDER BY day) AS prev FROM k),
s AS (SELECT day, CASE WHEN price IS NOT NULL AND prev IS NOT NULL AND prev <> 0 THEN price / prev - 1 END AS sr FROM r)
SELECT day AS date, 'ZMK' AS benchmark_name, sr AS simple_return, CASE WHEN sr > -1 THEN ln(1 + sr) END AS log_return
FROM s
