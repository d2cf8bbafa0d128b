-- Rows, distinct dates, repeats and NULL returns per asset.
SELECT asset_id, count(*) AS n_rows, count(DISTINCT date) AS n_dates, count(*) - count(DISTINCT date) AS n_repeats,
       count(*) FILTER (WHERE ret IS NULL) AS n_null_ret
FROM security_daily GROUP BY asset_id
