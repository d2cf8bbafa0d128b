-- Assets trading on the three main exchanges with first and last date.
SELECT asset_id, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS n_days
FROM security_daily WHERE exchange_code IN (1, 2, 3) GROUP BY asset_id
