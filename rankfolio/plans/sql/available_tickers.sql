-- Tickers with bars, their distinct bar count and first and last bar.
SELECT ticker, count(DISTINCT (date, bar_interval)) AS n_bars, min(date) AS first_date, max(date) AS last_date
FROM price_bars GROUP BY ticker
