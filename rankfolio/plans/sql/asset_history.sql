-- Clean bars of ticker ZMK, every interval, first fetch winning.
SELECT ticker, date, bar_interval, open, high, low, close, volume, adj_close, chunk, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date, bar_interval ORDER BY fetched_at, chunk) AS rn
      FROM price_bars WHERE ticker = 'ZMK')
WHERE rn = 1
