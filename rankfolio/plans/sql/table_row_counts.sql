-- Rows and distinct rows of every landed table.
SELECT 'security_daily' AS table_name, (SELECT count(*) FROM security_daily) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM security_daily)) AS distinct_rows
UNION ALL SELECT 'security_names', (SELECT count(*) FROM security_names), (SELECT count(*) FROM (SELECT DISTINCT * FROM security_names))
UNION ALL SELECT 'delistings', (SELECT count(*) FROM delistings), (SELECT count(*) FROM (SELECT DISTINCT * FROM delistings))
UNION ALL SELECT 'firm_ratios', (SELECT count(*) FROM firm_ratios), (SELECT count(*) FROM (SELECT DISTINCT * FROM firm_ratios))
UNION ALL SELECT 'index_daily', (SELECT count(*) FROM index_daily), (SELECT count(*) FROM (SELECT DISTINCT * FROM index_daily))
UNION ALL SELECT 'fund_bars', (SELECT count(*) FROM fund_bars), (SELECT count(*) FROM (SELECT DISTINCT * FROM fund_bars))
UNION ALL SELECT 'price_bars', (SELECT count(*) FROM price_bars), (SELECT count(*) FROM (SELECT DISTINCT * FROM price_bars))
UNION ALL SELECT 'chart_payloads', (SELECT count(*) FROM chart_payloads), (SELECT count(*) FROM (SELECT DISTINCT * FROM chart_payloads))
UNION ALL SELECT 'symbol_lines', (SELECT count(*) FROM symbol_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM symbol_lines))
UNION ALL SELECT 'fetch_log', (SELECT count(*) FROM fetch_log), (SELECT count(*) FROM (SELECT DISTINCT * FROM fetch_log))
UNION ALL SELECT 'macro_obs', (SELECT count(*) FROM macro_obs), (SELECT count(*) FROM (SELECT DISTINCT * FROM macro_obs))
UNION ALL SELECT 'macro_names', (SELECT count(*) FROM macro_names), (SELECT count(*) FROM (SELECT DISTINCT * FROM macro_names))
