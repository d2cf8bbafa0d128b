-- Index rows as benchmark returns for the default range.
SELECT date, index_code AS benchmark_name, simple_return,
       CASE WHEN simple_return > -1 THEN ln(1 + simple_return) END AS log_return
FROM index_daily
WHERE index_code = 'VW_ALL' AND date >= DATE '1900-01-01' AND date < DATE '2100-01-01'
