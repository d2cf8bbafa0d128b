-- One request per symbol from epoch 0 to 2026-01-01 (no start given).
SELECT DISTINCT trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS ticker, 0 AS chunk, CAST(0 AS BIGINT) AS period1,
       CAST(epoch(TIMESTAMP '2026-01-01 00:00:00') AS BIGINT) AS period2
FROM symbol_lines WHERE trim(line, ' ' || chr(9) || chr(13) || chr(10)) <> ''
