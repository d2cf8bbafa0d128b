-- Every bar of every parseable payload, by position in the first result's timestamp array.
WITH p AS (
  SELECT ticker, chunk, fetched_at, body FROM chart_payloads
  WHERE trim(body) <> '' AND json_valid(body)
    AND coalesce(json_type(body, '$.chart.error'), 'NULL') = 'NULL'
    AND json_array_length(body, '$.chart.result') > 0
    AND json_array_length(body, '$.chart.result[0].timestamp') > 0
),
pos AS (
  SELECT *, unnest(range(CAST(json_array_length(body, '$.chart.result[0].timestamp') AS BIGINT))) AS pos FROM p
),
v AS (
  SELECT ticker, chunk, fetched_at, pos,
    CAST(json_extract(body, '$.chart.result[0].timestamp[' || pos || ']') AS BIGINT) AS ts,
    CAST(json_extract(body, '$.chart.result[0].indicators.quote[0].open[' || pos || ']') AS DOUBLE) AS open,
    CAST(json_extract(body, '$.chart.result[0].indicators.quote[0].high[' || pos || ']') AS DOUBLE) AS high,
    CAST(json_extract(body, '$.chart.result[0].indicators.quote[0].low[' || pos || ']') AS DOUBLE) AS low,
    CAST(json_extract(body, '$.chart.result[0].indicators.quote[0].close[' || pos || ']') AS DOUBLE) AS close,
    CAST(json_extract(body, '$.chart.result[0].indicators.quote[0].volume[' || pos || ']') AS BIGINT) AS volume,
    coalesce(json_array_length(body, '$.chart.result[0].indicators.adjclose[0].adjclose'), 0) > 0 AS has_adj,
    CAST(json_extract(body, '$.chart.result[0].indicators.adjclose[0].adjclose[' || pos || ']') AS DOUBLE) AS adj
  FROM pos
)
SELECT ticker, chunk, fetched_at, CAST(pos AS INTEGER) AS pos, make_timestamp(ts * 1000000) AS date,
       open, high, low, close, volume, CASE WHEN has_adj THEN adj ELSE close END AS adj_close
FROM v
