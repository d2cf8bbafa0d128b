-- Current fetch status per ticker: any success wins, latest failure text kept.
SELECT ticker,
       CASE WHEN bool_or(outcome = 'loaded') THEN 'loaded' ELSE 'failed' END AS status,
       arg_max(error, (logged_at, error)) FILTER (WHERE outcome = 'failed') AS last_error,
       min(logged_at) AS first_logged_at, max(logged_at) AS last_logged_at,
       count(DISTINCT (outcome, logged_at)) AS attempts
FROM fetch_log GROUP BY ticker
