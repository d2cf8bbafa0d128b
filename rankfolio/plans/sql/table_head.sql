-- First ten rows of the vendor daily file in key order.
SELECT * FROM security_daily ORDER BY asset_id, date, ret NULLS FIRST, price NULLS FIRST, exchange_code LIMIT 10
