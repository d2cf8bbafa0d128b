-- Name-history rows valid on the as-of date.
SELECT DISTINCT * FROM security_names WHERE valid_from <= DATE '2025-12-31' AND DATE '2025-12-31' <= valid_to
