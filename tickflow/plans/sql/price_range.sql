-- Fact rows priced outside (0, 100000]; NaN is out of range, null is not.
SELECT 'price_range' AS "check", CAST(count(*) FILTER (WHERE price <= 0 OR price > 100000) AS VARCHAR) AS value,
       CASE WHEN count(*) FILTER (WHERE price <= 0 OR price > 100000) = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       'All prices in valid range' AS msg
FROM stock_metrics
