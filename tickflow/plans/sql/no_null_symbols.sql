-- Fact rows with a null symbol.
SELECT 'no_null_symbols' AS "check", CAST(count(*) FILTER (WHERE symbol IS NULL) AS VARCHAR) AS value,
       CASE WHEN count(*) FILTER (WHERE symbol IS NULL) = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       'No null symbols' AS msg
FROM stock_metrics
