-- Number of fact rows, at least ten to pass.
SELECT 'min_row_count' AS "check", CAST(count(*) AS VARCHAR) AS value,
       CASE WHEN count(*) >= 10 THEN 'PASS' ELSE 'FAIL' END AS status,
       'At least 10 rows in table' AS msg
FROM stock_metrics
