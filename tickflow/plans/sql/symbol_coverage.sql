-- Distinct symbols of the daily mart, which holds exactly the staged symbols.
SELECT 'symbol_coverage' AS "check", CAST(count(DISTINCT symbol) AS VARCHAR) AS value,
       CASE WHEN count(DISTINCT symbol) >= 40 THEN 'PASS' ELSE 'FAIL' END AS status,
       'At least 40 symbols in mart' AS msg
FROM stock_metrics
WHERE price IS NOT NULL AND symbol IS NOT NULL
