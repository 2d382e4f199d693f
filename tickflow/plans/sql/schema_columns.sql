-- How many of the four required column names the fact table has.
SELECT 'schema_columns' AS "check", CAST(count(*) AS VARCHAR) AS value,
       CASE WHEN count(*) = 4 THEN 'PASS' ELSE 'FAIL' END AS status,
       'All 4 required columns present' AS msg
FROM information_schema.columns
WHERE table_name = 'stock_metrics' AND column_name IN ('symbol', 'price', 'volume', 'event_time')
