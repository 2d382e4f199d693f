-- Fact rows with a negative volume.
SELECT 'volume_positive' AS "check", CAST(count(*) FILTER (WHERE volume < 0) AS VARCHAR) AS value,
       CASE WHEN count(*) FILTER (WHERE volume < 0) = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       'All volumes non-negative' AS msg
FROM stock_metrics
