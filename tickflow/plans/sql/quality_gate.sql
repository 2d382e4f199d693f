-- The hourly gate at 2026-03-27 22:00 UTC.
WITH counts AS (
    SELECT count(*) AS total_rows,
           count(*) FILTER (WHERE symbol IS NULL) AS nulls,
           count(*) FILTER (WHERE price <= 0 OR price > 100000) AS bad,
           (epoch_us(TIMESTAMPTZ '2026-03-27 22:00:00+00') - epoch_us(max(processed_at))) / 3.6e9 AS hours
    FROM stock_metrics
), listed AS (
    SELECT total_rows,
           list_filter([CASE WHEN nulls > 0 THEN 'NULL symbols: ' || nulls END,
                        CASE WHEN bad > 0 THEN 'Bad prices: ' || bad END,
                        CASE WHEN hours > 2 THEN printf('Stale data: last record %.1fh ago', round(hours, 1)) END],
                       lambda x: x IS NOT NULL) AS errors
    FROM counts
)
SELECT total_rows, errors, CASE WHEN len(errors) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM listed
