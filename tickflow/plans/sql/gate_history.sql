-- The gate replayed at the start of every gate run over the rows stored by then.
WITH runs AS (
    SELECT run_key, started_at AS as_of FROM dag_runs
    WHERE dag_id = 'quality_gate_hourly' AND started_at IS NOT NULL
), counts AS (
    SELECT r.run_key,
           count(m.id) AS total_rows,
           count(m.id) FILTER (WHERE m.symbol IS NULL) AS nulls,
           count(m.id) FILTER (WHERE m.price <= 0 OR m.price > 100000) AS bad,
           (epoch_us(r.as_of) - epoch_us(max(m.processed_at))) / 3.6e9 AS hours
    FROM runs r LEFT JOIN stock_metrics m ON m.processed_at <= r.as_of
    GROUP BY r.run_key, r.as_of
), listed AS (
    SELECT run_key, total_rows,
           list_filter([CASE WHEN nulls > 0 THEN 'NULL symbols: ' || nulls END,
                        CASE WHEN bad > 0 THEN 'Bad prices: ' || bad END,
                        CASE WHEN hours > 2 THEN printf('Stale data: last record %.1fh ago', round(hours, 1)) END],
                       lambda x: x IS NOT NULL) AS errors
    FROM counts
)
SELECT run_key, total_rows, errors, CASE WHEN len(errors) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM listed
