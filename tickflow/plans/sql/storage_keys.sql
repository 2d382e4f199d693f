-- Dated storage prefixes of each fact row's processing time (UTC).
SELECT id,
       strftime(processed_at AT TIME ZONE 'UTC', 'raw/%Y/%m/%d') AS raw_key,
       strftime(processed_at AT TIME ZONE 'UTC', 'processed/%Y/%m/%d') AS processed_key,
       strftime(processed_at AT TIME ZONE 'UTC', 'dq_reports/ge_%Y%m%d_%H%M%S') AS suite_key,
       strftime(processed_at AT TIME ZONE 'UTC', 'dq_reports/%Y/%m/%d/%H%M') AS gate_key
FROM stock_metrics
