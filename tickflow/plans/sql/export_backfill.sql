-- Every successful nightly export run with the fact rows of its 24 hours.
WITH runs AS (
    SELECT run_key, started_at AS as_of FROM dag_runs
    WHERE dag_id = 'recent_export_nightly' AND state = 'success' AND started_at IS NOT NULL
)
SELECT r.run_key, strftime(r.as_of AT TIME ZONE 'UTC', 'processed/%Y/%m/%d') AS export_key,
       m.id, m.symbol, m.price, m.previous_close, m.change_pct, m.volume, m.market_cap, m.event_time, m.source
FROM runs r JOIN stock_metrics m
  ON m.processed_at >= r.as_of - INTERVAL 24 HOURS AND m.processed_at <= r.as_of
