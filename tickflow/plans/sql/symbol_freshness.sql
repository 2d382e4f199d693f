-- Each active symbol's fact rows, newest times and staleness at 2026-03-27 22:00 UTC.
WITH active AS (
    SELECT DISTINCT symbol FROM symbol_universe WHERE active
), per_symbol AS (
    SELECT symbol, count(*) AS n, max(event_time) AS last_event_time, max(processed_at) AS last_processed_at
    FROM stock_metrics GROUP BY symbol
)
SELECT a.symbol, coalesce(p.n, 0) AS "rows", p.last_event_time, p.last_processed_at,
       (epoch_us(TIMESTAMPTZ '2026-03-27 22:00:00+00') - epoch_us(p.last_processed_at)) / 3.6e9 AS hours_since,
       p.last_processed_at IS NULL
         OR (epoch_us(TIMESTAMPTZ '2026-03-27 22:00:00+00') - epoch_us(p.last_processed_at)) / 3.6e9 > 2 AS stale
FROM active a LEFT JOIN per_symbol p ON a.symbol = p.symbol
