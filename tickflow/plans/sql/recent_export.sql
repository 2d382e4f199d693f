-- Fact rows processed since 2026-03-26 22:00 UTC, event time as ISO text, in export order.
SELECT symbol, price, previous_close, change_pct, volume, market_cap,
       CASE WHEN epoch_us(event_time) % 1000000 = 0
            THEN strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(event_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') END AS event_time,
       source
FROM stock_metrics
WHERE processed_at >= TIMESTAMPTZ '2026-03-26 22:00:00+00'
ORDER BY stock_metrics.event_time ASC NULLS LAST, symbol ASC NULLS LAST
