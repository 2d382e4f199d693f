-- The latest stored snapshot of each (symbol, minute): newest processed_at, then greatest id.
SELECT id, symbol, price, previous_close, change_pct, volume, market_cap, event_time, processed_at, source
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, event_time ORDER BY processed_at DESC, id DESC) AS rn
    FROM stock_metrics
) ranked
WHERE rn = 1
