-- Fact rows with a price and a symbol, labelled up, down or flat.
SELECT id, symbol, price, previous_close, change_pct, volume, market_cap, event_time, processed_at, source,
       CASE WHEN change_pct > 0 THEN 'up' WHEN change_pct < 0 THEN 'down' ELSE 'flat' END AS direction
FROM stock_metrics
WHERE price IS NOT NULL AND symbol IS NOT NULL
