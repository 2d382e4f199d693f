-- The stored fact table as stored.
SELECT id, symbol, price, previous_close, change_pct, volume, market_cap, event_time, processed_at, source
FROM stock_metrics
