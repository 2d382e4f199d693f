-- Quote polls whose symbol exactly equals an active universe symbol.
SELECT symbol, last_price, previous_close, three_month_average_volume, market_cap, quoted_at
FROM quote_polls
WHERE symbol IN (SELECT symbol FROM symbol_universe WHERE active)
