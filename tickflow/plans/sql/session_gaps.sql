-- Per (symbol, UTC day): session minutes (13:30-20:00) with a stored bar and the longest run without one; active symbols also where they have none.
WITH minutes AS (
    SELECT DISTINCT symbol,
           date_trunc('day', event_time AT TIME ZONE 'UTC') AS trade_date,
           hour(event_time AT TIME ZONE 'UTC') * 60 + minute(event_time AT TIME ZONE 'UTC') AS m
    FROM stock_metrics
    WHERE symbol IS NOT NULL
      AND hour(event_time AT TIME ZONE 'UTC') * 60 + minute(event_time AT TIME ZONE 'UTC') BETWEEN 810 AND 1199
), gaps AS (
    SELECT *, m - coalesce(lag(m) OVER (PARTITION BY symbol, trade_date ORDER BY m), 809) - 1 AS gap
    FROM minutes
), per_day AS (
    SELECT symbol, trade_date, count(*) AS bar_minutes, max(gap) AS inner_gap, min(m) AS first_m, max(m) AS last_m
    FROM gaps GROUP BY symbol, trade_date
)
SELECT symbol, trade_date, bar_minutes, 390 - bar_minutes AS missing_minutes,
       greatest(inner_gap, 1199 - last_m) AS longest_gap_minutes,
       trade_date + to_minutes(CAST(first_m AS BIGINT)) AS first_bar,
       trade_date + to_minutes(CAST(last_m AS BIGINT)) AS last_bar
FROM per_day
UNION ALL
SELECT u.symbol, d.trade_date, 0, 390, 390, NULL, NULL
FROM (SELECT DISTINCT symbol FROM symbol_universe WHERE active AND symbol IS NOT NULL) u, (SELECT DISTINCT trade_date FROM per_day) d
WHERE NOT EXISTS (SELECT 1 FROM per_day p WHERE p.symbol = u.symbol AND p.trade_date = d.trade_date)
