-- The sorted distinct active symbols with the update time.
SELECT list(DISTINCT symbol ORDER BY symbol) AS symbols, '2026-03-27T22:00:00' AS updated
FROM symbol_universe
WHERE active
