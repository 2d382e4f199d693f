-- Ticks whose window ended at least 30 s before the newest event time seen at an earlier broker time.
WITH payload AS (
    SELECT topic, "partition", "offset", "timestamp" AS kafka_ts, TRY(decode(value)) AS text FROM tick_envelopes
), parsed AS (
    SELECT topic, "partition", "offset", kafka_ts,
           json_extract_string(text, '$.symbol') AS symbol,
           TRY(CAST(json_extract_string(text, '$.timestamp') AS TIMESTAMPTZ)) AS event_time
    FROM payload WHERE json_valid(text) AND json_type(text) = 'OBJECT'
), timed AS (
    SELECT *, max(event_time) OVER (ORDER BY epoch_us(kafka_ts)
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
    FROM parsed WHERE event_time IS NOT NULL
)
SELECT topic, "partition", "offset", symbol, event_time, kafka_ts,
       (epoch_us(m) - epoch_us(event_time)) / 1e6 AS lag_seconds
FROM timed
WHERE m IS NOT NULL
  AND epoch_us(date_trunc('minute', event_time AT TIME ZONE 'UTC')) + 60000000 <= epoch_us(m) - 30000000
