-- Ticks with a readable payload time, their span in seconds and ticks per minute.
WITH payload AS (
    SELECT TRY(decode(value)) AS text FROM tick_envelopes
), timed AS (
    SELECT TRY(CAST(json_extract_string(text, '$.timestamp') AS TIMESTAMPTZ)) AS event_time
    FROM payload WHERE json_valid(text) AND json_type(text) = 'OBJECT'
), span AS (
    SELECT count(event_time) AS events,
           (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 AS elapsed_seconds
    FROM timed
)
SELECT events, elapsed_seconds,
       CASE WHEN elapsed_seconds > 0 THEN round(events / elapsed_seconds * 60) END AS events_per_minute
FROM span
