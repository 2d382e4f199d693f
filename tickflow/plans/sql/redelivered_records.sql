-- Record identities delivered more than once.
SELECT topic, "partition", "offset", count(*) AS deliveries
FROM tick_envelopes
GROUP BY topic, "partition", "offset"
HAVING count(*) > 1
