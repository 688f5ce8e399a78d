-- Partitions left after dropping 2026-03-05 and the absent 2026-04-15, with their rows.
SELECT day, count(*) AS rows FROM device_events WHERE day NOT IN ('2026-03-05', '2026-04-15') GROUP BY day
