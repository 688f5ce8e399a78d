-- Partitions left after retention on 2026-03-30 keeping 3 days: 2026-03-27 goes if 2026-03-30 has rows.
SELECT day, count(*) AS rows FROM device_events
WHERE day <> CASE WHEN EXISTS (SELECT 1 FROM device_events WHERE day = '2026-03-30') THEN '2026-03-27' ELSE '' END
GROUP BY day
