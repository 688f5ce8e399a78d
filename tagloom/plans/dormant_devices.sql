-- Linked MACs without behaviour rows in the 7 load days ending 2026-03-30.
WITH l AS (SELECT mac, max(day) AS last_link_day FROM device_ids
           WHERE mac IS NOT NULL AND mac <> '' AND day <= '2026-03-30' GROUP BY mac),
s AS (SELECT mac, max(day) AS last_seen_day FROM device_events
      WHERE mac IS NOT NULL AND mac <> '' AND day <= '2026-03-30' GROUP BY mac)
SELECT l.mac, l.last_link_day, s.last_seen_day FROM l LEFT JOIN s ON s.mac = l.mac
WHERE s.last_seen_day IS NULL OR s.last_seen_day < '2026-03-24'
