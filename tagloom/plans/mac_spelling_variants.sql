-- MACs written in two or more spellings that agree after lower-casing and trimming spaces, with rows per spelling.
WITH e AS (SELECT mac, count(*) AS event_rows FROM device_events WHERE mac IS NOT NULL AND mac <> '' GROUP BY mac),
l AS (SELECT mac, count(*) AS link_rows FROM device_ids WHERE mac IS NOT NULL AND mac <> '' GROUP BY mac),
s AS (
  SELECT lower(trim(coalesce(e.mac, l.mac), ' ')) AS mac_key, coalesce(e.mac, l.mac) AS mac,
         coalesce(e.event_rows, 0) AS event_rows, coalesce(l.link_rows, 0) AS link_rows
  FROM e FULL JOIN l ON e.mac = l.mac),
k AS (SELECT mac_key, count(*) AS spellings FROM s WHERE mac_key <> '' GROUP BY mac_key HAVING count(*) >= 2)
SELECT s.mac_key, s.mac, s.event_rows, s.link_rows, k.spellings FROM s JOIN k USING (mac_key)
