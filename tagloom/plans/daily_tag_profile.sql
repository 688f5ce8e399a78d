-- Profile cells for run date 2026-03-15: one cell per MAC, tags summed per exact name.
WITH r AS (
  SELECT mac, tags FROM device_events
  WHERE day = '2026-03-15' AND mac IS NOT NULL AND mac <> ''),
e AS (SELECT mac, unnest(map_entries(tags)) AS kv FROM r),
t AS (SELECT mac, kv.key AS tag, CAST(sum(kv.value) AS BIGINT) AS total
      FROM e WHERE kv.value IS NOT NULL GROUP BY mac, kv.key),
m AS (SELECT DISTINCT mac FROM r)
SELECT m.mac AS row_key, 'cf' AS family, 'day2026-03-15' AS qualifier,
       coalesce(string_agg(t.tag || ':' || CAST(t.total AS VARCHAR), ',' ORDER BY t.tag), '') AS value
FROM m LEFT JOIN t ON t.mac = m.mac
GROUP BY m.mac
