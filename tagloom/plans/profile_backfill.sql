-- The cell table after recomputing the daily cells of 2026-03-10 to 2026-03-16.
WITH r AS (
  SELECT mac, day, tags FROM device_events
  WHERE day >= '2026-03-10' AND day < '2026-03-17' AND mac IS NOT NULL AND mac <> ''),
e AS (SELECT mac, day, unnest(map_entries(tags)) AS kv FROM r),
t AS (SELECT mac, day, kv.key AS tag, CAST(sum(kv.value) AS BIGINT) AS total
      FROM e WHERE kv.value IS NOT NULL GROUP BY mac, day, kv.key),
m AS (SELECT DISTINCT mac, day FROM r),
c AS (
  SELECT m.mac AS row_key, 'cf' AS family, 'day' || m.day AS qualifier,
         coalesce(string_agg(t.tag || ':' || CAST(t.total AS VARCHAR), ',' ORDER BY t.tag), '') AS value
  FROM m LEFT JOIN t ON t.mac = m.mac AND t.day = m.day GROUP BY m.mac, m.day)
SELECT * FROM c
UNION ALL
SELECT * FROM profile_cells p
WHERE NOT (p.family = 'cf' AND p.qualifier IN ('day2026-03-10', 'day2026-03-11', 'day2026-03-12',
           'day2026-03-13', 'day2026-03-14', 'day2026-03-15', 'day2026-03-16'))
