-- Tag totals of 2026-03-14 against 2026-03-15 per device: added, removed or changed.
WITH e AS (
  SELECT day, mac, unnest(map_entries(tags)) AS kv FROM device_events
  WHERE day IN ('2026-03-14', '2026-03-15') AND mac IS NOT NULL AND mac <> ''),
t AS (SELECT day, mac, kv.key AS tag, CAST(sum(kv.value) AS BIGINT) AS total
      FROM e WHERE kv.value IS NOT NULL GROUP BY day, mac, kv.key),
a AS (SELECT * FROM t WHERE day = '2026-03-14'),
b AS (SELECT * FROM t WHERE day = '2026-03-15')
SELECT coalesce(a.mac, b.mac) AS mac, coalesce(a.tag, b.tag) AS tag, a.total AS before, b.total AS after,
       CASE WHEN a.total IS NULL THEN 'added' WHEN b.total IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM a FULL OUTER JOIN b ON a.mac = b.mac AND a.tag = b.tag
WHERE a.total IS DISTINCT FROM b.total
