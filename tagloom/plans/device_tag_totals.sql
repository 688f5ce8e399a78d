-- Weight totals per device and exact tag over the whole log.
WITH e AS (
  SELECT mac, unnest(map_entries(tags)) AS kv FROM device_events
  WHERE mac IS NOT NULL AND mac <> '')
SELECT mac, kv.key AS tag, CAST(sum(kv.value) AS BIGINT) AS weight
FROM e WHERE kv.value IS NOT NULL GROUP BY mac, kv.key
