-- Weight totals per device and tag name folded to lower case without surrounding spaces.
WITH e AS (
  SELECT mac, unnest(map_entries(tags)) AS kv FROM device_events
  WHERE mac IS NOT NULL AND mac <> '')
SELECT mac, lower(trim(kv.key, ' ')) AS tag, CAST(sum(kv.value) AS BIGINT) AS weight
FROM e WHERE kv.value IS NOT NULL GROUP BY mac, lower(trim(kv.key, ' '))
