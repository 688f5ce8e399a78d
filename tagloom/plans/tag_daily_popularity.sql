-- Per load day and tag: devices and events carrying it, total weight.
WITH e AS (
  SELECT day, mac, unnest(map_entries(tags)) AS kv FROM device_events
  WHERE mac IS NOT NULL AND mac <> '')
SELECT day, kv.key AS tag, count(DISTINCT mac) AS devices, count(*) AS events,
       CAST(sum(kv.value) AS BIGINT) AS total_weight
FROM e GROUP BY day, kv.key
