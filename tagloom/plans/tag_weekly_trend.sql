-- Per 7-day period from 2026-03-01 and tag: devices and weight, with the previous period's figures.
WITH e AS (
  SELECT CAST('2026-03-01' AS DATE) + 7 * CAST(floor((CAST(day AS DATE) - DATE '2026-03-01') / 7) AS INTEGER) AS week_start,
         mac, unnest(map_entries(tags)) AS kv
  FROM device_events
  WHERE mac IS NOT NULL AND mac <> '' AND day >= '2026-03-01' AND day < '2026-04-05'),
w AS (SELECT week_start, kv.key AS tag, count(DISTINCT mac) AS devices, CAST(sum(kv.value) AS BIGINT) AS total_weight
      FROM e GROUP BY week_start, kv.key)
SELECT coalesce(w.week_start, p.week_start + 7) AS week_start, coalesce(w.tag, p.tag) AS tag,
       coalesce(w.devices, 0) AS devices, coalesce(w.total_weight, 0) AS total_weight,
       p.devices AS prev_devices, p.total_weight AS prev_total_weight,
       CASE WHEN coalesce(w.week_start, p.week_start + 7) > DATE '2026-03-01'
            THEN coalesce(w.devices, 0) - coalesce(p.devices, 0) END AS devices_change
FROM w FULL JOIN (SELECT * FROM w WHERE week_start + 7 < DATE '2026-04-05') p ON p.tag = w.tag AND p.week_start + 7 = w.week_start
