-- Rule-derived profile for 2026-03-15.
WITH r AS (
  SELECT * FROM device_events WHERE day = '2026-03-15' AND mac IS NOT NULL AND mac <> ''),
e AS (
  SELECT mac, 'long_watch' AS tag, 2 AS w FROM r WHERE event_type = 'play' AND duration_s >= 1800
  UNION ALL SELECT mac, 'payer', 5 FROM r WHERE event_type = 'pay'
  UNION ALL SELECT mac, 'searcher', 1 FROM r WHERE event_type = 'search'
  UNION ALL SELECT mac, 'night_owl', 1 FROM r WHERE hour(event_time AT TIME ZONE 'UTC') < 6),
t AS (SELECT mac, tag, CAST(sum(w) AS BIGINT) AS total FROM e GROUP BY mac, tag),
m AS (SELECT DISTINCT mac FROM r)
SELECT m.mac AS row_key, 'cf' AS family, 'day2026-03-15' AS qualifier,
       coalesce(string_agg(t.tag || ':' || CAST(t.total AS VARCHAR), ',' ORDER BY t.tag), '') AS value
FROM m LEFT JOIN t ON t.mac = m.mac
GROUP BY m.mac
