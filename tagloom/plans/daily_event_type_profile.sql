-- One cell per MAC and load day: each event gives its event type a weight of 1.
WITH w AS (
  SELECT mac, day, event_type, count(*) AS n FROM device_events
  WHERE mac IS NOT NULL AND mac <> '' GROUP BY mac, day, event_type)
SELECT mac AS row_key, 'cf' AS family, 'day' || day AS qualifier,
       string_agg(event_type || ':' || CAST(n AS VARCHAR), ',' ORDER BY event_type) AS value
FROM w GROUP BY mac, day
