-- Per load day, event types that are a case or spacing variant of a type some row carries clean.
WITH known AS (
  SELECT DISTINCT event_type AS known_type FROM device_events WHERE event_type = lower(trim(event_type, ' '))),
v AS (
  SELECT day, event_type, lower(trim(event_type, ' ')) AS known_type, mac, app_version
  FROM device_events WHERE event_type <> lower(trim(event_type, ' ')))
SELECT v.day, v.event_type, v.known_type, count(*) AS rows,
       count(DISTINCT CASE WHEN mac IS NOT NULL AND mac <> '' THEN mac END) AS devices,
       coalesce(list_sort(list(DISTINCT app_version) FILTER (WHERE app_version IS NOT NULL)), []) AS app_versions
FROM v JOIN known USING (known_type)
GROUP BY v.day, v.event_type, v.known_type
