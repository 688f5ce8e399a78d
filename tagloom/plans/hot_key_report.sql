-- MACs holding at least one percent of all behaviour-log rows.
WITH t AS (SELECT count(*) AS total FROM device_events)
SELECT mac, count(*) AS rows, count(*) / any_value(t.total) AS share
FROM device_events, t WHERE mac IS NOT NULL
GROUP BY mac HAVING count(*) >= 0.01 * any_value(t.total)
