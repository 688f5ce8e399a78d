-- Stretches of days in which a MAC kept the same device id (the greatest linked on a day).
WITH d AS (SELECT mac, day, max(did) AS did FROM device_ids WHERE mac <> '' AND did <> '' GROUP BY mac, day),
c AS (SELECT *, lag(did) OVER (PARTITION BY mac ORDER BY day) AS before FROM d)
SELECT mac, did, day AS valid_from, lead(day) OVER (PARTITION BY mac ORDER BY day) AS valid_to
FROM c WHERE did IS DISTINCT FROM before
