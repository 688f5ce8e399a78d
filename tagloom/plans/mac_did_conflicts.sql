-- MACs linked to two or more device ids, with first and last day.
SELECT mac, count(DISTINCT did) AS did_count, min(day) AS first_day, max(day) AS last_day
FROM device_ids WHERE mac IS NOT NULL AND mac <> '' AND did IS NOT NULL
GROUP BY mac HAVING count(DISTINCT did) >= 2
