-- Per load day: rows, distinct present MACs, distinct device ids.
SELECT day, count(*) AS rows,
       count(DISTINCT CASE WHEN mac <> '' THEN mac END) AS devices,
       count(DISTINCT did) AS dids
FROM device_events GROUP BY day
