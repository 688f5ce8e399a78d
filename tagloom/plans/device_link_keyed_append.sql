-- One row per MAC of the 2026-03-10 links: greatest device id as uid, constant did.
SELECT mac, max(did) AS uid, 'aa' AS did FROM device_ids
WHERE day = '2026-03-10' AND mac IS NOT NULL AND mac <> '' GROUP BY mac
