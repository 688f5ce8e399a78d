-- One keyless message per 2026-03-10 link row with a present MAC.
SELECT 'device_mac' AS topic, CAST(NULL AS VARCHAR) AS key, mac AS value
FROM device_ids WHERE day = '2026-03-10' AND mac <> ''
