-- One keyless message per link row with a present MAC.
SELECT 'device_mac' AS topic, CAST(NULL AS VARCHAR) AS key, mac AS value
FROM device_ids WHERE mac IS NOT NULL AND mac <> ''
