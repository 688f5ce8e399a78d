-- Reports with nested struct fields lifted to columns and arrays kept.
SELECT report_id, received_at, device.mac AS device_mac, device.did AS device_did, device.model AS device_model,
       device.geo.province AS device_geo_province, device.geo.city AS device_geo_city, apps, tags, screens
FROM device_reports
