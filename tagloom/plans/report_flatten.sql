-- Reports flattened to leaves, every array exploded with a null row for null or empty arrays.
WITH a AS (
  SELECT report_id, received_at, device, tags, screens,
         unnest(CASE WHEN apps IS NULL OR len(apps) = 0 THEN [NULL] ELSE apps END) AS app
  FROM device_reports),
t AS (SELECT * EXCLUDE (tags), unnest(CASE WHEN tags IS NULL OR len(tags) = 0 THEN [NULL] ELSE tags END) AS tag FROM a),
s AS (SELECT * EXCLUDE (screens),
             unnest(CASE WHEN screens IS NULL OR len(screens) = 0 THEN [NULL] ELSE screens END) AS scr FROM t),
s2 AS (SELECT * EXCLUDE (scr), unnest(CASE WHEN scr IS NULL OR len(scr) = 0 THEN [NULL] ELSE scr END) AS screen FROM s)
SELECT report_id, received_at, device.mac AS device_mac, device.did AS device_did, device.model AS device_model,
       device.geo.province AS device_geo_province, device.geo.city AS device_geo_city,
       app.pkg AS apps_pkg, app."version" AS apps_version, app."minutes" AS apps_minutes,
       tag AS tags, screen AS screens
FROM s2
