-- Event settings parsed from JSON and flattened, one row per app (or one null row).
WITH p AS (
  SELECT event_id, CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT' THEN props END AS j
  FROM device_events),
f AS (
  SELECT event_id,
    CASE WHEN json_type(j, '$.net') = 'VARCHAR' THEN j->>'$.net' END AS props_net,
    CASE WHEN json_type(j, '$.res') = 'VARCHAR' THEN j->>'$.res' END AS props_res,
    CASE WHEN json_type(j, '$.vol') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.vol' AS INTEGER) END AS props_vol,
    CASE WHEN json_type(j, '$.hdmi.port') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.hdmi.port' AS INTEGER) END
      AS props_hdmi_port,
    CASE WHEN json_type(j, '$.hdmi.cec') = 'BOOLEAN' THEN CAST(j->>'$.hdmi.cec' AS BOOLEAN) END AS props_hdmi_cec,
    CASE WHEN json_type(j, '$.apps') = 'ARRAY' THEN CAST(j->'$.apps' AS VARCHAR[]) END AS apps
  FROM p)
SELECT event_id, props_net, props_res, props_vol, props_hdmi_port, props_hdmi_cec,
       unnest(CASE WHEN apps IS NULL OR len(apps) = 0 THEN [NULL] ELSE apps END) AS props_apps
FROM f
