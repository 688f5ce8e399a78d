-- Each device's tag record from its events, paid orders and earlier records.
WITH ids AS (SELECT did FROM device_events UNION SELECT did FROM pay_orders UNION SELECT did FROM device_tags),
ev AS (SELECT did, string_agg(DISTINCT nullif(lower(trim(event_type, ' ')), ''), ',' ORDER BY nullif(lower(trim(event_type, ' ')), '')) AS event_tags,
              max({'t': received_at, 'v': app_version}) FILTER (app_version IS NOT NULL) AS version
       FROM device_events GROUP BY did),
t AS (SELECT did, unnest(map_entries(tags), recursive := true) FROM device_events),
w AS (SELECT did, key FROM t GROUP BY did, key HAVING sum(value) > 0 AND key <> ''),
ct AS (SELECT did, string_agg(key, ',' ORDER BY key) AS content_tags FROM w GROUP BY did),
o AS (SELECT DISTINCT did, trim(regexp_extract(replace(product_name, chr(1), ' '), '^[^\t\r\n]*'), ' ') AS product
      FROM pay_orders WHERE lower(trim(status, ' ')) = 'paid'),
pt AS (SELECT did, string_agg(product, ',' ORDER BY product) AS pay_tags FROM o WHERE product <> '' GROUP BY did),
r AS (SELECT did, max({'t': updated_at, 'v': tc_version}) FILTER (tc_version IS NOT NULL) AS tc_version,
             max({'t': updated_at, 'v': chip}) FILTER (chip IS NOT NULL) AS chip,
             max({'t': updated_at, 'v': city}) FILTER (city IS NOT NULL) AS city,
             max({'t': updated_at, 'v': source}) FILTER (source IS NOT NULL) AS source,
             max({'t': updated_at, 'v': size}) FILTER (size IS NOT NULL) AS size,
             max({'t': updated_at, 'v': model}) FILTER (model IS NOT NULL) AS model,
             max({'t': updated_at, 'v': app_version}) FILTER (app_version IS NOT NULL) AS app_version,
             max({'t': updated_at, 'v': user_tags}) FILTER (user_tags IS NOT NULL) AS user_tags,
             max({'t': updated_at, 'v': province}) FILTER (province IS NOT NULL) AS province
      FROM device_tags GROUP BY did)
SELECT did, r.tc_version.v AS tc_version, r.chip.v AS chip, r.city.v AS city, coalesce(event_tags, '') AS event_tags,
       coalesce(content_tags, '') AS content_tags, r.source.v AS source, r.size.v AS size, r.model.v AS model,
       coalesce(ev.version.v, r.app_version.v) AS app_version, coalesce(pay_tags, '') AS pay_tags,
       r.user_tags.v AS user_tags, r.province.v AS province
FROM ids LEFT JOIN ev USING (did) LEFT JOIN ct USING (did) LEFT JOIN pt USING (did) LEFT JOIN r USING (did)
WHERE did <> ''
