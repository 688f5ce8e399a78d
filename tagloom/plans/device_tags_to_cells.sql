-- info cells per device and field holding the latest non-null value.
WITH s AS (
  SELECT did AS row_key, updated_at, unnest([
    {'q': 'tc_version', 'v': tc_version}, {'q': 'chip', 'v': chip}, {'q': 'city', 'v': city},
    {'q': 'event_tags', 'v': event_tags}, {'q': 'content_tags', 'v': content_tags},
    {'q': 'source', 'v': source}, {'q': 'size', 'v': size}, {'q': 'model', 'v': model},
    {'q': 'app_version', 'v': app_version}, {'q': 'pay_tags', 'v': pay_tags},
    {'q': 'user_tags', 'v': user_tags}, {'q': 'province', 'v': province}]) AS c
  FROM device_tags)
SELECT row_key, 'info' AS family, c.q AS qualifier, arg_max(c.v, (updated_at, c.v)) AS value
FROM s WHERE c.v IS NOT NULL GROUP BY row_key, c.q
