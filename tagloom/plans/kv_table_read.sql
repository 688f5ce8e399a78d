-- Live 'device' records at 2026-03-15T00:00:00Z with the key id and three fields.
SELECT substr(key, strpos(key, ':') + 1) AS id, fields['did'] AS did, fields['model'] AS model,
       fields['last_day'] AS last_day
FROM kv_records
WHERE starts_with(key, 'device:')
  AND (expires_at IS NULL OR TIMESTAMPTZ '2026-03-15 00:00:00+00' < expires_at)
