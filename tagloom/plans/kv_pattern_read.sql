-- Live records with keys matching person:* read as id int, name string, age int, sex string.
SELECT key, CAST(NULL AS INTEGER) AS id, fields['name'] AS name,
       CASE WHEN regexp_full_match(fields['age'], '[+-]?[0-9]+') THEN TRY_CAST(fields['age'] AS INTEGER) END AS age,
       fields['sex'] AS sex
FROM kv_records
WHERE regexp_full_match(key, 'person:.*')
  AND (expires_at IS NULL OR TIMESTAMPTZ '2026-03-15 00:00:00+00' < expires_at)
