-- Each row key's most recent daily profile cell.
WITH c AS (
  SELECT row_key, TRY_CAST(substr(qualifier, 4) AS DATE) AS day, value FROM profile_cells
  WHERE family = 'cf' AND regexp_full_match(qualifier, 'day[0-9]{4}-[0-9]{2}-[0-9]{2}'))
SELECT row_key, arg_max(day, day) AS day, arg_max(value, day) AS value
FROM c WHERE day IS NOT NULL GROUP BY row_key
