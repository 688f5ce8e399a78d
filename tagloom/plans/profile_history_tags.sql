-- Stored daily profile cells in long form: one row per device, day and tag.
WITH c AS (
  SELECT row_key, TRY_CAST(substr(qualifier, 4) AS DATE) AS day, value FROM profile_cells
  WHERE family = 'cf' AND regexp_full_match(qualifier, 'day[0-9]{4}-[0-9]{2}-[0-9]{2}')),
p AS (SELECT row_key, day, unnest(string_split(value, ',')) AS piece FROM c WHERE day IS NOT NULL),
s AS (SELECT row_key, day, piece,
             length(piece) - strpos(reverse(piece), ':') + 1 AS cut, strpos(piece, ':') > 0 AS ok
      FROM p WHERE piece <> '')
SELECT row_key, day, substr(piece, 1, cut - 1) AS tag,
       CAST(substr(piece, cut + 1) AS BIGINT) AS weight
FROM s WHERE ok AND regexp_full_match(substr(piece, cut + 1), '[+-]?[0-9]+')
