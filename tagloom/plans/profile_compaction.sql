-- The cell table after folding the daily profile cells before 2026-02-15 into one cell per device and month.
WITH q AS (
  SELECT DISTINCT row_key, qualifier, value FROM profile_cells
  WHERE family = 'cf' AND regexp_full_match(qualifier, 'day[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(substr(qualifier, 4), '%Y-%m-%d') IS NOT NULL AND substr(qualifier, 4) < '2026-02-15'),
d AS (SELECT row_key, substr(qualifier, 4, 7) AS month, value FROM q),
p AS (
  SELECT row_key, month, string_split(value, ',') AS pieces FROM d),
x AS (
  SELECT row_key, month, unnest(CASE WHEN len(pieces) = 0 THEN [NULL] ELSE pieces END) AS piece FROM p),
e AS (
  SELECT row_key, month,
         CASE WHEN piece LIKE '%:%' THEN left(piece, length(piece) - strpos(reverse(piece), ':')) END AS tag,
         CASE WHEN piece LIKE '%:%'
                   AND regexp_full_match(right(piece, strpos(reverse(piece), ':') - 1), '[+-]?[0-9]+')
              THEN try_cast(right(piece, strpos(reverse(piece), ':') - 1) AS BIGINT) END AS w
  FROM x),
t AS (
  SELECT row_key, month, tag, sum(w) AS total FROM e
  WHERE tag IS NOT NULL AND w IS NOT NULL GROUP BY row_key, month, tag),
m AS (SELECT DISTINCT row_key, month FROM d),
c AS (
  SELECT m.row_key, 'cf' AS family, 'month' || m.month AS qualifier,
         coalesce(string_agg(t.tag || ':' || CAST(t.total AS VARCHAR), ',' ORDER BY t.tag), '') AS value
  FROM m LEFT JOIN t ON t.row_key = m.row_key AND t.month = m.month GROUP BY m.row_key, m.month)
SELECT * FROM c
UNION ALL
SELECT * FROM profile_cells p
WHERE NOT (p.family = 'cf' AND regexp_full_match(p.qualifier, 'day[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(substr(p.qualifier, 4), '%Y-%m-%d') IS NOT NULL AND substr(p.qualifier, 4) < '2026-02-15')
