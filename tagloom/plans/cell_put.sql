-- The cell table after putting each MAC's latest model as an ext:model cell.
WITH b AS (
  SELECT mac AS row_key, 'ext' AS family, 'model' AS qualifier,
         arg_max(model, (day, model)) AS value
  FROM device_ids WHERE mac IS NOT NULL AND mac <> '' AND model IS NOT NULL GROUP BY mac)
SELECT row_key, family, qualifier, value FROM b
UNION ALL
SELECT * FROM profile_cells p
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.row_key = p.row_key AND b.family = p.family AND b.qualifier = p.qualifier)
