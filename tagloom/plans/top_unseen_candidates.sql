-- Per device and day, the ten best-scored unseen items.
WITH u AS (
  SELECT * FROM rec_candidates c
  WHERE c.item_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM rec_history h WHERE h.mac = c.mac AND h.item_id = c.item_id)),
b AS (SELECT mac, day, item_id, max(score) AS score FROM u GROUP BY mac, day, item_id),
r AS (SELECT *, row_number() OVER (PARTITION BY mac, day ORDER BY score DESC, item_id) AS rank FROM b)
SELECT mac, day, CAST(rank AS INTEGER) AS rank, item_id, score FROM r WHERE rank <= 10
