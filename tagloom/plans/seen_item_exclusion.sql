-- Candidates whose (mac, item_id) pair never appears in the shown history.
SELECT * FROM rec_candidates c
WHERE NOT EXISTS (SELECT 1 FROM rec_history h WHERE h.mac = c.mac AND h.item_id = c.item_id)
