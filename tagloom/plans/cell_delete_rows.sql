-- The cell table without the row keys named by the links of 2026-03-10.
SELECT * FROM profile_cells p
WHERE NOT EXISTS (SELECT 1 FROM device_ids d WHERE d.day = '2026-03-10' AND d.mac = p.row_key)
