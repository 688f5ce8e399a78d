-- Cells with '3e:' <= row_key < 'ae:00:00:00:01'.
SELECT * FROM profile_cells WHERE row_key >= '3e:' AND row_key < 'ae:00:00:00:01'
