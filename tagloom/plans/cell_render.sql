-- Each cell rendered as family:row_key,qualifier:value, with its value as UTF-8 bytes.
SELECT row_key, family, qualifier, family || ':' || row_key || ',' || qualifier || ':' || value AS rendered,
       encode(value) AS value_bytes
FROM profile_cells
