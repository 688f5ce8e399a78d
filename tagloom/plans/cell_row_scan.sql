-- One row per row key with its cells sorted by family then qualifier.
SELECT row_key, list({'family': family, 'qualifier': qualifier, 'value': value} ORDER BY family, qualifier, value) AS cells
FROM profile_cells GROUP BY row_key
