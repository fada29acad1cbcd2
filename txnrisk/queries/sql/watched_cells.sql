-- uses: numeric_cells
SELECT * FROM numeric_cells
WHERE feature IN ('transaction_amt', 'dist1', 'c1', 'c2', 'd2', 'd3', 'id_01', 'id_02', 'v1', 'v3')
