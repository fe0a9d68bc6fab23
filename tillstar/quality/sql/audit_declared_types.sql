-- uses: oversized_cells
SELECT table_name, column_name, count(*) FILTER (oversized) AS violations, min(row_key) FILTER (oversized) AS first_key
FROM oversized_cells
GROUP BY ALL
