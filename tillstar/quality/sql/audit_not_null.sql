-- uses: star_columns, star_cells
SELECT table_name, column_name, count(row_key) AS n_rows, count(row_key) - count(value) AS violations
FROM star_columns LEFT JOIN star_cells USING (table_name, column_name)
WHERE column_name <> 'postal_code'
GROUP BY ALL
