-- uses: star_cells
SELECT table_name, column_name, value AS key_value, count(*) AS n_rows, min(row_key) AS first_key
FROM star_cells
WHERE value IS NOT NULL
  AND (column_name IN ('fact_id', 'customer_id', 'product_id', 'order_date')
       OR column_name LIKE '%key' AND table_name <> 'fact_orders')
GROUP BY ALL
HAVING n_rows > 1
