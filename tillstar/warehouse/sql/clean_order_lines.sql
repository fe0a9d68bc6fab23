-- uses: clean_values
SELECT * FROM clean_values
WHERE src_pos IN (SELECT min(src_pos) FROM clean_values GROUP BY order_id, product_id)
