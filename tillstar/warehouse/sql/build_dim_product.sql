-- uses: clean_order_lines
SELECT row_number() OVER (ORDER BY src_pos) AS product_key, product_id, product_name, category, sub_category
FROM clean_order_lines
WHERE src_pos IN (SELECT min(src_pos) FROM clean_order_lines GROUP BY product_id)
