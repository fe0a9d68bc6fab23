-- uses: clean_order_lines
SELECT row_number() OVER (ORDER BY src_pos) AS customer_key, customer_id, customer_name, segment
FROM clean_order_lines
WHERE src_pos IN (SELECT min(src_pos) FROM clean_order_lines GROUP BY customer_id)
