-- uses: clean_order_lines
SELECT row_number() OVER (ORDER BY min(src_pos)) AS location_key, country, city, state, postal_code, region
FROM clean_order_lines
GROUP BY country, city, state, postal_code, region
