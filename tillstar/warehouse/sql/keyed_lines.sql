-- Each clean line with its keys, once for every location of its place.
-- uses: clean_order_lines, build_dim_customer, build_dim_product, build_dim_location, build_dim_date
SELECT src_pos, (l.country, l.region) IS NOT DISTINCT FROM (g.country, g.region) AS is_own_location,
       order_id, date_key, customer_key, product_key, location_key,
       ship_mode, sales, quantity, discount, profit, profit_margin, days_to_ship
FROM clean_order_lines l
JOIN build_dim_date d ON l.order_date IS NOT DISTINCT FROM d.order_date
JOIN build_dim_customer c ON l.customer_id IS NOT DISTINCT FROM c.customer_id
JOIN build_dim_product p ON l.product_id IS NOT DISTINCT FROM p.product_id
JOIN build_dim_location g ON (l.city, l.state, l.postal_code) IS NOT DISTINCT FROM (g.city, g.state, g.postal_code)
