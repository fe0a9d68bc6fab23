-- uses: keyed_lines
SELECT order_year, category, region, segment, count(*) AS n_rows, count(DISTINCT order_id) AS orders,
       sum(sales::DECIMAL(28, 2))::DOUBLE AS revenue
FROM keyed_lines
JOIN build_dim_date USING (date_key) JOIN build_dim_customer USING (customer_key)
JOIN build_dim_product USING (product_key) JOIN build_dim_location USING (location_key)
GROUP BY ALL
