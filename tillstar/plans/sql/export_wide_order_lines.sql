SELECT fact_id, order_id, order_date, order_year, customer_id, customer_name, segment,
       product_id, product_name, category, sub_category, country, city, state, postal_code, region,
       ship_mode, sales, quantity, discount, profit, profit_margin, days_to_ship
FROM wh_fact_orders
JOIN wh_dim_date USING (date_key) JOIN wh_dim_customer USING (customer_key)
JOIN wh_dim_product USING (product_key) JOIN wh_dim_location USING (location_key)
