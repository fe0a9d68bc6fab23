-- Every fact row with the attributes of its members, null where a key matches none.
SELECT *
FROM wh_fact_orders
LEFT JOIN wh_dim_date USING (date_key)
LEFT JOIN wh_dim_customer USING (customer_key)
LEFT JOIN wh_dim_product USING (product_key)
LEFT JOIN wh_dim_location USING (location_key)
