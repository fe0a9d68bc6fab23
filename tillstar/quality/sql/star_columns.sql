-- The columns of the star and their stored types.
SELECT 'dim_date' AS table_name, column_name, column_type FROM (DESCRIBE wh_dim_date)
UNION ALL
SELECT 'dim_location' AS table_name, column_name, column_type FROM (DESCRIBE wh_dim_location)
UNION ALL
SELECT 'dim_product' AS table_name, column_name, column_type FROM (DESCRIBE wh_dim_product)
UNION ALL
SELECT 'dim_customer' AS table_name, column_name, column_type FROM (DESCRIBE wh_dim_customer)
UNION ALL
SELECT 'fact_orders' AS table_name, column_name, column_type FROM (DESCRIBE wh_fact_orders)
