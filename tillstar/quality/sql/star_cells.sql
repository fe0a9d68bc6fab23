-- One row per stored value of the star, as text, with the primary key of its row.
SELECT 'dim_date' AS table_name, row_key, column_name, value
FROM (SELECT date_key AS row_key, COLUMNS(*)::VARCHAR FROM wh_dim_date)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'dim_location' AS table_name, row_key, column_name, value
FROM (SELECT location_key AS row_key, COLUMNS(*)::VARCHAR FROM wh_dim_location)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'dim_product' AS table_name, row_key, column_name, value
FROM (SELECT product_key AS row_key, COLUMNS(*)::VARCHAR FROM wh_dim_product)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'dim_customer' AS table_name, row_key, column_name, value
FROM (SELECT customer_key AS row_key, COLUMNS(*)::VARCHAR FROM wh_dim_customer)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
UNION ALL
SELECT 'fact_orders' AS table_name, row_key, column_name, value
FROM (SELECT fact_id AS row_key, COLUMNS(*)::VARCHAR FROM wh_fact_orders)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_key)))
