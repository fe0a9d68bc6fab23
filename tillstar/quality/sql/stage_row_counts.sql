-- uses: keyed_lines
SELECT 'raw' AS stage, count(*) AS n_rows FROM raw_order_lines
UNION ALL SELECT 'duplicates_removed', (SELECT count(*) FROM raw_order_lines) - count(*) FROM clean_order_lines
UNION ALL SELECT 'clean', count(*) FROM clean_order_lines
UNION ALL SELECT 'dim_customer', count(*) FROM build_dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM build_dim_product
UNION ALL SELECT 'dim_location', count(*) FROM build_dim_location
UNION ALL SELECT 'dim_date', count(*) FROM build_dim_date
UNION ALL SELECT 'fact_orders', count(*) FROM keyed_lines
