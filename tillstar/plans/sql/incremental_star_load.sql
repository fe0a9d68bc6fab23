-- uses: labelled_facts, clean_order_lines, build_dim_customer, build_dim_product
WITH customers AS (
    SELECT * FROM (SELECT 1 AS precedence, * FROM wh_dim_customer UNION ALL SELECT 2, * FROM build_dim_customer)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY precedence, customer_key) = 1
), products AS (
    SELECT * FROM (SELECT 1 AS precedence, * FROM wh_dim_product UNION ALL SELECT 2, * FROM build_dim_product)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY precedence, product_key) = 1
)
SELECT fact_id AS stored_fact_id, NULL::BIGINT AS src_pos, order_id, order_date, customer_id, segment,
       product_id, category, city, region, sales::DOUBLE AS sales, profit::DOUBLE AS profit
FROM labelled_facts f
WHERE NOT EXISTS (FROM wh_dim_product p WHERE p.product_key = f.product_key)
   OR NOT EXISTS (
       FROM clean_order_lines l
       WHERE l.order_id IS NOT DISTINCT FROM f.order_id AND l.product_id IS NOT DISTINCT FROM f.product_id
   )
UNION ALL
SELECT NULL, src_pos, order_id, order_date, l.customer_id, c.segment, l.product_id, p.category, city, region, sales, profit
FROM clean_order_lines l
JOIN customers c ON c.customer_id IS NOT DISTINCT FROM l.customer_id
JOIN products p ON p.product_id IS NOT DISTINCT FROM l.product_id
