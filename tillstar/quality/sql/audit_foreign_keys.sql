WITH unmatched AS (
    SELECT 'date_key' AS fk, date_key AS key, fact_id, sales FROM wh_fact_orders ANTI JOIN wh_dim_date USING (date_key)
    UNION ALL
    SELECT 'customer_key', customer_key, fact_id, sales FROM wh_fact_orders ANTI JOIN wh_dim_customer USING (customer_key)
    UNION ALL
    SELECT 'product_key', product_key, fact_id, sales FROM wh_fact_orders ANTI JOIN wh_dim_product USING (product_key)
    UNION ALL
    SELECT 'location_key', location_key, fact_id, sales FROM wh_fact_orders ANTI JOIN wh_dim_location USING (location_key)
)
SELECT fk, count(key) AS orphans, count(DISTINCT key) AS orphan_keys, count(fact_id) - count(key) AS null_keys,
       coalesce(sum(sales), 0)::DOUBLE AS unmatched_revenue
FROM (VALUES ('date_key'), ('customer_key'), ('product_key'), ('location_key')) keys (fk)
LEFT JOIN unmatched USING (fk)
GROUP BY fk
