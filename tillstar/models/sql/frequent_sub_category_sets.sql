WITH RECURSIVE items AS (
    SELECT DISTINCT order_id, sub_category
    FROM wh_fact_orders JOIN wh_dim_product USING (product_key)
    WHERE order_id IS NOT NULL AND sub_category IS NOT NULL
), total AS (
    SELECT count(DISTINCT order_id) AS n FROM items
), contained (order_id, members, last_member, set_size) AS (
    SELECT order_id, sub_category, sub_category, 1
    FROM items
    QUALIFY 200 * count(*) OVER (PARTITION BY sub_category) >= greatest(1000, (FROM total))
    UNION ALL
    SELECT order_id, members || ' | ' || sub_category, sub_category, set_size + 1
    FROM contained JOIN items USING (order_id)
    WHERE sub_category > last_member
    QUALIFY 200 * count(*) OVER (PARTITION BY members, sub_category) >= greatest(1000, (FROM total))
)
SELECT members, set_size, count(*) AS orders, 100 * count(*) / (FROM total) AS support_pct
FROM contained
GROUP BY members, set_size
