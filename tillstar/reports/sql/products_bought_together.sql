WITH baskets AS (
    SELECT order_id, product_key, count(*) OVER (PARTITION BY product_key) AS orders
    FROM wh_fact_orders
    WHERE order_id IS NOT NULL AND product_key IS NOT NULL
    GROUP BY order_id, product_key
)
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_key < b.product_key
GROUP BY a.product_key, b.product_key, a.orders, b.orders
HAVING count(*) >= 3
