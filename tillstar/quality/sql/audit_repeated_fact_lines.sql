WITH lines AS (
    SELECT *, min(fact_id) OVER (PARTITION BY order_id, product_key) AS first_fact_id
    FROM wh_fact_orders
    WHERE order_id IS NOT NULL AND product_key IS NOT NULL
)
SELECT order_id, product_key, first_fact_id, count(*) FILTER (fact_id > first_fact_id) AS extra_rows,
       coalesce(sum(sales) FILTER (fact_id > first_fact_id), 0)::DOUBLE AS extra_revenue,
       count(DISTINCT location_key) > 1 AS locations_differ
FROM lines
GROUP BY ALL
HAVING extra_rows > 0
