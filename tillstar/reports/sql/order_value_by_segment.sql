WITH orders AS (
    SELECT segment, order_id, count(*) AS n_lines, sum(sales) AS value
    FROM wh_fact_orders JOIN wh_dim_customer USING (customer_key)
    WHERE order_id IS NOT NULL AND sales IS NOT NULL
    GROUP BY ALL
)
SELECT segment, count(*) AS orders, avg(n_lines) AS avg_lines, avg(value) AS avg_value,
       median(value::DOUBLE) AS median_value, max(value)::DOUBLE AS max_value
FROM orders
GROUP BY segment
