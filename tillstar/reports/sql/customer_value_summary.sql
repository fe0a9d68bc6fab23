-- uses: labelled_facts
WITH lines AS (
    SELECT customer_key, order_id, sales, profit, order_date,
           order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap
    FROM labelled_facts
)
SELECT customer_key, customer_id, count(DISTINCT order_id) AS orders,
       coalesce(sum(sales), 0)::DOUBLE AS revenue, coalesce(sum(profit), 0)::DOUBLE AS profit,
       min(order_date) AS first_order, max(order_date) AS last_order,
       (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
       nullif(max(gap), 0)::INTEGER AS longest_gap_days
FROM wh_dim_customer LEFT JOIN lines USING (customer_key)
GROUP BY customer_key, customer_id
