SELECT segment, sum(sales)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders,
       round((100 * sum(profit) / nullif(sum(sales), 0))::DECIMAL(38, 10), 2)::DOUBLE AS margin_pct
FROM wh_fact_orders JOIN wh_dim_customer USING (customer_key)
GROUP BY ALL
ORDER BY revenue DESC, segment NULLS FIRST
