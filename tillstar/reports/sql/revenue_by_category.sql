SELECT category, sum(sales)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit,
       round((100 * sum(profit) / nullif(sum(sales), 0))::DECIMAL(38, 10), 2)::DOUBLE AS margin_pct,
       count(DISTINCT order_id) AS orders
FROM wh_fact_orders JOIN wh_dim_product USING (product_key)
GROUP BY ALL
ORDER BY revenue DESC, category NULLS FIRST
