SELECT product_name, category, sum(profit)::DOUBLE AS total_profit, sum(sales)::DOUBLE AS total_revenue
FROM wh_fact_orders JOIN wh_dim_product USING (product_key)
GROUP BY ALL
ORDER BY total_profit DESC, product_name NULLS FIRST, category NULLS FIRST
LIMIT 10
