SELECT state, (row_number() OVER by_profit)::INTEGER AS profit_rank, product_name, category,
       sum(profit)::DOUBLE AS total_profit, sum(sales)::DOUBLE AS total_revenue
FROM wh_fact_orders JOIN wh_dim_product USING (product_key) JOIN wh_dim_location USING (location_key)
GROUP BY state, product_name, category
WINDOW by_profit AS (PARTITION BY state ORDER BY sum(profit) DESC, product_name NULLS FIRST, category NULLS FIRST)
QUALIFY profit_rank <= 10
