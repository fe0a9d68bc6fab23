SELECT min(p.product_name) AS product_name, min(p.category) AS category, count(DISTINCT product_key) AS n_products,
       sum(profit)::DOUBLE AS total_profit, sum(sales)::DOUBLE AS total_revenue
FROM wh_fact_orders JOIN wh_dim_product p USING (product_key)
GROUP BY lower(strip_accents(p.product_name)), lower(strip_accents(p.category))
ORDER BY total_profit DESC, 1 NULLS FIRST, 2 NULLS FIRST
LIMIT 10
