SELECT sub_category, category, sum(sales)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit
FROM wh_fact_orders JOIN wh_dim_product USING (product_key)
GROUP BY ALL
ORDER BY revenue DESC, sub_category NULLS FIRST, category NULLS FIRST
LIMIT 10
