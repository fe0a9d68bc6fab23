SELECT product_key, product_id, sum(sales)::DOUBLE AS revenue, row_number() OVER by_revenue AS revenue_rank,
       (sum(sum(sales)) OVER by_revenue)::DOUBLE AS cumulative_revenue,
       100 * cumulative_revenue / sum(sum(sales)) OVER () AS cumulative_pct
FROM wh_fact_orders JOIN wh_dim_product USING (product_key)
GROUP BY product_key, product_id
HAVING sum(sales) > 0
WINDOW by_revenue AS (ORDER BY sum(sales) DESC, product_key)
