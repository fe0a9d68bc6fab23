SELECT category, order_quarter, sum(sales)::DOUBLE AS revenue,
       round((100 * sum(sales) / nullif(sum(sum(sales)) OVER whole, 0))::DECIMAL(38, 10), 2)::DOUBLE AS share_pct
FROM wh_fact_orders JOIN wh_dim_date USING (date_key) JOIN wh_dim_product USING (product_key)
GROUP BY category, order_quarter
WINDOW whole AS (PARTITION BY category)
