-- uses: apply_fact_changes
SELECT category, count(*) AS n_lines, sum(sales)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit
FROM apply_fact_changes JOIN wh_dim_product USING (product_key)
GROUP BY category
