SELECT sub_category, discount, count(*) AS n_lines, count(*) FILTER (profit < 0) AS loss_lines,
       round((100 * loss_lines / n_lines)::DECIMAL(38, 10), 2)::DOUBLE AS loss_pct,
       sum(sales)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit,
       round((100 * sum(profit) / nullif(sum(sales), 0))::DECIMAL(38, 10), 2)::DOUBLE AS margin_pct
FROM wh_fact_orders JOIN wh_dim_product USING (product_key)
GROUP BY sub_category, discount
