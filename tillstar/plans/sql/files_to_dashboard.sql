-- uses: usable_export_lines AS raw_order_lines, keyed_lines
SELECT order_year, order_month, order_month_name, sum(sales::DECIMAL(28, 2))::DOUBLE AS monthly_revenue,
       sum(profit::DECIMAL(28, 2))::DOUBLE AS monthly_profit, count(DISTINCT order_id) AS monthly_orders
FROM keyed_lines JOIN build_dim_date USING (date_key)
GROUP BY ALL
ORDER BY ALL NULLS FIRST
