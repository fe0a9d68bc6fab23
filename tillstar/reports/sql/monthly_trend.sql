SELECT order_year, order_month, order_month_name, sum(sales)::DOUBLE AS monthly_revenue,
       sum(profit)::DOUBLE AS monthly_profit, count(DISTINCT order_id) AS monthly_orders
FROM wh_fact_orders JOIN wh_dim_date USING (date_key)
GROUP BY ALL
ORDER BY ALL NULLS FIRST
