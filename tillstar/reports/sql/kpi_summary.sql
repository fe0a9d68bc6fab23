SELECT sum(sales)::DOUBLE AS total_revenue, sum(profit)::DOUBLE AS total_profit, count(DISTINCT order_id) AS total_orders,
       round((sum(sales) / count(sales))::DECIMAL(38, 10), 2)::DOUBLE AS avg_order_value,
       round((100 * sum(profit) / nullif(sum(sales), 0))::DECIMAL(38, 10), 2)::DOUBLE AS overall_margin_pct
FROM wh_fact_orders
