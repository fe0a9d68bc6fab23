WITH years AS (
    SELECT order_year, sum(sales) AS revenue, lag(sum(sales)) OVER (ORDER BY order_year NULLS FIRST) AS previous
    FROM wh_fact_orders JOIN wh_dim_date USING (date_key)
    GROUP BY order_year
)
SELECT order_year, revenue::DOUBLE AS annual_revenue,
       round((100 * (revenue - previous) / nullif(previous, 0))::DECIMAL(38, 10), 2)::DOUBLE AS yoy_growth_pct
FROM years
ORDER BY order_year NULLS FIRST
