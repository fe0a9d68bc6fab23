WITH lines AS (
    SELECT region, category, 12 * year(order_date) + month(order_date) AS month_no, sales
    FROM wh_fact_orders
    JOIN wh_dim_date USING (date_key) JOIN wh_dim_product USING (product_key) JOIN wh_dim_location USING (location_key)
    WHERE order_date IS NOT NULL
), zeros AS (
    SELECT *, unnest((SELECT generate_series(min(month_no), max(month_no)) FROM lines)), 0
    FROM (SELECT DISTINCT region, category FROM lines)
), months AS (
    SELECT region, category, month_no, sum(sales) AS revenue FROM (FROM lines UNION ALL FROM zeros) GROUP BY ALL
)
SELECT region, category, count(*)::INTEGER AS n_months, avg(revenue) AS mean_revenue,
       CASE WHEN n_months > 1 THEN regr_slope(revenue, month_no) END AS slope,
       CASE WHEN slope > 0.005 THEN 'up' WHEN slope < -0.005 THEN 'down' WHEN n_months > 1 THEN 'flat' END AS direction
FROM months
GROUP BY region, category
