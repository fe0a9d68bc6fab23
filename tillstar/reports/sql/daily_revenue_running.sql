WITH lines AS (
    SELECT region, order_date, sales
    FROM wh_fact_orders JOIN wh_dim_date USING (date_key) JOIN wh_dim_location USING (location_key)
    WHERE order_date IS NOT NULL
), calendar AS (
    SELECT region,
           unnest((SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY) FROM lines))::DATE AS order_date
    FROM (SELECT DISTINCT region FROM lines)
), days AS (
    SELECT c.region, c.order_date, coalesce(sum(sales), 0) AS amount
    FROM calendar c LEFT JOIN lines l ON l.region IS NOT DISTINCT FROM c.region AND l.order_date = c.order_date
    GROUP BY ALL
)
SELECT region, order_date, amount::DOUBLE AS revenue,
       avg(amount) OVER (PARTITION BY region ORDER BY order_date ROWS 27 PRECEDING) AS avg_28_days,
       (sum(amount) OVER (PARTITION BY region, year(order_date) ORDER BY order_date))::DOUBLE AS ytd_revenue
FROM days
