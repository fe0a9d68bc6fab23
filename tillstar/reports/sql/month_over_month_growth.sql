WITH months AS (
    SELECT sub_category, date_trunc('month', order_date)::DATE AS month_start, sum(sales) AS amount
    FROM wh_fact_orders JOIN wh_dim_date USING (date_key) JOIN wh_dim_product USING (product_key)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, lag(month_start) OVER series AS previous_month, lag(amount) OVER series AS previous
    FROM months
    WINDOW series AS (PARTITION BY sub_category ORDER BY month_start)
)
SELECT sub_category, month_start, amount::DOUBLE AS revenue, previous_month,
       round((100 * (amount - previous) / nullif(previous, 0))::DECIMAL(38, 10), 2)::DOUBLE AS growth_pct
FROM compared
