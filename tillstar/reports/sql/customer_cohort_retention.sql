WITH visits AS (
    SELECT customer_key, date_trunc('month', order_date)::DATE AS month_start,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_key))::DATE AS cohort_month
    FROM wh_fact_orders JOIN wh_dim_customer USING (customer_key) JOIN wh_dim_date USING (date_key)
    WHERE order_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_key) AS cohort_size FROM visits GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
       count(DISTINCT customer_key) AS active_customers, cohort_size,
       100 * active_customers / cohort_size AS retention_pct
FROM visits JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
