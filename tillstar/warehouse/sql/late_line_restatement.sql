-- uses: clean_order_lines
WITH arrivals AS (
    SELECT date_trunc('month', l.order_date)::DATE AS month_start,
           date_diff('month', date_trunc('month', l.order_date), make_timestamp(epoch_us(uploaded_at)))::INTEGER AS lag_months,
           count(*) AS n_lines, coalesce(sum(l.sales::DECIMAL(28, 2)), 0) AS amount
    FROM clean_order_lines l JOIN raw_order_lines USING (src_pos)
    WHERE l.order_date IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, lag_months, n_lines, amount::DOUBLE AS revenue,
       (sum(amount) OVER (PARTITION BY month_start ORDER BY lag_months))::DOUBLE AS known_revenue,
       100 * known_revenue / nullif(sum(amount) OVER (PARTITION BY month_start), 0) AS complete_pct
FROM arrivals
