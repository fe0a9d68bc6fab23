-- uses: apply_fact_changes
WITH touched AS (
    SELECT DISTINCT date_trunc('month', order_date)::DATE AS month_start
    FROM (FROM wh_fact_orders UNION ALL BY NAME FROM apply_fact_changes) LEFT JOIN wh_dim_date USING (date_key)
    WHERE fact_id IN (SELECT fact_id FROM fact_order_changes)
), months AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, count(*) AS n_lines, count(DISTINCT order_id) AS orders,
           sum(sales)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit
    FROM apply_fact_changes LEFT JOIN wh_dim_date USING (date_key)
    GROUP BY ALL
)
SELECT *, EXISTS (FROM touched t WHERE t.month_start IS NOT DISTINCT FROM m.month_start) AS touched FROM months m
