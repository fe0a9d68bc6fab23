WITH ranked AS (
    SELECT order_year, region, sum(sales)::DOUBLE AS revenue,
           (rank() OVER (PARTITION BY order_year ORDER BY sum(sales) DESC))::INTEGER AS revenue_rank,
           (max(sum(sales)) OVER (PARTITION BY order_year) - sum(sales))::DOUBLE AS gap_to_leader
    FROM wh_fact_orders JOIN wh_dim_date USING (date_key) JOIN wh_dim_location USING (location_key)
    WHERE order_year IS NOT NULL AND region IS NOT NULL AND sales IS NOT NULL
    GROUP BY order_year, region
)
SELECT this.*, earlier.revenue_rank - this.revenue_rank AS rank_change
FROM ranked this LEFT JOIN ranked earlier ON earlier.region = this.region AND earlier.order_year = this.order_year - 1
