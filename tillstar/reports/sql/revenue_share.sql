WITH members AS (
    SELECT 'category' AS breakdown, category AS member, sales FROM wh_fact_orders JOIN wh_dim_product USING (product_key)
    UNION ALL
    SELECT 'region', region, sales FROM wh_fact_orders JOIN wh_dim_location USING (location_key)
    UNION ALL
    SELECT 'segment', segment, sales FROM wh_fact_orders JOIN wh_dim_customer USING (customer_key)
)
SELECT breakdown, member, sum(sales)::DOUBLE AS revenue,
       round((100 * sum(sales) / nullif(sum(sum(sales)) OVER whole, 0))::DECIMAL(38, 10), 2)::DOUBLE AS share_pct
FROM members
GROUP BY breakdown, member
WINDOW whole AS (PARTITION BY breakdown)
