SELECT (3 - grouping(region) - grouping(state) - grouping(city))::INTEGER AS depth, region, state, city,
       sum(sales)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit,
       round((100 * sum(profit) / nullif(sum(sales), 0))::DECIMAL(38, 10), 2)::DOUBLE AS margin_pct,
       count(DISTINCT order_id) AS orders
FROM wh_fact_orders JOIN wh_dim_location USING (location_key)
GROUP BY ROLLUP (region, state, city)
HAVING count(*) > 0
