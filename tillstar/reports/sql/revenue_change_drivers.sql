WITH sold AS (
    SELECT category, product_key, order_year, sum(sales)::DOUBLE AS revenue, sum(quantity)::DOUBLE AS units
    FROM wh_fact_orders JOIN wh_dim_product USING (product_key) JOIN wh_dim_date USING (date_key)
    WHERE sales IS NOT NULL AND quantity > 0 AND order_year IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT coalesce(new.category, old.category) AS category, coalesce(new.order_year, old.order_year + 1) AS order_year,
           old.revenue AS r0, new.revenue AS r1, old.units AS q0, new.units AS q1, q0 + q1 IS NOT NULL AS continuing
    FROM sold new FULL JOIN sold old ON new.product_key = old.product_key AND new.order_year = old.order_year + 1
), totals AS (
    SELECT category, order_year, sum(r0) AS previous_revenue, sum(r1) AS revenue,
           sum(r0) FILTER (continuing) AS kept_before, sum(r1) FILTER (continuing) AS kept_after,
           kept_before * sum(q1) FILTER (continuing) / sum(q0) FILTER (continuing) AS at_old_mix,
           sum(q1 * r0 / q0) AS at_old_prices,
           sum(r1) FILTER (NOT continuing) AS gained, sum(r0) FILTER (NOT continuing) AS lost
    FROM paired GROUP BY category, order_year
)
SELECT category, order_year, round(previous_revenue, 2) AS previous_revenue, round(revenue, 2) AS revenue,
       coalesce(round(at_old_mix - kept_before, 6), 0) AS volume_effect,
       coalesce(round(at_old_prices - at_old_mix, 6), 0) AS mix_effect,
       coalesce(round(kept_after - at_old_prices, 6), 0) AS price_effect,
       coalesce(round(gained, 6), 0) AS gained_effect, coalesce(round(-lost, 6), 0) AS lost_effect
FROM totals WHERE previous_revenue IS NOT NULL AND revenue IS NOT NULL
