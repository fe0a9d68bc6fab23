WITH times AS (
    SELECT ship_mode, region, count(*) AS n_lines,
           coalesce(list(days_to_ship ORDER BY days_to_ship) FILTER (days_to_ship >= 0), []) AS days
    FROM wh_fact_orders JOIN wh_dim_location USING (location_key)
    GROUP BY ALL
)
SELECT ship_mode, region, n_lines, n_lines - len(days) AS n_invalid, list_avg(days) AS avg_days,
       days[ceil(0.5 * len(days))::BIGINT] AS p50_days, days[ceil(0.95 * len(days))::BIGINT] AS p95_days,
       days[-1] AS max_days
FROM times
