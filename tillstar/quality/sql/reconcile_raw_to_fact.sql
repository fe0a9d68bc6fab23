-- uses: clean_values, keyed_lines
WITH copies AS (
    SELECT order_date, sales::DECIMAL(28, 2) AS sales,
           (SELECT count(*) FROM keyed_lines k WHERE k.src_pos = v.src_pos)::INTEGER AS n
    FROM clean_values v
)
SELECT date_trunc('month', order_date)::DATE AS month_start,
       count(*) AS raw_lines, coalesce(sum(sales), 0)::DOUBLE AS raw_revenue,
       count(*) FILTER (n = 0) AS dropped_lines, coalesce(sum(sales) FILTER (n = 0), 0)::DOUBLE AS dropped_revenue,
       sum(greatest(n - 1, 0))::BIGINT AS added_lines, coalesce(sum(greatest(n - 1, 0) * sales), 0)::DOUBLE AS added_revenue,
       sum(n)::BIGINT AS fact_lines, coalesce(sum(n * sales), 0)::DOUBLE AS fact_revenue
FROM copies
GROUP BY ALL
