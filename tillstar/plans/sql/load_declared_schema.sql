-- uses: star_cells, oversized_cells
WITH too_large AS (
    SELECT DISTINCT table_name, row_key, oversized FROM oversized_cells WHERE oversized
), checked AS (
    SELECT table_name, row_key,
           any_value(value) FILTER (column_name IN ('customer_id', 'product_id', 'order_date')) AS natural_key,
           CASE WHEN bool_or(value IS NULL AND column_name <> 'postal_code') THEN 'not_null'
                WHEN bool_or(oversized) THEN 'type' END AS fault
    FROM star_cells LEFT JOIN too_large USING (table_name, row_key)
    GROUP BY ALL
), members AS (
    SELECT table_name, row_key,
           coalesce(fault, CASE WHEN natural_key IS NOT NULL AND row_key > min(row_key) OVER rivals
                                THEN 'unique' ELSE 'loaded' END) AS outcome
    FROM checked
    WHERE table_name <> 'fact_orders'
    WINDOW rivals AS (PARTITION BY table_name, natural_key, fault)
), loaded AS (
    SELECT * FROM members WHERE outcome = 'loaded'
), facts AS (
    SELECT table_name, row_key,
           coalesce(fault, CASE WHEN date_key IN (SELECT row_key FROM loaded WHERE table_name = 'dim_date')
                                 AND customer_key IN (SELECT row_key FROM loaded WHERE table_name = 'dim_customer')
                                 AND product_key IN (SELECT row_key FROM loaded WHERE table_name = 'dim_product')
                                 AND location_key IN (SELECT row_key FROM loaded WHERE table_name = 'dim_location')
                                THEN 'loaded' ELSE 'foreign_key' END)
    FROM checked JOIN wh_fact_orders ON row_key = fact_id
    WHERE table_name = 'fact_orders'
)
SELECT table_name, outcome, count(*) AS n_rows, min(row_key) AS min_key, max(row_key) AS max_key
FROM (FROM members UNION ALL FROM facts)
GROUP BY ALL
