-- uses: clean_order_lines
WITH claims AS (
    SELECT src_pos, attribute, value,
           CASE WHEN attribute IN ('customer_name', 'segment') THEN customer_id ELSE product_id END AS natural_id
    FROM clean_order_lines
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (customer_name, segment, product_name, category, sub_category))
), judged AS (
    SELECT *, first(value) OVER (PARTITION BY attribute, natural_id ORDER BY src_pos) AS kept_value
    FROM claims
    WHERE natural_id IS NOT NULL
)
SELECT attribute, natural_id, kept_value, count(DISTINCT [value]) AS n_values, count(*) AS n_lines,
       count(*) FILTER (value IS DISTINCT FROM kept_value) AS n_overruled
FROM judged
GROUP BY ALL
HAVING n_values > 1
