-- uses: standard_labels
WITH spellings AS (
    SELECT column_name, raw_value, count(*) AS n_rows
    FROM raw_order_lines UNPIVOT (raw_value FOR column_name IN (segment, region, category, sub_category, ship_mode))
    GROUP BY ALL
)
SELECT column_name, raw_value, clean_value, n_rows FROM spellings LEFT JOIN standard_labels USING (raw_value)
