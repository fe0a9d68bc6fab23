-- Each stored value that has a declared limit, and whether it breaks it.
-- uses: star_columns, star_cells
SELECT table_name, column_name, row_key,
       CASE WHEN column_name = 'order_month_name' THEN length(value) > 10
            WHEN column_name IN ('customer_id', 'product_id', 'postal_code') THEN length(value) > 20
            WHEN column_name IN ('order_id', 'ship_mode', 'segment', 'region') THEN length(value) > 30
            WHEN column_name IN ('category', 'sub_category', 'country') THEN length(value) > 50
            WHEN column_name IN ('customer_name', 'city', 'state') THEN length(value) > 100
            WHEN column_name = 'product_name' THEN length(value) > 200
            WHEN column_name = 'order_year' THEN try_cast(value AS DOUBLE) NOT BETWEEN -32768 AND 32767
            WHEN column_name IN ('sales', 'profit') THEN abs(try_cast(value AS DOUBLE)) > 99999999.99
            WHEN column_name = 'discount' THEN abs(try_cast(value AS DOUBLE)) > 99.99
            WHEN column_name = 'profit_margin' THEN abs(try_cast(value AS DOUBLE)) > 9999.99
            ELSE try_cast(value AS DOUBLE) NOT BETWEEN -128 AND 127 END AS oversized
FROM star_columns LEFT JOIN star_cells USING (table_name, column_name)
WHERE column_type NOT IN ('BIGINT', 'DATE')
