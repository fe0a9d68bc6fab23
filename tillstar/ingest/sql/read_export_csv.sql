-- uses: export_fields, normalize_export_headers
WITH layouts AS (
    SELECT file_id, list(column_name ORDER BY field_no) AS names FROM normalize_export_headers GROUP BY file_id
)
SELECT file_id, row_no,
       nullif(fields[list_position(names, 'order_id')], '') AS order_id,
       nullif(fields[list_position(names, 'order_date')], '') AS order_date,
       nullif(fields[list_position(names, 'ship_date')], '') AS ship_date,
       nullif(fields[list_position(names, 'ship_mode')], '') AS ship_mode,
       nullif(fields[list_position(names, 'customer_id')], '') AS customer_id,
       nullif(fields[list_position(names, 'customer_name')], '') AS customer_name,
       nullif(fields[list_position(names, 'segment')], '') AS segment,
       nullif(fields[list_position(names, 'country')], '') AS country,
       nullif(fields[list_position(names, 'city')], '') AS city,
       nullif(fields[list_position(names, 'state')], '') AS state,
       nullif(fields[list_position(names, 'postal_code')], '') AS postal_code,
       nullif(fields[list_position(names, 'region')], '') AS region,
       nullif(fields[list_position(names, 'product_id')], '') AS product_id,
       nullif(fields[list_position(names, 'category')], '') AS category,
       nullif(fields[list_position(names, 'sub_category')], '') AS sub_category,
       nullif(fields[list_position(names, 'product_name')], '') AS product_name,
       nullif(fields[list_position(names, 'sales')], '') AS sales,
       nullif(fields[list_position(names, 'quantity')], '') AS quantity,
       nullif(fields[list_position(names, 'discount')], '') AS discount,
       nullif(fields[list_position(names, 'profit')], '') AS profit
FROM export_fields JOIN layouts USING (file_id)
WHERE row_no > 0
