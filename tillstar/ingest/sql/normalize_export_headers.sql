-- uses: export_fields
WITH usual AS (
    SELECT unnest([
        'Order ID', 'Order Date', 'Ship Date', 'Ship Mode', 'Customer ID', 'Customer Name', 'Segment',
        'Country', 'City', 'State', 'Postal Code', 'Region', 'Product ID', 'Category', 'Sub-Category',
        'Product Name', 'Sales', 'Quantity', 'Discount', 'Profit'
    ]) AS header
), headers AS (
    SELECT file_id, generate_subscripts(fields, 1)::INTEGER AS field_no, unnest(fields) AS raw_header
    FROM export_fields
    WHERE row_no = 0
), named AS (
    SELECT *, translate(lower(regexp_replace(raw_header, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), ' -', '__') AS column_name
    FROM headers
)
SELECT *,
       column_name IN (SELECT translate(lower(header), ' -', '__') FROM usual) AS is_known,
       raw_header IN (FROM usual) AS is_standard,
       count(*) OVER (PARTITION BY file_id, column_name) > 1 AS clashes
FROM named
