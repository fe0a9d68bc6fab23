-- uses: export_fields, normalize_export_headers, missing_markers
WITH shapes AS (
    SELECT file_id,
           count(*) FILTER (row_no > 0) AS n_rows,
           coalesce(any_value(fields) FILTER (row_no = 0), []) AS header
    FROM (SELECT DISTINCT file_id FROM export_lines) LEFT JOIN export_fields USING (file_id)
    GROUP BY file_id
), verdicts AS (
    SELECT file_id, n_rows, len(header)::INTEGER AS n_cols,
           coalesce(array_to_string([
               required FOR required IN [
                   'Order ID', 'Order Date', 'Ship Date', 'Customer Name', 'Segment', 'Region',
                   'Category', 'Sub-Category', 'Sales', 'Quantity', 'Discount', 'Profit'
               ] IF NOT list_contains(header, required)
           ], ','), '') AS missing_headers,
           CASE WHEN missing_headers <> '' THEN 'missing_columns'
                WHEN n_rows < 1000 THEN 'too_few_rows' ELSE 'passed' END AS status
    FROM shapes
), high AS (
    SELECT file_id, field_no, raw_header
    FROM normalize_export_headers JOIN export_fields USING (file_id)
    WHERE row_no > 0
    GROUP BY ALL
    HAVING 5 * count(*) FILTER (coalesce(fields[field_no], '') IN (FROM missing_markers)) > count(*)
), warnings AS (
    SELECT file_id, string_agg(raw_header, ',' ORDER BY field_no) AS headers FROM high GROUP BY file_id
)
SELECT verdicts.*, CASE WHEN status = 'passed' THEN coalesce(headers, '') END AS high_null_headers
FROM verdicts LEFT JOIN warnings USING (file_id)
