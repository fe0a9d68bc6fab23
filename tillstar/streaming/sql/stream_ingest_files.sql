-- uses: validate_export_files, read_export_csv
SELECT file_id, status, n_rows,
       count(row_no) FILTER (status = 'passed') AS landed_rows,
       count(DISTINCT order_id) FILTER (status = 'passed') AS landed_orders
FROM validate_export_files LEFT JOIN read_export_csv USING (file_id)
GROUP BY ALL
