-- The rows of the exports that pass validation and have all twenty columns, as raw lines.
-- uses: read_export_csv, validate_export_files, normalize_export_headers
SELECT row_number() OVER (ORDER BY file_id, row_no) AS src_pos, * EXCLUDE (file_id, row_no),
       now() AS uploaded_at, 'branch-export' AS source_label
FROM read_export_csv
WHERE file_id IN (SELECT file_id FROM validate_export_files WHERE status = 'passed')
  AND file_id IN (
      SELECT file_id FROM normalize_export_headers WHERE is_known GROUP BY file_id HAVING count(DISTINCT column_name) = 20
  )
