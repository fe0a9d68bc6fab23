-- One row per raw line and column, with missing values as null.
-- uses: present_values
SELECT src_pos, source_label, column_name, raw_value
FROM present_values
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (src_pos, source_label, uploaded_at))))
