-- uses: raw_cells
WITH positions AS (
    SELECT column_name, row_number() OVER () AS position FROM (DESCRIBE raw_order_lines)
), counts AS (
    SELECT make_timestamp(epoch_us(uploaded_at))::DATE AS upload_date, source_label, column_name, position,
           count(*) AS n_rows, count(*) - count(raw_value) AS n_missing
    FROM raw_cells JOIN raw_order_lines USING (src_pos, source_label) JOIN positions USING (column_name)
    GROUP BY ALL
)
SELECT upload_date, source_label, n_rows, n_rows < 1000 AS too_few_rows,
       first(column_name ORDER BY n_missing DESC, position) FILTER (n_missing > 0) AS worst_column,
       max(n_missing) AS worst_missing, (count(*) FILTER (5 * n_missing > n_rows))::INTEGER AS n_high_columns
FROM counts
GROUP BY upload_date, source_label, n_rows
