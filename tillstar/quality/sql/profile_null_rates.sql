-- uses: raw_cells
SELECT source_label, column_name, count(*) AS n_rows, count(*) - count(raw_value) AS n_missing,
       100 * n_missing / n_rows AS null_pct, 5 * n_missing > n_rows AS high
FROM raw_cells
GROUP BY source_label, column_name
