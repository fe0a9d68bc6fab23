-- uses: raw_cells, readable_dates, readable_numbers
SELECT src_pos, column_name, raw_value, CASE WHEN month_first IS NULL THEN 'bad_date' ELSE 'month_first' END AS reason
FROM raw_cells LEFT JOIN readable_dates USING (raw_value)
WHERE column_name IN ('order_date', 'ship_date') AND raw_value IS NOT NULL AND day_first IS NULL
UNION ALL
SELECT src_pos, column_name, raw_value, 'bad_number'
FROM raw_cells LEFT JOIN readable_numbers USING (raw_value)
WHERE raw_value IS NOT NULL
  AND (column_name IN ('sales', 'discount', 'profit') AND amount IS NULL OR column_name = 'quantity' AND whole IS NULL)
