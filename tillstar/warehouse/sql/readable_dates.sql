-- Every date text of the raw lines, read day first and month first.
SELECT raw_value,
       try_strptime(raw_value, '%d/%m/%Y')::DATE AS day_first,
       try_strptime(raw_value, '%m/%d/%Y')::DATE AS month_first
FROM (SELECT DISTINCT unnest([order_date, ship_date]) AS raw_value FROM raw_order_lines)
WHERE regexp_full_match(raw_value, '\d\d?/\d\d?/\d{4}') AND raw_value NOT LIKE '%0000'
