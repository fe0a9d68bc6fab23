-- uses: clean_order_lines
SELECT row_number() OVER (ORDER BY order_date NULLS LAST) AS date_key, *
FROM (SELECT DISTINCT order_date, order_year, order_month, order_month_name, order_quarter FROM clean_order_lines)
