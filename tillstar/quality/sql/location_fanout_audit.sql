-- uses: clean_order_lines
SELECT city, state, postal_code, count(DISTINCT [country, region]) AS n_locations, count(*) AS n_lines,
       n_lines * (n_locations - 1) AS extra_rows,
       (sum(sales::DECIMAL(28, 2)) * (n_locations - 1))::DOUBLE AS extra_revenue
FROM clean_order_lines
GROUP BY city, state, postal_code
HAVING n_locations > 1
