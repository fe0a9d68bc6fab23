-- uses: clean_values
WITH placed AS (
    SELECT make_timestamp(epoch_us(uploaded_at))::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start, v.category, v.sales
    FROM clean_values v JOIN raw_order_lines USING (src_pos)
)
SELECT window_start, category, count(*) AS n_lines, sum(sales::DECIMAL(28, 2))::DOUBLE AS revenue FROM placed GROUP BY ALL
