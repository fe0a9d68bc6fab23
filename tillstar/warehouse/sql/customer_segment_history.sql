-- uses: clean_order_lines
WITH days AS (
    SELECT customer_id, order_date, arg_max(segment, src_pos) AS segment
    FROM clean_order_lines
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND segment IS NOT NULL
    GROUP BY ALL
), starts AS (
    SELECT * FROM days QUALIFY segment IS DISTINCT FROM lag(segment) OVER (PARTITION BY customer_id ORDER BY order_date)
), versions AS (
    SELECT customer_id, (row_number() OVER history)::INTEGER AS version_no, segment,
           order_date AS valid_from, lead(order_date) OVER history AS valid_to
    FROM starts
    WINDOW history AS (PARTITION BY customer_id ORDER BY order_date)
)
SELECT v.*, count(*) AS n_lines, sum(sales::DECIMAL(28, 2))::DOUBLE AS revenue
FROM versions v
JOIN clean_order_lines l
  ON l.customer_id = v.customer_id AND l.order_date >= valid_from AND l.order_date < coalesce(valid_to, 'infinity')
GROUP BY ALL
