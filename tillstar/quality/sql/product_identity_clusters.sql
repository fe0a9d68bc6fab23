-- uses: present_values
WITH RECURSIVE namings AS (
    SELECT DISTINCT product_id, product_name FROM present_values WHERE product_id IS NOT NULL
), reach (product_id, reached) AS (
    SELECT product_id, product_id FROM namings
    UNION
    SELECT r.product_id, b.product_id
    FROM reach r JOIN namings a ON a.product_id = r.reached JOIN namings b ON b.product_name = a.product_name
)
SELECT r.product_id, min(reached) AS cluster_id, count(DISTINCT reached) AS cluster_size,
       count(DISTINCT product_name) AS n_names
FROM reach r JOIN namings n ON n.product_id = r.reached
GROUP BY r.product_id
