WITH members AS (
    SELECT 'date' AS dimension, date_key AS key,
           if(order_date IS NULL, date_key, min(date_key) OVER (PARTITION BY order_date)) AS target
    FROM wh_dim_date
    UNION ALL
    SELECT 'customer', customer_key, if(customer_id IS NULL, customer_key, min(customer_key) OVER (PARTITION BY customer_id))
    FROM wh_dim_customer
    UNION ALL
    SELECT 'product', product_key, if(product_id IS NULL, product_key, min(product_key) OVER (PARTITION BY product_id))
    FROM wh_dim_product
    UNION ALL
    SELECT 'location', location_key, min(location_key) OVER (PARTITION BY country, city, state, postal_code, region)
    FROM wh_dim_location
), pointers AS (
    SELECT fact_id, unnest(['date', 'customer', 'product', 'location']) AS dimension,
           unnest([date_key, customer_key, product_key, location_key]) AS key
    FROM wh_fact_orders
), unknowns AS (
    SELECT dimension, max(key) AS unknown_key
    FROM (SELECT dimension, key - 1 AS key FROM members WHERE key < 0 UNION SELECT dimension, -1 FROM pointers)
    ANTI JOIN members USING (dimension, key)
    GROUP BY dimension
), repaired AS (
    SELECT fact_id, map(list(dimension), list(coalesce(target, unknown_key))) AS keys,
           bool_or(key IS DISTINCT FROM coalesce(target, unknown_key)) AS rekeyed,
           bool_or(dimension = 'product' AND target IS NOT NULL) AS has_product
    FROM pointers LEFT JOIN members USING (dimension, key) JOIN unknowns USING (dimension)
    GROUP BY fact_id
)
SELECT fact_id, order_id, keys['date'] AS date_key, keys['customer'] AS customer_key, keys['product'] AS product_key,
       keys['location'] AS location_key, sales, profit,
       CASE WHEN order_id IS NOT NULL AND has_product AND fact_id > min(fact_id) OVER (PARTITION BY order_id, keys['product'])
            THEN 'dropped' WHEN rekeyed THEN 'rekeyed' ELSE 'unchanged' END AS outcome
FROM wh_fact_orders JOIN repaired USING (fact_id)
