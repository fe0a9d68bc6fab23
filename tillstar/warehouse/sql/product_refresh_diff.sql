-- uses: build_dim_product
WITH old AS (
    SELECT * FROM wh_dim_product WHERE product_key IN (SELECT min(product_key) FROM wh_dim_product GROUP BY product_id)
)
SELECT coalesce(old.product_id, new.product_id) AS product_id,
       CASE WHEN old.product_key IS NULL THEN 'added'
            WHEN new.product_key IS NULL THEN 'removed'
            WHEN (old.product_name, old.category, old.sub_category)
                 IS DISTINCT FROM (new.product_name, new.category, new.sub_category) THEN 'changed'
            ELSE 'same' END AS status,
       old.product_key AS old_key, new.product_key AS new_key,
       old.product_name AS old_name, new.product_name AS new_name,
       (old.product_key <> new.product_key) IS TRUE AS key_moved
FROM old FULL JOIN build_dim_product new ON old.product_id IS NOT DISTINCT FROM new.product_id
