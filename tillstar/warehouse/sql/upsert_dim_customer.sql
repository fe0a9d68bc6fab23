-- uses: build_dim_customer
SELECT old.customer_key, old.customer_id,
       CASE WHEN new.customer_key IS NULL THEN old.customer_name ELSE new.customer_name END AS customer_name,
       CASE WHEN new.customer_key IS NULL THEN old.segment ELSE new.segment END AS segment,
       CASE WHEN new.customer_key IS NOT NULL
                 AND (old.customer_name, old.segment) IS DISTINCT FROM (new.customer_name, new.segment)
            THEN 'updated' ELSE 'unchanged' END AS outcome
FROM wh_dim_customer old
LEFT JOIN build_dim_customer new ON old.customer_id IS NOT DISTINCT FROM new.customer_id
UNION ALL
SELECT (SELECT coalesce(max(customer_key), 0) FROM wh_dim_customer) + row_number() OVER (ORDER BY customer_key),
       customer_id, customer_name, segment, 'inserted'
FROM build_dim_customer new
WHERE NOT EXISTS (FROM wh_dim_customer old WHERE old.customer_id IS NOT DISTINCT FROM new.customer_id)
