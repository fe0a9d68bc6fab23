SELECT *, NULL::BIGINT AS last_change_id
FROM wh_fact_orders
WHERE fact_id NOT IN (SELECT fact_id FROM fact_order_changes)
UNION ALL
SELECT DISTINCT * EXCLUDE (change_id, changed_at, change_kind), change_id
FROM fact_order_changes
WHERE change_kind <> 'delete' AND change_id IN (SELECT max(change_id) FROM fact_order_changes GROUP BY fact_id)
