SELECT date_key, count(*) AS n_rows, min(fact_id) AS min_fact_id, max(fact_id) AS max_fact_id, sum(sales)::DOUBLE AS revenue
FROM wh_fact_orders
GROUP BY date_key
