-- uses: labelled_facts
WITH passing AS (
    SELECT 'unfiltered' AS view_name, * FROM labelled_facts
    UNION ALL
    SELECT 'year_2022', * FROM labelled_facts WHERE year(order_date) = 2022
    UNION ALL
    SELECT 'focus', * FROM labelled_facts
    WHERE order_date BETWEEN '2020-07-01' AND '2022-06-30' AND category IN ('Gadgets', 'Furnishings')
      AND region IN ('Saltcoast', 'Highmoor', 'Østmere') AND segment IN ('Household', 'Small Business')
    UNION ALL
    SELECT 'no_match', * FROM labelled_facts WHERE region = 'Nowhere'
)
SELECT view_name, sum(sales)::DOUBLE AS total_revenue, sum(profit)::DOUBLE AS total_profit,
       count(DISTINCT order_id) AS total_orders,
       round((sum(sales) / count(sales))::DECIMAL(38, 10), 2)::DOUBLE AS avg_order_value,
       round((100 * sum(profit) / nullif(sum(sales), 0))::DECIMAL(38, 10), 2)::DOUBLE AS overall_margin_pct
FROM (VALUES ('unfiltered'), ('year_2022'), ('focus'), ('no_match')) views (view_name)
LEFT JOIN passing USING (view_name)
GROUP BY view_name
