-- uses: labelled_facts
SELECT grouping(order_year, category, region, segment)::INTEGER AS totalled, order_year, category, region, segment,
       sum(sales)::DOUBLE AS revenue, sum(profit)::DOUBLE AS profit,
       round((100 * sum(profit) / nullif(sum(sales), 0))::DECIMAL(38, 10), 2)::DOUBLE AS margin_pct,
       count(DISTINCT order_id) AS orders
FROM labelled_facts
GROUP BY CUBE (order_year, category, region, segment)
HAVING count(*) > 0
