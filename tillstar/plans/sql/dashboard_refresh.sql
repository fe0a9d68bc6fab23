-- uses: kpi_summary, monthly_trend, revenue_by_category, top_sub_categories
-- uses: revenue_by_region, segment_breakdown, yoy_growth, top_products
SELECT * REPLACE (row_no::INTEGER AS row_no)
FROM (
    SELECT 'kpi_summary', 1, NULL::VARCHAR, NULL::VARCHAR, total_revenue, total_profit, total_orders, overall_margin_pct
    FROM kpi_summary
    UNION ALL
    SELECT 'monthly_trend',
           row_number() OVER (ORDER BY order_year NULLS FIRST, order_month NULLS FIRST, order_month_name NULLS FIRST),
           order_year::VARCHAR, order_month::VARCHAR, monthly_revenue, monthly_profit, monthly_orders, NULL
    FROM monthly_trend
    UNION ALL
    SELECT 'revenue_by_category', row_number() OVER (ORDER BY revenue DESC, category NULLS FIRST),
           category, NULL, revenue, profit, orders, margin_pct
    FROM revenue_by_category
    UNION ALL
    SELECT 'top_sub_categories', row_number() OVER (ORDER BY revenue DESC, sub_category NULLS FIRST, category NULLS FIRST),
           sub_category, category, revenue, profit, NULL, NULL
    FROM top_sub_categories
    UNION ALL
    SELECT 'revenue_by_region', row_number() OVER (ORDER BY revenue DESC, region NULLS FIRST),
           region, NULL, revenue, profit, orders, margin_pct
    FROM revenue_by_region
    UNION ALL
    SELECT 'segment_breakdown', row_number() OVER (ORDER BY revenue DESC, segment NULLS FIRST),
           segment, NULL, revenue, NULL, orders, margin_pct
    FROM segment_breakdown
    UNION ALL
    SELECT 'yoy_growth', row_number() OVER (ORDER BY order_year NULLS FIRST),
           order_year::VARCHAR, NULL, annual_revenue, NULL, NULL, yoy_growth_pct
    FROM yoy_growth
    UNION ALL
    SELECT 'top_products', row_number() OVER (ORDER BY total_profit DESC, product_name NULLS FIRST, category NULLS FIRST),
           product_name, category, total_revenue, total_profit, NULL, NULL
    FROM top_products
) charts (report, row_no, group_1, group_2, revenue, profit, orders, pct)
