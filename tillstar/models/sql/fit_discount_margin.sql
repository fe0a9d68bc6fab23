WITH points AS (
    SELECT sub_category, sales::DOUBLE AS w, discount::DOUBLE AS x, 100 * profit / sales AS y,
           sum(w * x) OVER own / sum(w) OVER own AS mean_x, sum(w * y) OVER own / sum(w) OVER own AS mean_y
    FROM wh_fact_orders JOIN wh_dim_product USING (product_key)
    WHERE sales > 0 AND discount IS NOT NULL AND profit IS NOT NULL
    WINDOW own AS (PARTITION BY sub_category)
), fits AS (
    SELECT sub_category, count(*) AS n_lines, max(mean_x) AS centre_x, max(mean_y) AS centre_y,
           CASE WHEN count(DISTINCT x) > 1 THEN sum(w * (x - mean_x) * (y - mean_y)) / sum(w * (x - mean_x) ** 2) END AS slope
    FROM points
    GROUP BY sub_category
)
SELECT sub_category, n_lines, centre_y - slope * centre_x AS intercept, slope,
       CASE WHEN slope < -0.001 THEN -intercept / slope END AS break_even_discount
FROM fits
