-- The raw lines with every missing value made null.
-- uses: missing_markers
SELECT src_pos,
       CASE WHEN order_id NOT IN (FROM missing_markers) THEN order_id END AS order_id,
       CASE WHEN order_date NOT IN (FROM missing_markers) THEN order_date END AS order_date,
       CASE WHEN ship_date NOT IN (FROM missing_markers) THEN ship_date END AS ship_date,
       CASE WHEN ship_mode NOT IN (FROM missing_markers) THEN ship_mode END AS ship_mode,
       CASE WHEN customer_id NOT IN (FROM missing_markers) THEN customer_id END AS customer_id,
       CASE WHEN customer_name NOT IN (FROM missing_markers) THEN customer_name END AS customer_name,
       CASE WHEN segment NOT IN (FROM missing_markers) THEN segment END AS segment,
       CASE WHEN country NOT IN (FROM missing_markers) THEN country END AS country,
       CASE WHEN city NOT IN (FROM missing_markers) THEN city END AS city,
       CASE WHEN state NOT IN (FROM missing_markers) THEN state END AS state,
       CASE WHEN postal_code NOT IN (FROM missing_markers) THEN postal_code END AS postal_code,
       CASE WHEN region NOT IN (FROM missing_markers) THEN region END AS region,
       CASE WHEN product_id NOT IN (FROM missing_markers) THEN product_id END AS product_id,
       CASE WHEN category NOT IN (FROM missing_markers) THEN category END AS category,
       CASE WHEN sub_category NOT IN (FROM missing_markers) THEN sub_category END AS sub_category,
       CASE WHEN product_name NOT IN (FROM missing_markers) THEN product_name END AS product_name,
       CASE WHEN sales NOT IN (FROM missing_markers) THEN sales END AS sales,
       CASE WHEN quantity NOT IN (FROM missing_markers) THEN quantity END AS quantity,
       CASE WHEN discount NOT IN (FROM missing_markers) THEN discount END AS discount,
       CASE WHEN profit NOT IN (FROM missing_markers) THEN profit END AS profit,
       uploaded_at, source_label
FROM raw_order_lines
