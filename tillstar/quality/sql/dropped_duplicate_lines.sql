-- uses: present_values
WITH contents AS (
    SELECT src_pos, order_id, product_id, [*COLUMNS(* EXCLUDE (src_pos, source_label, uploaded_at))] AS content
    FROM present_values
)
SELECT src_pos, order_id, product_id, first(src_pos) OVER versions AS kept_src_pos,
       content IS NOT DISTINCT FROM first(content) OVER versions AS exact_copy
FROM contents
WINDOW versions AS (PARTITION BY order_id, product_id ORDER BY src_pos)
QUALIFY src_pos > kept_src_pos
