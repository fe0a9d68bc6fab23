-- uses: keyed_lines
SELECT row_number() OVER (ORDER BY src_pos) AS fact_id, * EXCLUDE (src_pos, is_own_location)
FROM keyed_lines
WHERE is_own_location
