-- uses: keyed_lines
SELECT * EXCLUDE (src_pos, is_own_location) FROM keyed_lines
