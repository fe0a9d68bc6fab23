-- Every non-empty export line split into fields; row_no 0 is the header.
WITH latin AS (
    SELECT file_id, line_id,
           array_to_string([chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(content), '..')], '') AS text
    FROM export_lines
), decoded AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_id) - 1 AS row_no,
           regexp_replace(text, '\r$', '') AS line
    FROM latin
    WHERE text NOT IN ('', chr(13))
)
SELECT file_id, row_no,
       [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM decoded
