-- Every label of the raw lines and its trimmed, title-cased form.
-- uses: present_values
WITH labels AS (
    SELECT DISTINCT unnest([segment, region, category, sub_category, ship_mode]) AS raw_value FROM present_values
), runs AS (
    SELECT raw_value,
           regexp_extract_all(regexp_replace(raw_value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '\pL+|\PL+') AS runs
    FROM labels
    WHERE raw_value IS NOT NULL
)
SELECT raw_value, coalesce(array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN runs], ''), '') AS clean_value
FROM runs
