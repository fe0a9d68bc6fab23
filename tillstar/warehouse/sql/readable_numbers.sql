-- Every number text of the raw lines that is a finite decimal literal.
SELECT raw_value,
       round_even(value * 100, 0) / 100 AS amount,
       CASE WHEN value = floor(value) THEN try_cast(value AS INTEGER) END AS whole
FROM (
    SELECT raw_value, try_cast(raw_value AS DOUBLE) AS value
    FROM (SELECT DISTINCT unnest([sales, quantity, discount, profit]) AS raw_value FROM raw_order_lines)
)
WHERE regexp_full_match(raw_value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(value)
