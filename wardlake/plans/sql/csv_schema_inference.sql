WITH cells AS (
    SELECT entity, run_name, column_name, if(counts, nullif(field, ''), NULL) AS text
    FROM (
        SELECT *, is_data AND len(fields) = len(names) AS counts, unnest(names) AS column_name, unnest(fields) AS field
        FROM headed_lines)
    WHERE column_name IS NOT NULL
)
SELECT
    entity,
    column_name,
    count(DISTINCT run_name) AS file_count,
    count(text) AS value_count,
    CASE
        WHEN bool_and(regexp_full_match(text, '-?\d{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(text, '-?\d+(\.\d+)?')) THEN 'double'
        WHEN count(TRY_CAST(text AS TIMESTAMP)) < value_count THEN 'string'
        WHEN bool_and(regexp_full_match(text, '\d{4}-\d\d-\d\d')) THEN 'date'
        WHEN bool_and(regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
FROM cells
GROUP BY 1, 2
