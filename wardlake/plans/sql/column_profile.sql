WITH measured AS (
    SELECT
        *,
        CASE type
            WHEN 'VARCHAR' THEN length(text)
            WHEN 'DATE' THEN TRY_CAST(text AS DATE) - DATE '1970-01-01'
            WHEN 'TIMESTAMP WITH TIME ZONE' THEN epoch_us(TRY_CAST(text AS TIMESTAMPTZ)) / 1000000
            ELSE nullif(TRY_CAST(text AS DOUBLE), 'NaN'::DOUBLE)
        END AS measure
    FROM staged_cells
)
SELECT
    entity,
    column_name,
    count(row_id) AS row_count,
    count(row_id) - count(text) AS null_count,
    count(DISTINCT if(type = 'DOUBLE' AND text = '-0.0', '0.0', text)) AS distinct_count,
    min(measure) AS min_value,
    max(measure) AS max_value
FROM measured
RIGHT JOIN (
    SELECT entity, unnest(regexp_extract_all(spec ->> '$.ddl.schema', '(\w+) [A-Z]', 1)) AS column_name
    FROM source_specs) USING (entity, column_name)
GROUP BY 1, 2
