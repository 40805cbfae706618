WITH declared AS (
    SELECT
        spec_json ->> 'name' AS entity,
        regexp_extract_all(spec_json ->> '$.ddl.schema', '(\w+) ([A-Z]+)', 1) AS names,
        regexp_extract_all(spec_json ->> '$.ddl.schema', '(\w+) ([A-Z]+)', 2) AS types
    FROM table_specs
    WHERE starts_with(spec_path, 'sources/')
),
checked AS (
    SELECT
        *,
        if(value = '', 0, len(fields))::INT AS field_count,
        [
            place FOR place IN generate_series(1, len(names))
            IF fields[place] <> '' AND CASE types[place]
                WHEN 'BIGINT' THEN TRY_CAST(regexp_extract(fields[place], '^-?\d+$') AS BIGINT) IS NULL
                WHEN 'DECIMAL' THEN TRY_CAST(fields[place] AS DECIMAL(18,2)) IS NULL
                WHEN 'DOUBLE' THEN TRY_CAST(fields[place] AS DOUBLE) IS NULL
                WHEN 'DATE' THEN TRY_CAST(regexp_extract(fields[place], '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL
                WHEN 'TIMESTAMP' THEN TRY_CAST(regexp_extract(fields[place], '^.{10}T.*Z$') AS TIMESTAMP) IS NULL
            END
        ] AS lost
    FROM positional_lines
    JOIN declared USING (entity)
)
SELECT
    run_name,
    entity,
    line_no,
    CASE
        WHEN field_count = 0 THEN 'empty'
        WHEN field_count < len(names) THEN 'short'
        WHEN field_count > len(names) THEN 'long'
        WHEN len(lost) > 0 THEN 'unreadable'
    END AS problem,
    field_count,
    list_select(names, lost) AS unreadable_columns,
    list_select(fields, lost) AS rescued_values,
    value
FROM checked
WHERE problem IS NOT NULL
