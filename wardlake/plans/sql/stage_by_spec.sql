WITH counts AS (
    SELECT 'patients' AS entity, * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM typed_patients) ON *)
    UNION ALL
    SELECT 'encounters', * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM typed_encounters) ON *)
    UNION ALL
    SELECT 'conditions', * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM typed_conditions) ON *)
    UNION ALL
    SELECT 'medications', * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM typed_medications) ON *)
    UNION ALL
    SELECT 'claims_transactions', * FROM (
        UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM typed_claims_transactions) ON *)
),
declared AS (
    SELECT spec_json ->> 'name' AS entity, regexp_extract_all(spec_json ->> '$.ddl.schema', '(\w+) [A-Z]', 1) AS names
    FROM table_specs
    WHERE starts_with(spec_path, 'sources/')
)
SELECT
    entity,
    name AS column_name,
    list_position(names, name) AS position,
    value[1] AS row_count,
    value[1] - value[2] AS null_count,
    value[3] AS distinct_count
FROM counts
JOIN declared USING (entity)
WHERE name NOT IN ('run_name', 'file_time')
