SELECT
    file_time,
    TRY_CAST(regexp_extract(fields[1], '^\d{4}-\d\d-\d\d$') AS DATE) AS condition_start_date,
    TRY_CAST(regexp_extract(fields[2], '^\d{4}-\d\d-\d\d$') AS DATE) AS condition_stop_date,
    nullif(fields[3], '') AS patient_id,
    nullif(fields[4], '') AS encounter_id,
    nullif(fields[5], '') AS system,
    nullif(fields[6], '') AS condition_code,
    nullif(fields[7], '') AS code_description
FROM positional_lines
WHERE entity = 'conditions'
