SELECT
    file_time,
    TRY_CAST(regexp_extract(fields[1], '^\d{4}-\d\d-\d\dT.*Z$') AS TIMESTAMPTZ) AS medication_start_date,
    TRY_CAST(regexp_extract(fields[2], '^\d{4}-\d\d-\d\dT.*Z$') AS TIMESTAMPTZ) AS medication_stop_date,
    nullif(fields[3], '') AS patient_id,
    nullif(fields[4], '') AS payer_id,
    nullif(fields[5], '') AS encounter_id,
    nullif(fields[6], '') AS medication_code,
    nullif(fields[7], '') AS medication_code_description,
    TRY_CAST(fields[8] AS DECIMAL(18,2)) AS base_cost,
    TRY_CAST(fields[9] AS DECIMAL(18,2)) AS payer_coverage,
    TRY_CAST(regexp_extract(fields[10], '^-?\d+$') AS BIGINT) AS dispenses,
    TRY_CAST(fields[11] AS DECIMAL(18,2)) AS total_cost,
    nullif(fields[12], '') AS reason_code,
    nullif(fields[13], '') AS reason_description
FROM positional_lines
WHERE entity = 'medications'
