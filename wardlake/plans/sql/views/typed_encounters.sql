SELECT
    run_name,
    file_time,
    nullif(fields[1], '') AS encounter_id,
    TRY_CAST(regexp_extract(fields[2], '^\d{4}-\d\d-\d\dT.*Z$') AS TIMESTAMPTZ) AS encounter_start_date,
    TRY_CAST(regexp_extract(fields[3], '^\d{4}-\d\d-\d\dT.*Z$') AS TIMESTAMPTZ) AS encounter_end_date,
    nullif(fields[4], '') AS patient_id,
    nullif(fields[5], '') AS organization_id,
    nullif(fields[6], '') AS provider_id,
    nullif(fields[7], '') AS payer_id,
    nullif(fields[8], '') AS encounter_class,
    nullif(fields[9], '') AS encounter_code,
    nullif(fields[10], '') AS description,
    TRY_CAST(fields[11] AS DECIMAL(18,2)) AS base_encounter_cost,
    TRY_CAST(fields[12] AS DOUBLE) AS total_claim_cost,
    TRY_CAST(fields[13] AS DOUBLE) AS payer_coverage,
    nullif(fields[14], '') AS reason_code,
    nullif(fields[15], '') AS reason_description
FROM positional_lines
WHERE entity = 'encounters'
