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
    TRY_CAST(regexp_extract(fields[9], '^-?\d+$') AS BIGINT) AS code,
    nullif(fields[10], '') AS description,
    TRY_CAST(fields[11] AS DOUBLE) AS base_encounter_cost,
    TRY_CAST(fields[12] AS DOUBLE) AS total_claim_cost,
    TRY_CAST(fields[13] AS DOUBLE) AS payer_coverage,
    TRY_CAST(regexp_extract(fields[14], '^-?\d+$') AS BIGINT) AS reason_code,
    nullif(fields[15], '') AS reason_description,
    nullif(json_merge_patch('{}', json_object(
        'START', if(encounter_start_date IS NULL, nullif(fields[2], ''), NULL),
        'STOP', if(encounter_end_date IS NULL, nullif(fields[3], ''), NULL),
        'CODE', if(code IS NULL, nullif(fields[9], ''), NULL),
        'BASE_ENCOUNTER_COST', if(base_encounter_cost IS NULL, nullif(fields[11], ''), NULL),
        'TOTAL_CLAIM_COST', if(total_claim_cost IS NULL, nullif(fields[12], ''), NULL),
        'PAYER_COVERAGE', if(payer_coverage IS NULL, nullif(fields[13], ''), NULL),
        'REASONCODE', if(reason_code IS NULL, nullif(fields[14], ''), NULL)))::VARCHAR, '{}') AS _rescued_data
FROM headed_lines
JOIN encounter_files USING (run_name)
WHERE entity = 'encounters' AND status = 'loaded' AND is_data
