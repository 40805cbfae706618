SELECT
    '2025_03_01T00_00_00Z' AS run_name,
    medication_start_date,
    medication_stop_date,
    nullif(regexp_replace(COLUMNS('^(patient_id|payer_id|encounter_id|medication_code.*)$'), '[\r\n]', ' ', 'g'), ''),
    base_cost,
    payer_coverage,
    dispenses,
    total_cost,
    nullif(regexp_replace(COLUMNS('^reason_'), '[\r\n]', ' ', 'g'), '')
FROM medications_stage
