SELECT *
FROM conditions_stage
WHERE patient_id IS NOT NULL AND encounter_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY condition_start_date, patient_id, encounter_id, system, condition_code
    ORDER BY file_metadata.file_modification_time DESC NULLS LAST, row_id DESC) = 1
