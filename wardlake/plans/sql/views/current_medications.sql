SELECT *
FROM medications_stage
QUALIFY row_number() OVER (
    PARTITION BY medication_start_date, patient_id, payer_id, encounter_id, medication_code
    ORDER BY file_metadata.file_modification_time DESC NULLS LAST, row_id DESC) = 1
