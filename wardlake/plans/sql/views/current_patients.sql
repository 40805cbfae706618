SELECT *
FROM patients_stage
WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient_id
    ORDER BY file_metadata.file_modification_time DESC NULLS LAST, row_id DESC) = 1
