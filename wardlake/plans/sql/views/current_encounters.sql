SELECT *
FROM encounters_stage
WHERE patient_id IS NOT NULL AND encounter_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY encounter_id
    ORDER BY file_metadata.file_modification_time DESC NULLS LAST, row_id DESC) = 1
