SELECT row_id, file_metadata.file_path, file_metadata.file_modification_time, * EXCLUDE (row_id, file_metadata)
FROM encounters_stage
WHERE patient_id IS NULL OR encounter_id IS NULL
