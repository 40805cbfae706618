SELECT row_id, 'silver' AS destination, * EXCLUDE (row_id, file_metadata, ingest_time) FROM current_conditions
UNION ALL
SELECT row_id, 'quarantine', * EXCLUDE (row_id, file_metadata, ingest_time)
FROM conditions_stage
WHERE patient_id IS NULL OR encounter_id IS NULL
