SELECT DISTINCT * EXCLUDE (row_id, file_metadata, ingest_time) FROM conditions_stage
