SELECT * EXCLUDE (row_id, file_metadata, ingest_time) FROM current_encounters
