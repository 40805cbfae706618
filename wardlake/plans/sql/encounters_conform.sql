SELECT * EXCLUDE (file_time) FROM conformed_encounters
