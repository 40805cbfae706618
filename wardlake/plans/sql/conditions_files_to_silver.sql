SELECT * EXCLUDE (file_time)
FROM typed_conditions
WHERE patient_id IS NOT NULL AND encounter_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY condition_start_date, patient_id, encounter_id, system, condition_code
    ORDER BY file_time DESC, condition_stop_date DESC, code_description DESC) = 1
