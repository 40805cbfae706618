SELECT * EXCLUDE (file_time)
FROM typed_medications
QUALIFY row_number() OVER (
    PARTITION BY medication_start_date, patient_id, payer_id, encounter_id, medication_code
    ORDER BY file_time DESC, medication_stop_date DESC, medication_code_description DESC, base_cost DESC,
        payer_coverage DESC, dispenses DESC, total_cost DESC, reason_code DESC, reason_description DESC) = 1
