SELECT
    patient_id,
    (SELECT count(*) FROM current_encounters WHERE patient_id = patient.patient_id) AS encounter_count,
    (SELECT max(encounter_start_date) FROM current_encounters WHERE patient_id = patient.patient_id)
        AS last_encounter_at,
    (SELECT count(DISTINCT condition_code) FROM current_conditions
        WHERE patient_id = patient.patient_id AND condition_stop_date IS NULL) AS open_conditions,
    (SELECT count(*) FROM current_medications WHERE patient_id = patient.patient_id) AS medication_count,
    (SELECT coalesce(sum(total_cost), 0) FROM current_medications
        WHERE patient_id = patient.patient_id)::DECIMAL(28,2) AS medication_cost,
    (SELECT coalesce(sum(amount), 0) FROM current_claims_transactions
        WHERE patient_id = patient.patient_id AND type = 'CHARGE')::DECIMAL(28,2) AS charged,
    (SELECT coalesce(sum(payments), 0) FROM current_claims_transactions
        WHERE patient_id = patient.patient_id AND type = 'PAYMENT')::DECIMAL(28,2) AS paid
FROM current_patients patient
