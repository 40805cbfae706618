WITH visits AS (
    SELECT row_id, encounter_id, patient_id, patient_id NOT IN (SELECT patient_id FROM current_patients) AS rejected
    FROM current_encounters
),
children AS (
    SELECT 'conditions' AS entity, row_id, encounter_id, patient_id FROM current_conditions
    UNION ALL SELECT 'medications', row_id, encounter_id, patient_id FROM current_medications
    UNION ALL SELECT 'claims_transactions', row_id, appointment_id, patient_id FROM current_claims_transactions
)
SELECT
    entity,
    children.row_id,
    CASE
        WHEN visits.row_id IS NULL THEN 'no_encounter'
        WHEN rejected THEN 'encounter_rejected'
        WHEN children.patient_id IS DISTINCT FROM visits.patient_id THEN 'other_patient'
    END AS reason
FROM children
LEFT JOIN visits USING (encounter_id)
WHERE reason IS NOT NULL
UNION ALL
SELECT 'encounters', row_id, 'no_patient' FROM visits WHERE rejected
