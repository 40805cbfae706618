WITH to_patients (entity, row_id, column_name, missing_id) AS (
    SELECT 'encounters', row_id, 'patient_id', patient_id FROM encounters_stage
    UNION ALL SELECT 'conditions', row_id, 'patient_id', patient_id FROM conditions_stage
    UNION ALL SELECT 'medications', row_id, 'patient_id', patient_id FROM medications_stage
    UNION ALL SELECT 'claims_transactions', row_id, 'patient_id', patient_id FROM claims_transactions_stage
),
to_encounters (entity, row_id, column_name, missing_id) AS (
    SELECT 'conditions', row_id, 'encounter_id', encounter_id FROM conditions_stage
    UNION ALL SELECT 'medications', row_id, 'encounter_id', encounter_id FROM medications_stage
    UNION ALL SELECT 'claims_transactions', row_id, 'appointment_id', appointment_id FROM claims_transactions_stage
)
SELECT * FROM to_patients ANTI JOIN patients_stage ON missing_id = patient_id WHERE missing_id IS NOT NULL
UNION ALL
SELECT * FROM to_encounters ANTI JOIN encounters_stage ON missing_id = encounter_id WHERE missing_id IS NOT NULL
